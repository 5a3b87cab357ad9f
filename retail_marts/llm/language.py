"""Language identification in two steps: the language family, then the language.

A text is described by how often each hashed three-byte sequence occurs in its
lower-case form. Linear support vector machines, one for each family against
the rest, choose the family; within it, one machine for each pair of languages
votes. Closely related languages are thus told apart by machines that have
seen only those two, on the few sequences in which they differ.

Learning takes a bounded sample of labelled texts (``per_language``); prediction
reads every text whole, in bounded Arrow batches, without moving any row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.batches import filtered, sliced, text_bytes

UNDETERMINED = "und"

# Families by language code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "hr", "bs", "sl", "sk", "cs", "pl", "mk"),
    "finnic": ("fi", "et"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "bn", "ur", "pa", "mr", "gu", "ne"),
}

BUCKET_BITS = 12


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text: square roots of the shares of its hashed three-byte sequences.

    The rows have length one, or zero for a text under three bytes.
    """
    data, ends = text_bytes(pc.utf8_lower(texts))
    rows, size = len(texts), 1 << BUCKET_BITS
    if len(data) < 3:
        return np.zeros((rows, size), np.float32)
    wide = data.astype(np.uint32)
    codes = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    codes *= np.uint32(2654435761)
    codes >>= np.uint32(32 - BUCKET_BITS)
    counts = np.zeros((rows, size), np.float32)
    for row, (start, stop) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        if stop - start > 2:
            counts[row] = np.bincount(codes[start : stop - 2], minlength=size)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, with the bias last, that minimise the squared hinge loss plus an L2 penalty.

    Both classes weigh the same in total, however many rows each has.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w, ahead, momentum = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 1.0
    for _ in range(steps):  # accelerated gradient steps; rows have length sqrt(2), so 1/4 is a safe step
        slack = np.maximum(0, 1 - sign * (x @ ahead)) * weight
        new = ahead - 0.25 * (penalty * ahead - 2 * (x.T @ (slack * sign)))
        faster = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, w, momentum = new + (momentum - 1) / faster * (new - w), new, faster
    return w


@dataclass
class LanguageModel:
    """Machines by family, and by pair of languages within a family."""

    members: dict[str, list[str]]
    family: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and a confidence from 0 to 1.

        A text that is null or has no letter is undetermined, with confidence 0.
        """
        rows = len(texts)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        language, score = np.full(rows, UNDETERMINED, object), np.zeros(rows)
        if not self.members or not lettered.any():
            return language, score
        x = features(texts)
        margin = lambda w: x @ w[:-1] + w[-1]
        sure = lambda m: 1 / (1 + np.exp(-4 * np.clip(m, -50, 50)))
        names = list(self.members)
        by_family = np.stack([margin(self.family[n]) if n in self.family else np.full(rows, 50.0) for n in names], 1)
        chosen = by_family.argmax(1)
        family_score = sure(by_family.max(1))
        for k, name in enumerate(names):
            own = lettered & (chosen == k)
            if not own.any():
                continue
            languages = self.members[name]
            votes, strength = np.zeros((rows, len(languages))), np.zeros((rows, len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                m = margin(self.pairs[languages[a], languages[b]])
                for winner, side in ((a, m), (b, -m)):
                    votes[:, winner] += side > 0
                    strength[:, winner] += side
            best = np.lexsort((strength, votes), axis=1)[:, -1] if len(languages) > 1 else np.zeros(rows, int)
            mean = strength[np.arange(rows), best] / max(len(languages) - 1, 1)
            within = sure(mean) if len(languages) > 1 else np.ones(rows)
            language[own] = np.array(languages, object)[best[own]]
            score[own] = (family_score * within)[own]
        return language, score


def learn_languages(labelled: DataFrame, key: str, text: str, lang: str, per_language: int = 400) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, chosen by a hash of the key.

    Rows with a null or empty label or a null text are left out. Without any
    labelled text the model finds every text undetermined.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & (F.col("lang") != "")
    )
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel({}, {}, {})
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share[F.col("lang")] * float(1 << 30)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            x = [row.tobytes() for row in features(batch.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(x, pa.binary())], ["lang", "x"])

    sample = rows.where(drawn).limit(2 * per_language * len(counts)).mapInArrow(describe, "lang string, x binary").toArrow()
    langs = np.array(sample.column("lang").to_pylist(), object)
    x = np.frombuffer(b"".join(sample.column("x").to_pylist()), np.float16).reshape(len(langs), -1).astype(np.float32)

    home = {language: name for name, languages in FAMILIES.items() for language in languages}
    members: dict[str, list[str]] = {}
    for language in sorted(set(langs)):
        members.setdefault(home.get(language, language), []).append(language)
    families = np.array([home.get(language, language) for language in langs], object)
    family = {name: linear_svm(x, families == name) for name in members} if len(members) > 1 else {}
    pairs = {}
    for languages in members.values():
        for a, b in combinations(languages, 2):
            both = (langs == a) | (langs == b)
            pairs[a, b] = linear_svm(x[both], langs[both] == a)
    return LanguageModel(members, family, pairs)


def predict_languages(df: DataFrame, model: LanguageModel, text: str, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of every row with ``lang_pred`` and ``score``, from its whole text."""
    selected = df.select(*keys, F.col(text).alias("_text"))
    schema = df.select(*keys, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "_text"):
            language, score = model.predict(batch.column("_text"))
            columns = [*batch.columns[:-1], pa.array(language, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "lang_pred", "score"])

    return selected.mapInArrow(run, schema)


def drop_undetermined(df: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """The rows whose text has letters; any such text counts as the nearest learned language."""
    return filtered(df, text, lambda texts: model.predict(texts)[0] != UNDETERMINED)
