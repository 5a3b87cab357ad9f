"""Text quality as an ordinal grade: cumulative-link regression on hashed words.

Graded ratings say that one text is better than another, not by how much. The
model keeps that order: one weight for each hashed word gives every text a
position on a line, and ordered thresholds on the line separate the grades, so
that P(grade >= k) = sigmoid(position - threshold_k). The thresholds share the
weights, which lets rare grades learn from common ones.

A text is described by which word stems and endings occur in it, whatever their
case, by what stands inside longer words, by its length and by how much it
repeats itself. Scripts without spaces and words joined by punctuation are thus
seen whole. The model is fitted on a
bounded sample of the rated texts (``sample_rows``) and scores every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.batches import filtered, sliced, text_bytes

BUCKET_BITS = 18
SCALE = 0.1
WORD_BYTES = 16  # a longer run without white space counts as several words
BEYOND_LATIN = 0xCE  # first bytes of Greek letters and all later scripts


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of all texts in a row, and the n + 1 places where the texts meet.

    A word gives one bucket for its stem (its first four bytes) and one for its
    ending (its last three), so that a new word is known by either. More stems may
    begin inside: at every letter beyond the Latin ones (then of six bytes), after
    punctuation, and anywhere in a run too long for one word. Two more buckets
    tell the text's length and how much of it repeats the word before.
    """
    data, ends = text_bytes(pc.utf8_lower(texts))
    wordlike = np.zeros(len(data) + 1, bool)
    np.greater(data, 0x20, out=wordlike[:-1])
    # A word begins where a text does, and after white space.
    first = wordlike[:-1].copy()
    first[1:] &= ~wordlike[:-2]
    meets = ends[:-1][np.diff(ends) > 0]
    first[meets] = wordlike[meets]
    begins = np.nonzero(first)[0]
    last = wordlike[:-1] & ~wordlike[1:]
    last[meets[1:] - 1] = wordlike[meets[1:] - 1]
    stops = np.nonzero(last)[0] + 1

    owner = np.searchsorted(ends, begins, "right") - 1
    stem, ending = np.zeros(len(begins), np.uint64), np.ones(len(begins), np.uint64)
    for k in range(4):
        at = begins + k
        stem = (stem << np.uint64(8)) | np.where(at < stops, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)
    for k in range(3):
        at = stops - 1 - k
        ending = (ending << np.uint64(8)) | np.where(at >= begins, data[np.maximum(at, 0)], 0).astype(np.uint64)
    wordlike[begins] = False
    plain = ((data | 0x20) - np.uint8(0x61) < 26) | (data - np.uint8(0x30) < 10) | (data >= 0x80)
    starts = data >= BEYOND_LATIN
    starts[1:] |= plain[1:] & ~plain[:-1]
    step = np.zeros(len(data) + 1, np.int8)
    long = stops - begins > WORD_BYTES
    step[begins[long]] += 1
    step[stops[long]] -= 1
    starts |= (np.cumsum(step[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80)
    inside = np.nonzero(starts & wordlike[:-1])[0]
    word = np.searchsorted(begins, inside, "right") - 1
    wide = data[inside] >= BEYOND_LATIN
    inner = np.zeros(len(inside), np.uint64)
    for k in range(6):
        at = inside + k
        byte = np.where(at < stops[word], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)
        inner = np.where(wide | (k < 4), (inner << np.uint64(8)) | byte, inner)

    both = np.concatenate([stem, ending | np.uint64(1 << 40), inner])
    buckets = (both * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)

    # The text's shape: its length, and how often a word repeats the one before, both in coarse steps.
    words = np.bincount(owner, 1 + (stops - begins - 1) // WORD_BYTES, len(texts))
    again = (stem[1:] == stem[:-1]) & (ending[1:] == ending[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][again], minlength=len(texts)) / np.maximum(words, 1)
    shape = np.stack([np.log2(words + 1).astype(np.int64), 64 + np.ceil(8 * repeats).astype(np.int64)])

    owners = np.concatenate([owner, owner, owner[word], *[np.arange(len(texts))] * 2])
    cells = np.unique((owners << BUCKET_BITS) | np.concatenate([buckets.astype(np.int64), shape.ravel()]))
    return cells & ((1 << BUCKET_BITS) - 1), np.searchsorted(cells >> BUCKET_BITS, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[ends[1:]] - total[ends[:-1]]


@dataclass
class GradeModel:
    """``weights`` by word bucket; ``thresholds[k]`` separates grade ``k`` from ``k + 1``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... of each text."""
        buckets, ends = hashed_words(texts)
        position = SCALE * _sums(self.weights[buckets], ends)
        return 1 / (1 + np.exp(-np.clip(position[:, None] - self.thresholds, -500, 500)))


def fit(buckets: np.ndarray, ends: np.ndarray, grades: np.ndarray, passes: int = 15, rate: float = 1.0) -> GradeModel:
    """Maximum likelihood by adaptive gradient steps over small groups of texts.

    The steps between thresholds are kept positive, so their order holds. A
    grade that no text has gets a threshold beyond all others.
    """
    top = int(grades.max(initial=1))
    weights, seen = np.zeros(1 << BUCKET_BITS), np.full(1 << BUCKET_BITS, 1e-6)
    share = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(-np.log(share / (1 - share)) + 1e-3 * np.arange(top))
    seen_t = np.full(top, 1e-6)
    rng = np.random.default_rng(0)
    for _ in range(passes):
        order = rng.permutation(len(grades))
        for some in np.array_split(order, max(1, len(order) // 64)):
            lengths = ends[some + 1] - ends[some]
            at = np.repeat(ends[some] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            own = buckets[at]
            position = SCALE * _sums(weights[own], np.concatenate([[0], np.cumsum(lengths)]))
            # Derivatives of log(P(>= k) - P(>= k + 1)) by position and by threshold.
            tail = 1 / (1 + np.exp(-np.clip(position[:, None] - thresholds, -500, 500)))
            full = np.hstack([np.ones((len(some), 1)), tail, np.zeros((len(some), 1))])
            rows, grade = np.arange(len(some)), grades[some]
            upper, lower = full[rows, grade], full[rows, grade + 1]
            chance = np.maximum(upper - lower, 1e-9)
            pull = (upper * (1 - upper) - lower * (1 - lower)) / chance
            by_threshold = np.zeros((len(some), top + 2))
            by_threshold[rows, grade] -= upper * (1 - upper) / chance
            by_threshold[rows, grade + 1] += lower * (1 - lower) / chance
            gradient = np.bincount(own, np.repeat(SCALE * pull, lengths), len(weights)) / len(some)
            touched = np.unique(own)
            seen[touched] += gradient[touched] ** 2
            weights[touched] += rate * gradient[touched] / np.sqrt(seen[touched])
            step = by_threshold[:, 1:-1].mean(0)
            seen_t += step**2
            thresholds = np.maximum.accumulate(thresholds + 0.1 * step / np.sqrt(seen_t))
    return GradeModel(weights.astype(np.float32), thresholds)


def learn_grades(
    texts: DataFrame, ratings: DataFrame, key: str, text: str, grade: str, sample_rows: int = 10_000, fewest_texts: int = 5
) -> GradeModel:
    """Fit on about ``sample_rows`` ratings, chosen by a hash of their key, and the texts they belong to.

    Grades are whole numbers from 0; rows without a text or a grade are left
    out. A bucket found in under ``fewest_texts`` of the sampled texts gets no
    weight. Without any rated text every tail probability is one half.
    """
    rated = ratings.select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade")).where("key IS NOT NULL AND grade >= 0")
    share = F.lit(min(1.0, sample_rows / max(rated.count(), 1)) * (1 << 30))
    few = rated.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share).limit(2 * sample_rows)
    # The limit bounds what is broadcast, so the texts need no shuffle.
    known = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    chosen = known.join(F.broadcast(few), "key").select("text", "grade").limit(2 * sample_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            buckets, ends = hashed_words(batch.column("text"))
            own = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(own, pa.binary())], ["grade", "own"])

    sample = chosen.mapInArrow(describe, "grade int, own binary").toArrow()
    own = [np.frombuffer(b, np.int32) for b in sample.column("own").to_pylist()]
    if not own:
        return GradeModel(np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(1))
    buckets, owner = np.concatenate(own).astype(np.int64), np.repeat(np.arange(len(own)), [len(o) for o in own])
    common = np.bincount(buckets, minlength=1 << BUCKET_BITS)[buckets] >= min(fewest_texts, len(own))
    ends = np.searchsorted(owner[common], np.arange(len(own) + 1))
    return fit(buckets[common], ends, np.array(sample.column("grade").to_pylist(), np.int64))


def grade_texts(df: DataFrame, model: GradeModel, text: str, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of every row with ``expected_grade`` and ``tail_probability``.

    The tail is the chance of the highest grade. A null text counts as empty.
    """
    selected = df.select(*keys, F.col(text).alias("_text"))
    schema = df.select(*keys, F.lit(0.0).alias("expected_grade"), F.lit(0.0).alias("tail_probability")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "_text"):
            tails = model.tails(batch.column("_text"))
            columns = [*batch.columns[:-1], pa.array(tails.sum(1)), pa.array(tails[:, -1])]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "expected_grade", "tail_probability"])

    return selected.mapInArrow(run, schema)


def drop_low_grades(df: DataFrame, model: GradeModel, text: str, least: float = 0.5) -> DataFrame:
    """The rows whose text has the highest grade with a probability of at least ``least``."""
    return filtered(df, text, lambda texts: model.tails(texts)[:, -1] >= least)
