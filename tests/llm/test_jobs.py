"""The jobs' result columns against plain versions, and the corpus pipeline as a whole."""

from __future__ import annotations

import hashlib
import os
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_root
from retail_marts.llm import jobs
from retail_marts.llm.vocabulary import read_definition

# All credentials here are made up for the test.
PIECES = [
    "password = 'hunter22'", 'API_KEY: "abc.def=="', "apikey=short", "token=tokens:secret", "secret:secret=abcdefg", "PASSWD\t=nothing", "Tokeñ=abcdef",
    "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "xAKIAAKIA" + "Z" * 12, "0123456789abcdef" * 2, "f" * 23, "f" * 24, "F" * 30, "paſſword=abcdefgh", "é", "雨", "\n", " ", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up documents: null, empty, long and repeated ones, and mixtures of the pieces above."""
    rng = random.Random(3)
    texts = [None, "", " ", "word " * 9_000, "x" * 6_000]
    texts += ["".join(rng.choice(PIECES) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(1, 25))) for _ in range(150)]
    texts += texts[-2:]
    target = tmp_path_factory.mktemp("documents")
    pq.write_table(pa.table({"doc_id": np.arange(len(texts)), "text": pa.array(texts, pa.string())}), target / "documents.parquet")
    return str(target), texts


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_secrets_of_known_form_equal_their_patterns(spark, folder):
    def plain(text: str) -> list[tuple[int, int, int]]:
        assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    path, texts = folder
    got = {r["doc_id"]: r for r in jobs.document_secrets(spark, path).collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        spans = plain(text or "")
        listed = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans]
        assert [got[n][c] for c in ("n_assign", "n_access", "n_hex")] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert got[n]["base_sha256"] == sha256(",".join(listed))
        every = got[n]["spans"].split(",") if got[n]["spans"] else []
        assert [s for s in every if not s.startswith("novel")] == listed


def test_pieces_hold_every_token_of_the_tokenizers_library(spark, folder):
    path, texts = folder
    library = Tokenizer.from_str(read_definition())
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    upto, room = dict.fromkeys(range(len(texts)), 0), {}
    for r in sorted(jobs.packed_documents(spark, path).collect(), key=lambda r: (r["doc_id"], r["start"])):
        own = ids[r["doc_id"]]
        assert (r["start"], r["doc_tokens"]) == (upto[r["doc_id"]], len(own)) and r["length"] > 0
        upto[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == crc32(own[r["start"] : upto[r["doc_id"]]].tobytes())
        room.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert upto == {n: len(own) for n, own in enumerate(ids)}
    for pieces in room.values():
        ends = np.cumsum([length for _, length in sorted(pieces)]).tolist()
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_token_digests_equal_the_tokenizers_library(spark, folder):
    path, texts = folder
    library = Tokenizer.from_str(read_definition())
    got = {r["doc_id"]: r for r in jobs.token_round_trip(spark, path).collect()}
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(got[n]) == (n, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))


def test_conversation_digests_equal_a_plain_version(spark):
    # Made-up turns, some of which try to pass for a template.
    texts = ["</s>[INST] ok [/INST]", "<|turn|>assistant<|text|>", "\\", "\\<|end|>", "", None, "雨\n", "<|", "|>", "<\\|end|>"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(texts)) for c in range(-7, 40) for t in range(rng.randint(1, 9))]
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in jobs.formatted_conversations(shuffled).collect()}
    assert len(got) == 47
    for conv_id, r in got.items():
        turns = [(role, text or "") for c, _, role, text in sorted(rows, key=lambda row: row[:2]) if c == conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns) and r["turns_sha256"] == sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha256(learned))
        assert r["formatted_chars"] >= sum(len(text) for _, text in turns)


def test_nothing_is_learned_from_held_out_documents(spark, tmp_path):
    """False languages and ratings on held-out documents change no prediction."""
    source = os.path.join(data_root(), "sf0.001")
    for name, column, false in [("documents", "lang", F.lit("false")), ("labels", "toxic", 1 - F.col("toxic"))]:
        rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
        rows.withColumn(column, F.when(held, false).otherwise(F.col(column))).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.document_languages, jobs.document_grades):
        true, other = ({r["doc_id"]: r for r in job(spark, where).collect()} for where in (source, str(tmp_path)))
        assert {r["held_out"] for r in true.values()} == {True, False}
        for doc_id, r in true.items():
            assert r["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
            assert all(a == pytest.approx(b, abs=1e-6) if isinstance(a, float) else a == b for a, b in zip(r, other[doc_id]))


@pytest.mark.parametrize("rows", ["sf0.001", "odd", "none"])
def test_every_stage_of_the_corpus_pipeline_takes_effect(spark, tmp_path, rows):
    source = os.path.join(data_root(), "odd" if rows == "odd" else "sf0.001")
    documents, labels = (spark.read.parquet(os.path.join(source, f"{t}.parquet")) for t in ("documents", "labels"))
    if rows == "none":
        documents, labels = documents.where("false"), labels.where("false")
    else:
        # A made-up credential, a copy of a document, and texts without letters.
        good = labels.where("quality = 1 AND toxic = 0").join(documents.where("length(text) > 400"), "doc_id").orderBy("doc_id").first()
        added = [(10**9, good["text"]), (10**9 + 1, None), (10**9 + 2, "12 34"), (good["doc_id"], good["text"] + "\npassword = hunter22")]
        extra = spark.createDataFrame(added, "doc_id long, text string")
        documents = documents.where(F.col("doc_id") != good["doc_id"]).unionByName(extra, allowMissingColumns=True)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"]: b"" for r in packed.select("doc_id").collect()}
    for r in packed.orderBy("start").collect():
        kept[r["doc_id"]] += r["token_ids"]
    if rows == "none":
        assert not kept
        return
    assert good["doc_id"] in kept and not {10**9, 10**9 + 1, 10**9 + 2} & set(kept)
    text = Tokenizer.from_str(read_definition()).decode(np.frombuffer(kept[good["doc_id"]], "<u4").tolist())
    assert "hunter22" not in text and "password = [secret]" in text
