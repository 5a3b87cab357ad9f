"""License detections against a plain word search, and how overlapping ones are resolved."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from retail_marts.llm import jobs, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def kept_labels(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = licenses.find_licenses(df, "text", ["id"]).orderBy("id").collect()
    return [sorted({d["label"] for d in r["found"] if d["kept"]}) for r in rows]


def test_there_are_hundreds_of_valid_rules():
    rules = licenses.rules()
    assert len(rules) > 200
    for rule in rules:
        re.compile(rule["pattern"])


def test_longer_and_stronger_detections_win(spark):
    # Made-up license lines.
    lines = {
        "Licensed under the GNU Lesser General Public License, version 3.": ["lgpl-3"],
        "This is the GNU General Public License.": ["gpl"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "released under GPL-3.0-or-later, docs under CC BY-SA 4.0 license": ["cc-by-sa", "gpl-3"],
        "CC BY-NC-SA 4.0 license": ["cc-by-nc", "cc-by-nc-sa"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ["mit"],
        "He came mit dem Zug and has a driving license.": [],
        "the licensee may not": [],
    }
    assert kept_labels(spark, list(lines)) == list(lines.values())


def test_phrases_equal_a_plain_search(spark, tmp_path):
    # Made-up texts: phrases at the edges of parts, repeated, broken by signs, and next to letters that look alike.
    rng = random.Random(4)
    filler = ["word", "été", "license", "under", "the", "MIT", "2", "cc-by", "nc", "雨", "\x00", "K"]
    phrases = ["under the MIT  License", "Apache-License, version 2.0", "CC BY-NC", "CC_BY\nNC", "under the mıt license", "ſunder the mit license"]
    texts = [None, "", " .\n", "cc by nc", "CC BY NC " * 500, "x" * 200_000 + " cc by nc", "under the mit license" * 3]
    texts += [" ".join([*rng.choices(filler, k=n), rng.choice(phrases), *rng.choices(filler, k=40)]) for n in range(40, 140)]
    df = spark.createDataFrame([(n, t, "mine") for n, t in enumerate(texts)], "doc_id long, text string, found string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in jobs.document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        places = [
            (k, label) for phrase, label in licenses.PHRASES.items() for size in [len(phrase.split())]
            for k in range(len(words)) if words[k : k + size] == phrase.split()
        ]
        starts = [k for k, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        row = got[n]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == want, text
        assert {x for x in row["base_labels"].split(",") if x} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == (row["labels"] != "")


def test_empty_table_and_no_python(spark):
    df = spark.createDataFrame([], "id long, text string")
    found = licenses.find_licenses(df, "text", ["id"])
    assert found.count() == 0
    assert "Python" not in found._jdf.queryExecution().toString()
    assert found.select(licenses.certainty(F.col("found"))).count() == 0
