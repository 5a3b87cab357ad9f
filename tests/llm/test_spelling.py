"""Spelling variants against edit distances computed pair by pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from retail_marts.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words: dict[str, int], times: int = 10) -> set[tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= times * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("group_letters", [1 << 16, 700])
def test_variants_equal_full_comparison(spark, monkeypatch, group_letters):
    """Small groups make the search split them again and again; a third of all words share their beginning."""
    monkeypatch.setattr(spelling, "GROUP_LETTERS", group_letters)
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcé", k=rng.randint(6, 11))) for _ in range(60)]
    stems += ["aaaaaa" + "".join(rng.choices("abé", k=4)) for _ in range(60)] + ["a" * n for n in range(7, 12)] + ["b" * 300, "b" * 301]
    words = {}
    for stem in stems:
        words[stem] = rng.choice([2, 20, 200, 3000])
        for _ in range(2):
            k = rng.randrange(len(stem))
            words[rng.choice([stem[:k] + stem[k + 1 :], stem[:k] + "c" + stem[k:], stem[:k] + "ÿ" + stem[k + 1 :]])] = rng.choice([2, 3, 200])
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(df).collect()} == expected(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "1234567 short", "Streets, streets! STREETS2 été-Éclairs éclairs ÉCLAIRS", "x" * 50_000 + " " + "x" * 50_000, "streets " * 9000]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r["word"]: r["n"] for r in spelling.count_words(df, "text").collect()}
    assert got == {"streets": 9003, "Éclairs": 2, "x" * 50_000: 2}
    assert spelling.count_words(df, "text", 5, 1).where(F.col("word") == "short").count() == 1


def test_no_words(spark):
    df = spark.createDataFrame([(None, 3)], "word string, n long")
    assert spelling.spelling_variants(df).count() == 0
