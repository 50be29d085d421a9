"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from equilake.llm import periodic
from tests.llm import plain


def _plain_runs(runs):
    return [(r["start"], r["length"], r["period"]) for r in runs]


def test_runs_of_made_up_texts():
    rng = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.randrange(1, 5)):
            words = []
            for _ in range(rng.randrange(6)):
                phrase = rng.choices(rng.choice(["ab", "abcdefgh"]), k=rng.randrange(1, 14))
                words += phrase * rng.randrange(1, 8) + phrase[: rng.randrange(len(phrase))]
            texts.append(" ".join(words))
        found, _ = periodic._search(texts)
        assert [_plain_runs(r) for r in found] == [plain.word_runs(t.split()) for t in texts]


def test_odd_documents(odd_documents):
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    found = periodic.find_runs(odd_documents)
    assert found.columns == ["doc_id", "runs", "collapsed"] and found.count() == odd_documents.count()
    for r in found.collect():
        words = (texts[r.doc_id] or "").encode().split()
        if len(words) < 10_000:
            assert _plain_runs(r.runs) == plain.word_runs(words)
    long = {r.doc_id: r for r in found.where("size(runs) > 0").collect()}
    assert _plain_runs(long[12].runs) == [(0, 20_000, 1)] and long[12].collapsed == "word"
    assert periodic.find_runs(odd_documents.where("false")).count() == 0


def test_collapsing_keeps_the_first_repeat(spark):
    df = spark.createDataFrame([(1, "so  a b a b a b a b\na c c c c c c end")], "doc_id long, text string")
    assert periodic.find_runs(df).first().collapsed == "so a b c end"


def test_the_strongest_run(spark):
    runs = "array<struct<start:bigint,length:bigint,period:bigint>>"
    rows = [([(0, 8, 2), (9, 13, 3), (30, 26, 6)], 9), ([(5, 12, 3), (1, 8, 2)], 1), ([], None)]
    found = spark.createDataFrame(rows, f"runs {runs}, want bigint").select("want", periodic.strongest()["start"].alias("got"))
    assert found.where(~F.col("want").eqNullSafe(F.col("got"))).count() == 0
