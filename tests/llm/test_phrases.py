"""Collocations against plain counting."""

from __future__ import annotations

import random
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa

from equilake.llm import phrases
from tests.llm import plain


def test_collocations_of_made_up_texts(spark, odd_documents):
    rng = random.Random(3)
    words = ["New", "york", "city", "é", "the", "of", "a,", "b.", "c\n", "d\t", "big  apple", "漢字"]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(words, range(1, 13), k=rng.randrange(60)))) for _ in range(400)]
    rows += [("en", None), (None, ""), ("", "one two " * 40)]
    table = spark.createDataFrame(rows, "lang string, text string").repartition(11)
    for top in (2000, 5):
        found = phrases.collocations(table, support=10, top=top)
        assert set(map(tuple, found.collect())) == plain.collocations(rows, 10, top)
    assert phrases.collocations(odd_documents, lang="label").count() > 0
    assert phrases.collocations(table.where("false")).count() == 0


def test_small_batches_and_a_full_table_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TOGETHER", 200)
    monkeypatch.setattr(phrases, "LEAST_BITS", 6)
    monkeypatch.setattr(phrases, "MOST_BITS", 6)
    rows = [("en", f"the cat sat on the mat number {i % 7} and {i}") for i in range(200)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(9), support=20)
    assert set(map(tuple, found.collect())) == plain.collocations(rows, 20)


def test_the_bit_table_holds_every_hash(spark):
    hashes = np.random.default_rng(0).integers(-(1 << 63), (1 << 63) - 1, 5000)
    table = phrases.bit_table(spark.createDataFrame([(int(h),) for h in hashes], "hash long"))
    assert phrases.let_through(table, hashes.view(np.uint64)).all()
    others = np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64)
    assert phrases.let_through(table, others).mean() < 0.05


def test_counted_phrases_leave_in_small_batches(spark):
    texts, n = MagicMock(), 70_000
    phrases.phrase_counts(texts, np.zeros(1024, np.uint64))
    tally = texts.mapInArrow.call_args[0][0]
    rows = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [" ".join(f"w{i}" for i in range(n))]})
    sizes = [batch.num_rows for batch in tally([rows])]
    assert sum(sizes) == n and max(sizes) <= 1 << 16
