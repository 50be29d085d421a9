"""The pipeline's stages on made-up documents: every decision takes effect, clean documents stay."""

from __future__ import annotations

import random
from array import array
from collections import Counter, defaultdict
from itertools import chain

from pyspark.sql import functions as F

import corpus_pipeline
from equilake.llm import bpe, jobs
from equilake.llm.common import store


def test_stages_on_a_small_corpus(spark, tmp_path):
    rng = random.Random(0)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in ("n", "ral", "st", "mp")]
    text = lambda: " ".join(rng.choice(words) + rng.choice(["", "", ",", "."]) for _ in range(60))
    docs = [(i, text()) for i in range(300)]
    docs[:60] = [(i, " ".join(w + "&&&" for w in t.split())) for i, t in docs[:60]]
    docs += [(300, docs[100][1].upper()), (301, docs[101][1] + " mail x@y.org"), (302, None)]
    docs = [(i, t, "en", None, len(t or "")) for i, t in docs]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 60)) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    at, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = at.columns
    for name, stage in corpus_pipeline.STAGES:
        texts_before, at = at, store(stage(spark, at, str(tmp_path)), "stage")
        kept.append({r.doc_id for r in at.select("doc_id").collect()})
        assert name == corpus_pipeline.STAGES[-1][0] or at.columns == columns
    good, single, apart, masked, packed = kept
    assert len(good & set(range(60))) <= 3 and len(good & set(range(60, 300))) >= 235
    assert single == good - {100}
    assert apart <= single and len(apart) >= len(single) - 2
    assert masked == apart == packed
    sequences = defaultdict(list)
    for r in at.collect():
        sequences[r.sequence_id].append((r.offset, bytes(r.ids)))
    tokens = [array("I", b"".join(ids for _, ids in sorted(pieces))) for pieces in sequences.values()]
    assert all(len(s) <= 2048 for s in tokens)
    tool = bpe.encoder(jobs.vocabulary())
    texts = texts_before.select(F.coalesce("text", F.lit(""))).collect()
    assert Counter(chain(*tokens)) == Counter(chain(*(array("I", tool.encode(t)) for (t,) in texts), [0] * len(texts)))


def test_equal_texts_leave_one_row(spark):
    """Made-up rows: a repeated row, an id with two texts, and texts without an id."""
    rows = [(1, "a b"), (2, "A b"), (2, "A b"), (2, "c"), (3, "c"), (4, None), (5, ""), (None, "d"), (None, "D"), (None, "c")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    found = corpus_pipeline.keep_one_of_equal(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in found.collect()) == [(0, "d"), (2, "a b"), (3, "c"), (5, "")]


def test_near_copies_go_row_by_row(spark):
    """Made-up rows: one id has a near copy of another document and a text of its own, one document has no id."""
    rng = random.Random(1)
    one, two, three = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(4000)) for _ in range(3))
    rows = [(1, one), (2, one + " end"), (2, two), (None, one + " more"), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == [(0, three), (1, one), (2, two)]
