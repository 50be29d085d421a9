"""Exact and near copies against plain Python versions."""

from __future__ import annotations

import random

import numpy as np

from equilake.llm import components, exact_dedup, simhash
from tests.llm import plain


def _rows(df):
    return sorted((r.doc_id, r.text) for r in df.where("doc_id is not null").collect())


def test_exact_groups_of_odd_texts(odd_documents):
    found = exact_dedup.exact_copies(odd_documents.where("doc_id is not null"))
    assert sorted(map(tuple, found.collect())) == plain.exact_groups(_rows(odd_documents))


def test_a_row_without_id_keeps_only_a_text_of_its_own(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), (3, "B")], "doc_id long, text string")
    kept = {(r.doc_id, r.group_size): r.kept for r in exact_dedup.exact_copies(df).collect()}
    assert kept == {(None, 1): True, (None, 2): False, (3, 2): True}


def test_overfull_buckets_split_and_crowded_texts_get_several_owners(spark):
    sizes = {0: 3, 1: 4, 5: 90, 6: 2, 7: 2}
    found = [(list(slots), rows) for slots, rows in exact_dedup.buckets(sizes, 3, capacity=10)]
    assert found == [([0, 1, 2, 3], 7), ([4], 0), ([5], 90), ([6, 7], 4)]
    # a third of all rows hold one text, in both cases of its letters
    texts = spark.range(600).selectExpr("id as doc_id", "if(id % 3 = 0, if(id % 2 = 0, 'same', 'SAME'), concat('t', id % 200)) as text")
    slots, _, owners = exact_dedup.directory(texts.selectExpr("xxhash64(lower(text)) as key"), capacity=20)
    assert slots.selectExpr("max(owners)").first()[0] >= 10 and owners >= 30
    want = plain.exact_groups(_rows(texts))
    for capacity in (1, 20, 10_000, None):
        assert sorted(map(tuple, exact_dedup.exact_copies(texts, capacity=capacity).collect())) == want


def test_fingerprints_and_groups_of_odd_texts(odd_documents):
    rows = _rows(odd_documents)
    prints = {k: plain.simhash(t, 3) for k, t in rows}
    groups = plain.components(prints, 3)
    found = simhash.near_copies(odd_documents.where("doc_id is not null"))
    assert sorted(map(tuple, found.collect())) == sorted((k, f"{prints[k]:016x}", groups[k]) for k, _ in rows)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(map(str, range(500)))
    monkeypatch.setattr(simhash, "SHINGLES", 7)
    assert simhash.fingerprint(text, 3) == plain.simhash(text, 3)


def test_every_close_pair_meets_at_an_anchor():
    rng = random.Random(0)
    for _ in range(300):
        a = rng.getrandbits(31)
        b = a ^ rng.choice([0, 1 << rng.randrange(31)])
        rows, codes = simhash.anchors(np.array([a, b], np.int64))
        assert set(codes[rows == 0]) & set(codes[rows == 1])


def _linked(monkeypatch, spark, values, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    monkeypatch.setattr(simhash, "fingerprints", lambda df, *_: df.selectExpr("doc_id", "bits"))
    df = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(values)], "doc_id long, bits long")
    return {r.doc_id: r.component_id for r in simhash.near_copies(df).collect()}


def test_chains_and_crowded_anchors_lose_no_link(monkeypatch, spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    crowd = list({centre ^ 1 << rng.randrange(40, 64) ^ 1 << rng.randrange(40, 64) for _ in range(120)})
    chain, at = [], rng.getrandbits(64)
    for _ in range(30):
        at ^= sum(1 << b for b in rng.sample(range(64), 3))
        chain.append(at)
    values = crowd + chain + [rng.getrandbits(64) for _ in range(50)]
    rng.shuffle(values)
    want = plain.components(dict(enumerate(values)), 3)
    for chunk in (2048, 16):
        assert _linked(monkeypatch, spark, values, chunk) == want


def test_components_of_a_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7)]
    found = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 1000 for i in range(1000, 1100)}


def test_empty_tables(odd_documents):
    none = odd_documents.where("false")
    assert exact_dedup.exact_copies(none).count() == simhash.near_copies(none).count() == 0
