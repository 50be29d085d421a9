"""Groups of similar shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from equilake.llm import minhash
from tests.llm import plain


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def _varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_odd_documents(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.where("doc_id is not null").collect()]
    found = minhash.similar_sets(odd_documents.where("doc_id is not null"))
    assert sorted(map(tuple, found.collect())) == plain.similar_groups(rows, 5, 80)
    assert minhash.similar_sets(odd_documents).where("doc_id is null and component_id is null and kept").count() == 1
    assert minhash.similar_sets(odd_documents.where("false")).count() == 0


@pytest.mark.parametrize("most", [None, 1 << 10])
def test_chains_and_crowded_groups_lose_no_link(spark, monkeypatch, most):
    """With little room per task the large groups are split around a centre."""
    if most:
        monkeypatch.setattr(minhash, "LIST_BYTES", most)
        monkeypatch.setattr(minhash, "CLUSTER_BYTES", most * 32)
    rng = random.Random(2)
    texts = []
    for size, changes in ((90, 2), (60, 4), (12, 9)):
        centre = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        texts += [_varied(rng, centre, changes) for _ in range(size)]
    step = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    for i in range(40):  # each text is close to the next one only
        step[5 * i : 5 * i + 4] = [f"x{i}-{k}" for k in range(4)]
        texts.append(" ".join(step))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = minhash.similar_sets(_table(spark, rows), percent=85)
    assert sorted(map(tuple, found.collect())) == plain.similar_groups(rows, 5, 85)


def test_a_repeated_key_keeps_its_texts_apart(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    found = minhash.similar_sets(_table(spark, [(1, a), (1, b), (2, a + " more"), (3, b + " more")]))
    assert sorted(map(tuple, found.collect())) == [(1, 26, 1, True), (1, 26, 1, True), (2, 27, 1, False), (3, 27, 1, False)]
    with pytest.raises(ValueError):
        minhash.similar_sets(found, percent=70)
