"""Exact medians and ranks by position, against plain Python (values made up for the test)."""

from __future__ import annotations

import random
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from equilake.operators.positions import exact_medians, group_positions, group_rank


def _rows():
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 400))) for _ in range(3000)]
    rows += [("small", v) for v in (3.0, 1.0, 2.0, 2.0)]
    rows += [(None, v) for v in (5.0, 9.0, 7.0)]
    rows += [("empty", None), ("hot", None)]
    return rows


def test_positions_medians_and_ranks_match_python(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = spark.createDataFrame(_rows(), "g string, v double")
        pos = group_positions(df, ["g"], "v").collect()
        med = {r["g"]: r["m"] for r in exact_medians(df, ["g"], "v", "m").collect()}
        ranks = {(r["g"], r["v"]): r["rank"] for r in group_rank(df, ["g"], "v").collect()}
        overall = exact_medians(df, [], "v", "m").first()["m"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    groups = {}
    for g, v in _rows():
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        got = sorted((r["position"], r["v"]) for r in pos if r["g"] == g)
        assert [p for p, _ in got] == list(range(1, len(vs) + 1))
        assert [v for _, v in got] == sorted(vs)
        assert med[g] == statistics.median(vs)
        for v in set(vs):
            assert ranks[(g, v)] == 1 + sum(1 for x in vs if x < v)
    assert "empty" not in med
    assert overall == statistics.median([v for _, v in _rows() if v is not None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=-5, max_value=5).map(float)),
        min_size=1,
        max_size=40,
    )
)
def test_positional_medians_and_ranks_on_generated_groups(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    med = {r["g"]: r["m"] for r in exact_medians(df, ["g"], "v", "m").collect()}
    ranks = {(r["g"], r["v"]): r["rank"] for r in group_rank(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(med) == set(groups)
    for g, vs in groups.items():
        assert med[g] == statistics.median(vs)
        for v in set(vs):
            assert ranks[(g, v)] == 1 + sum(1 for x in vs if x < v)
