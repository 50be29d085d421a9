"""Property checks on generated series (all values made up by the generator)."""

from __future__ import annotations

import datetime as dt
import math
from hypothesis import strategies as st

D0 = dt.date(2024, 1, 1)

series = st.dictionaries(
    keys=st.sampled_from(["AA", "BB", "CC", "DD", "EE"]),
    values=st.lists(
        st.one_of(st.none(), st.floats(min_value=-0.2, max_value=0.2, allow_nan=False).map(lambda x: round(x, 6))),
        min_size=1,
        max_size=12,
    ),
    min_size=1,
    max_size=5,
)


def _returns(spark, data):
    rows = [(t, D0 + dt.timedelta(days=i), v) for t, vals in data.items() for i, v in enumerate(vals) if v is not None]
    return spark.createDataFrame(rows, "ticker string, date date, log_return double")


def test_partition_count_does_not_change_results(spark, data_root):
    import os

    from equilake import jobs

    d = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append(sorted(tuple(r) for r in jobs.risk_statistics(spark, d).collect()))
            out.append(sorted(tuple(r) for r in jobs.price_revision_audit(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert out[0] == out[2] and out[1] == out[3]
