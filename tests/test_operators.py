"""Generic operators on small hand-built frames (values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from equilake.operators.rows import preview_rows, sorted_distinct
from equilake.plans import analytics as A


def test_sorted_distinct_and_preview(spark):
    rows = [("B", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 1, 2), 3.0), ("A", dt.date(2024, 1, 1), 2.0)]
    df = spark.createDataFrame(rows, "ticker string, date_ date, close_ double")
    assert [r["ticker"] for r in sorted_distinct(df, "ticker").collect()] == ["A", "B"]
    assert [(r["position"], r["close_"]) for r in preview_rows(df, ["ticker", "date_"], 2).collect()] == [(1, 2.0), (2, 3.0)]


def _series(spark, **closes):
    rows = [(t, dt.date(2024, 1, d + 1), c) for t, series in closes.items() for d, c in enumerate(series)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def test_drawdown_episodes(spark):
    df = _series(spark, A=[10.0, 8.0, None, 5.0, 5.0, 10.0, 9.0, 12.0, 6.0], B=[1.0, 2.0, 2.0, 3.0], Z=[0.0, 0.0])
    got = [(r["ticker"], r["start_date"].day, r["trough_date"].day, r["recovery_date"] and r["recovery_date"].day, round(r["depth"], 6), r["max_drawdown"])
           for r in A.drawdown_episodes(df).orderBy("start_date").collect()]
    assert got == [("A", 1, 4, 6, -0.5, -0.5), ("A", 6, 7, 8, -0.1, -0.5), ("A", 8, 9, None, -0.5, -0.5)]


def _returns(spark, tickers, days=10):
    rows = [(f"T{t}", dt.date(2024, 1, 1 + d), (t * d % 7) / 100) for t in range(tickers) for d in range(days) if (t + d) % 5]
    return spark.createDataFrame(rows, "ticker string, date date, log_return double")
