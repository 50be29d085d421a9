"""Worked examples on small hand-built rows (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from equilake.operators.quality import accepted_values, not_null, run_checks, unique
from equilake.plans import layers as L
from equilake.plans.measures import evaluate_measures
from equilake.schemas import RAW_FINANCIALS_SCHEMA, RAW_PRICE_SCHEMA

from rowcompare import assert_rows_match

T0 = dt.datetime(2024, 1, 10, 0, 0)

SERIES = {
    "UP": [100.0, 110.0, 99.0, 121.0],
    "DOWN": [50.0, 45.0, 54.0, 40.0],
    "FLAT": [10.0, 10.0, 10.0, 10.0],
    "TWO": [20.0, 25.0],
    "ZERO": [10.0, 0.0, 5.0, 6.0],
    "ONE": [7.0],
}


def _prices(spark, series=SERIES, start=dt.date(2024, 1, 1)):
    rows = []
    for t, closes in series.items():
        for i, c in enumerate(closes):
            d = start + dt.timedelta(days=i)
            rows.append((t, d, c, c, c, c, 100, T0, "test"))
    return spark.createDataFrame(rows, RAW_PRICE_SCHEMA)


def test_risk_statistics_worked_examples(spark):
    silver = L.silver_daily_prices(_prices(spark))
    got = {r["ticker"]: r for r in L.risk_statistics(silver).collect()}
    assert "ONE" not in got
    assert got["UP"]["trading_days"] == 3
    assert got["UP"]["annualised_return"] == pytest.approx(16.0121)
    assert got["UP"]["annualised_volatility"] == pytest.approx(2.468)
    assert got["UP"]["sharpe_ratio"] == pytest.approx(6.4879)
    assert got["UP"]["max_drawdown"] == pytest.approx(-0.1)
    assert got["DOWN"]["annualised_return"] == pytest.approx(-18.7441)
    assert got["DOWN"]["max_drawdown"] == pytest.approx(-0.2593)
    assert got["FLAT"]["annualised_volatility"] == 0 and got["FLAT"]["sharpe_ratio"] is None
    assert got["TWO"]["annualised_volatility"] is None and got["TWO"]["annualised_return"] == pytest.approx(56.2323)
    assert got["ZERO"]["trading_days"] == 1 and got["ZERO"]["max_drawdown"] == -1
    assert got["UP"]["date_from"] == dt.date(2024, 1, 2)


def _fin(spark, rows):
    full = [(t, pe, st, m, v, T0 + dt.timedelta(hours=h), "test") for t, pe, st, m, v, h in rows]
    return spark.createDataFrame(full, RAW_FINANCIALS_SCHEMA)


def test_statement_pivot_rules(spark):
    y1, y2 = dt.date(2022, 12, 31), dt.date(2023, 12, 31)
    fin = _fin(
        spark,
        [
            ("A", y2, "income_statement", "Total Revenue", 12.0, 0),
            ("A", y2, "income_statement", "Total Revenue", 10.0, 1),
            ("A", y2, "cash_flow", "Net Income", 5.0, 0),
            ("A", y2, "income_statement", "EBITDA ", 9.0, 0),
            ("A", y2, "income_statement", "Other Item", 1.0, 0),
            ("A", y1, "income_statement", "Total Revenue", float("nan"), 0),
        ],
    )
    got = {r["period_end"]: r for r in L.silver_financials(fin).collect()}
    assert got[y2]["revenue"] == 12.0
    assert got[y2]["net_income"] is None and got[y2]["ebitda"] is None
    assert got[y2]["fiscal_year"] == 2023
    assert got[y1]["revenue"] is None


def test_valuation_uses_newest_statement_without_fallback(spark):
    prices = L.silver_daily_prices(_prices(spark, {"V": [10.0, 11.0, 12.0]}))
    company = spark.createDataFrame([("V", 1000)], "ticker string, market_cap bigint")
    for c in L.SNAPSHOT_FUNDAMENTALS[1:]:
        company = company.withColumn(c, F.lit(None).cast("double"))
    y1, y2 = dt.date(2022, 12, 31), dt.date(2023, 12, 31)

    def snap(rows):
        fin = L.silver_financials(_fin(spark, rows))
        return L.fact_security_snapshot(prices, company, fin).collect()[0]

    base = [("V", y2, "balance_sheet", "Total Debt", 300.0, 0), ("V", y2, "income_statement", "EBITDA", 150.0, 0)]
    r = snap(base + [("V", y2, "balance_sheet", "Cash And Cash Equivalents", 100.0, 0)])
    assert r["enterprise_value"] == 1200 and r["ev_ebitda"] == 8
    r = snap(
        [("V", y2, "balance_sheet", "Total Debt", 300.0, 0), ("V", y2, "income_statement", "EBITDA", -5.0, 0),
         ("V", y2, "balance_sheet", "Cash And Cash Equivalents", 100.0, 0)]
    )
    assert r["enterprise_value"] == 1200 and r["ev_ebitda"] is None
    r = snap(base + [("V", y1, "balance_sheet", "Cash And Cash Equivalents", 100.0, 0),
                     ("V", y1, "balance_sheet", "Total Debt", 300.0, 0)])
    assert r["enterprise_value"] is None


def test_silver_prices_newest_landing_and_nan(spark):
    d = dt.date(2024, 1, 2)
    rows = [
        ("X", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 10.0, 1, T0, "s"),
        ("X", d, 1.0, 1.0, 1.0, 12.0, 1, T0, "s"),
        ("X", d, 1.0, 1.0, 1.0, 11.0, 1, T0 + dt.timedelta(days=1), "s"),
        ("X", d, 1.0, 1.0, 1.0, 11.0, 1, T0 + dt.timedelta(days=1), "s"),
        ("X", dt.date(2024, 1, 3), float("nan"), 1.0, 1.0, float("nan"), 1, T0, "s"),
        ("X", dt.date(2024, 1, 4), 1.0, 1.0, 1.0, 12.0, 1, T0, "s"),
    ]
    got = L.silver_daily_prices(spark.createDataFrame(rows, RAW_PRICE_SCHEMA)).orderBy("date").collect()
    assert [r["close"] for r in got] == [10.0, 11.0, None, 12.0]
    assert got[1]["daily_return"] == pytest.approx(0.1) and got[1]["log_return"] == pytest.approx(0.09531)
    assert got[2]["open"] is None and got[3]["prev_close"] is None and got[3]["log_return"] is None


def test_checks_count_keys_rows_and_values_in_one_pass(spark):
    nan = float("nan")
    rows = [("A", 1, nan), ("A", 1, 1.0), ("A", 2, None), ("B", 2, None), ("C", None, 1.0), ("C", None, 1.0), (None, 1, 1.0), (None, 1, 1.0)]
    df = spark.createDataFrame(rows, "k string, n int, x double")
    rules = [unique("t", "k"), *not_null("t", "k", "n", "x", severity="warn"), unique("t", "k", "n"), accepted_values("t", "k", ["A"]), unique("empty", "k")]
    found = run_checks({"t": df, "empty": df.where("false")}, rules).collect()
    assert [r["failures"] for r in found] == [2, 2, 2, 2, 1, 2, 0]
    assert [r["status"] for r in found] == ["error", "warn", "warn", "warn", "error", "error", "pass"]
    plan = run_checks({"t": df}, rules[:6])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1


def test_measures_median_and_dimension_rows(spark):
    dim = spark.createDataFrame(
        [("A", "S&P 100", "X"), ("A", "ASX 200", "X"), ("B", "S&P 100", "X"), ("C", "S&P 100", "X")],
        "ticker string, market_index string, sector string",
    )
    cols = ["ticker", "pe_ratio_ttm"]
    snap = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", None)], "ticker string, pe_ratio_ttm double")
    snap = snap.select(*cols, *[F.lit(None).cast("double").alias(c) for c in (
        "market_cap", "annualised_return", "annualised_volatility", "sharpe_ratio", "max_drawdown", "beta",
        "ev_ebitda", "dividend_yield", "price_to_book", "return_on_equity", "operating_margin")])
    snap = snap.withColumn("market_cap", F.col("market_cap").cast("bigint"))
    row = evaluate_measures(dim, snap).first()
    assert row["security_count"] == 3 and row["median_pe_ttm"] == 1.5
    by_index = {r["market_index"]: r for r in evaluate_measures(dim, snap, by=["market_index"]).collect()}
    assert by_index["S&P 100"]["security_count"] == 3 and by_index["ASX 200"]["median_pe_ttm"] == 1.0


def test_standalone_coverage_and_drawdown_agree_with_risk_statistics(spark):
    silver = L.silver_daily_prices(_prices(spark))
    risk = {r["ticker"]: r for r in L.risk_statistics(silver).collect()}
    for r in L.history_coverage(silver).collect():
        assert (r["trading_days"], r["date_from"], r["date_to"]) == (
            risk[r["ticker"]]["trading_days"], risk[r["ticker"]]["date_from"], risk[r["ticker"]]["date_to"])
    dd = {r["ticker"]: r["max_drawdown"] for r in L.max_drawdown(silver).collect()}
    assert all(dd[t] == r["max_drawdown"] for t, r in risk.items())
    assert all(-1 <= v <= 0 for v in dd.values() if v is not None)


def test_unpivot_round_trip(spark, data_root):
    import os

    from equilake.plans import reports as R
    from equilake.sources.tables import read_table

    fin = L.silver_financials(read_table(spark, os.path.join(data_root, "odd"), "raw_financials"))
    long = R.unpivot_financials(fin)
    back = long.groupBy("ticker", "period_end").pivot("metric", [*L.METRIC_COLUMNS, "net_debt"]).agg(F.first("value"))
    cols = ["ticker", "period_end", *L.METRIC_COLUMNS, "net_debt"]
    assert_rows_match([tuple(r) for r in back.select(*cols).collect()], [tuple(r) for r in fin.select(*cols).collect()], tol=0)


def test_measures_over_an_empty_selection(spark):
    dim = spark.createDataFrame([("A", "S&P 100", "X")], "ticker string, market_index string, sector string")
    snap = spark.createDataFrame([("A", 1.0)], "ticker string, pe_ratio_ttm double")
    snap = snap.select("ticker", "pe_ratio_ttm", *[F.lit(None).cast("double").alias(c) for c in (
        "annualised_return", "annualised_volatility", "sharpe_ratio", "max_drawdown", "beta",
        "ev_ebitda", "dividend_yield", "price_to_book", "return_on_equity", "operating_margin")],
        F.lit(None).cast("bigint").alias("market_cap"))
    rows = evaluate_measures(dim, snap, where=F.col("market_index") == "none").collect()
    assert len(rows) == 1
    assert rows[0]["security_count"] == 0 and rows[0]["median_pe_ttm"] is None and rows[0]["total_market_cap"] is None
    assert evaluate_measures(dim, snap, by=["sector"], where=F.col("market_index") == "none").count() == 0
