"""Security history and portfolio weights against plain Python (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from equilake import jobs
from equilake.plans.layers import silver_daily_prices
from equilake.plans.portfolio import minimum_variance_portfolio
from equilake.plans.trends import dim_security_history
from equilake.schemas import INFO_ATTRIBUTES, RAW_COMPANY_INFO_SCHEMA


def _day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def test_description_history(spark):
    def row(ticker, day, **known):
        return (ticker, *(known.get(c) for c in INFO_ATTRIBUTES), _day(day), "test")

    company = spark.createDataFrame(
        [
            row("A", 3, company_name="Old", sector="X"),
            row("A", 3, company_name="Old", sector="X"),
            row("A", 5, beta=float("nan")),  # a failed fetch
            row("B", 4, company_name="B", sector="X"),
        ],
        RAW_COMPANY_INFO_SCHEMA,
    )
    payloads = spark.createDataFrame(
        [
            ("A", _day(1), json.dumps({"shortName": "Old", "sector": "X"})),
            ("A", _day(6), json.dumps({"shortName": "New", "sector": "X"})),
            ("A", _day(7), None),
            ("A", _day(8), json.dumps({"shortName": "Old", "sector": "X", "beta": 2})),
            ("B", _day(4), json.dumps({"shortName": "B"})),  # counts before the stored row of that time
        ],
        "ticker string, fetched_at timestamp, payload string",
    )
    rows = dim_security_history(company, payloads).orderBy("ticker", "valid_from").collect()
    got = [(r["ticker"], r["company_name"], r["sector"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"]) for r in rows]
    assert got == [
        ("A", "Old", "X", 1, 6, False),
        ("A", "New", "X", 6, 8, False),
        ("A", "Old", "X", 8, None, True),
        ("B", "B", None, 4, None, True),
    ]


@pytest.mark.parametrize("tickers,days", [(6, 40), (150, 30)])
def test_portfolio_has_the_least_variance(spark, tickers, days):
    rng = np.random.default_rng(tickers)
    moves = rng.normal(0, 0.01, days)[:, None] * rng.uniform(0.5, 1.5, tickers) + rng.normal(0, 0.01, (days, tickers))
    known = rng.random((days, tickers)) < 0.9
    known[:, 0] = np.arange(days) < days // 3  # too few returns
    first = dt.date(2024, 1, 1)
    rows = [(f"T{t}", first + dt.timedelta(d), float(moves[d, t])) for d, t in np.argwhere(known).tolist()]
    rows += [("FLAT", first + dt.timedelta(d), 0.0) for d in range(days)]
    found = minimum_variance_portfolio(spark.createDataFrame(rows, "ticker string, date date, log_return double")).collect()
    weights = {r["ticker"]: r["weight"] for r in found}
    assert weights.keys() == {f"T{t}" for t in range(1, tickers)}
    assert min(weights.values()) >= 0 and sum(weights.values()) == pytest.approx(1)
    mean = np.where(known, moves, 0).sum(axis=0) / known.sum(axis=0)
    x = np.where(known, moves - mean, 0)[:, 1:]
    portfolio = x @ np.array([weights[f"T{t}"] for t in range(1, tickers)])
    variance = portfolio @ portfolio
    assert found[0]["portfolio_volatility"] == pytest.approx((252 * variance / (days - 1)) ** 0.5)
    assert (x.T @ portfolio).min() >= 0.995 * variance  # no security would lower it


def test_portfolio_without_securities(spark):
    assert minimum_variance_portfolio(spark.createDataFrame([], "ticker string, date date, log_return double")).count() == 0


def test_history_is_stored_and_a_rerun_adds_nothing(spark, data_root):
    first = jobs.dim_security_history(spark, f"{data_root}/odd").collect()
    assert sorted(map(str, jobs.dim_security_history(spark, f"{data_root}/odd").collect())) == sorted(map(str, first))
    assert spark.table("gold.dim_security_history").count() == len(first)
