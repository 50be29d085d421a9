"""The star-schema measures as named aggregate columns.

Each function returns an aggregate ``Column`` aliased with the measure's
name.  They are meant for ``groupBy(...).agg(...)`` over the security
snapshot joined to the security dimension (see
:func:`equilake.plans.measures.evaluate_measures`).  All ignore NULLs; an
aggregate over no values is NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def security_count() -> Column:
    """Distinct securities of the dimension, with or without a snapshot row."""
    return F.count_distinct("ticker").alias("security_count")


def total_market_cap() -> Column:
    """Sum of market capitalisation, currencies mixed, no conversion."""
    return F.sum("market_cap").cast("bigint").alias("total_market_cap")


def avg_annualised_return() -> Column:
    return F.avg("annualised_return").alias("avg_annualised_return")


def avg_volatility() -> Column:
    return F.avg("annualised_volatility").alias("avg_volatility")


def avg_sharpe_ratio() -> Column:
    return F.avg("sharpe_ratio").alias("avg_sharpe_ratio")


def avg_max_drawdown() -> Column:
    return F.avg("max_drawdown").alias("avg_max_drawdown")


def best_sharpe_ratio() -> Column:
    return F.max("sharpe_ratio").alias("best_sharpe_ratio")


def worst_max_drawdown() -> Column:
    return F.min("max_drawdown").alias("worst_max_drawdown")


def avg_beta() -> Column:
    return F.avg("beta").alias("avg_beta")


def median_pe_ttm() -> Column:
    """Exact median (mean of the two middle values for an even count).

    As an aggregate it holds a group's values in one task;
    :func:`equilake.plans.measures.evaluate_measures` computes the same value
    by position instead, for groups of any size.
    """
    return F.median("pe_ratio_ttm").alias("median_pe_ttm")


def median_ev_ebitda() -> Column:
    return F.median("ev_ebitda").alias("median_ev_ebitda")


def avg_dividend_yield() -> Column:
    return F.avg("dividend_yield").alias("avg_dividend_yield")


def avg_price_to_book() -> Column:
    return F.avg("price_to_book").alias("avg_price_to_book")


def avg_return_on_equity() -> Column:
    return F.avg("return_on_equity").alias("avg_return_on_equity")


def avg_operating_margin() -> Column:
    return F.avg("operating_margin").alias("avg_operating_margin")


# The fifteen measures in report column order.
ALL_MEASURES: list[Callable[[], Column]] = [
    security_count,
    total_market_cap,
    avg_annualised_return,
    avg_volatility,
    avg_sharpe_ratio,
    avg_max_drawdown,
    best_sharpe_ratio,
    worst_max_drawdown,
    avg_beta,
    median_pe_ttm,
    median_ev_ebitda,
    avg_dividend_yield,
    avg_price_to_book,
    avg_return_on_equity,
    avg_operating_margin,
]
