"""Plan shape of the analytical jobs: what would not survive a large cluster.

No cartesian product or nested-loop join, no row-at-a-time Python UDF, and
every window partitioned by a key (a window without one runs in a single
task).  The preview of the first rows numbers at most n rows after the
limit and is the one exception.
"""

from __future__ import annotations

import os
import re

import pytest

from equilake import jobs

ANALYTICAL = [
    "silver_daily_prices",
    "risk_statistics",
    "recent_log_returns",
    "aligned_return_pairs",
    "sector_pair_correlation",
    "top_correlated_pairs",
    "security_scorecard",
    "valuation_rank_in_sector",
    "portfolio_measures",
    "measures_by_sector",
    "market_cap_by_currency",
    "approx_valuation_quantiles",
    "price_revision_audit",
    "statement_restatement_audit",
    "latest_financials_per_ticker",
    "latest_close_per_ticker",
    "ingestion_failure_report",
    "run_quality_checks",
    "rolling_volatility",
    "beta_to_tracker",
    "price_gaps",
    "market_index_levels",
    "annual_fundamental_trends",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICAL)
def test_plan_has_no_unscalable_operators(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], [], [" not in line, f"{name}: unpartitioned window: {line.strip()[:160]}"


def test_raw_scans_prune_columns(spark, data_root):
    plan = _plan(jobs.risk_statistics(spark, os.path.join(data_root, "sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "volume_" not in scan and "source" not in scan and "open_" not in scan


def test_date_range_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.prices_in_date_range(spark, os.path.join(data_root, "sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(date_), GreaterThanOrEqual(date_," in scan


def test_covariance_uses_the_block_kernel_not_a_date_join(spark, data_root):
    live = _plan(jobs._covariance(spark, os.path.join(data_root, "odd")))
    assert "FlatMapGroupsInPandas" in live
    assert "SortMergeJoin [date" not in live and "hashpartitioning(date" not in live


def test_stored_silver_prices_feed_ticker_windows_without_a_shuffle(spark, data_root):
    from equilake.plans import layers as L

    jobs.silver_daily_prices(spark, os.path.join(data_root, "odd"))
    plan = _plan(L.risk_statistics(spark.table("silver.silver_daily_prices")))
    assert "Bucketed: true" in plan
    assert "Exchange" not in plan
