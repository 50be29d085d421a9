"""Each query with reference SQL is compared with DuckDB over the same tables.

Runs on the sf0.01 tables and on the small copy with NULLs, repeated rows
and repeated keys.  Float columns are compared within the rounding unit of
the query (engines may break exact decimal ties differently).
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from equilake import jobs
from equilake.plans.reference_sql import REFERENCE_SQL

from rowcompare import assert_rows_match

TABLES = ["raw_daily_prices", "raw_company_info", "raw_financials", "us_index_tickers", "au_index_tickers"]

TOLERANCE = {
    "silver_daily_prices": 1.1e-6,
    "recent_log_returns": 1.1e-6,
    "risk_statistics": 1.1e-4,
    "fact_security_snapshot": 1.1e-2,
    "fact_return_covariance": 1.1e-6,
    "portfolio_measures": 1e-6,
    "measures_by_sector": 1e-6,
    "measures_by_market_index": 1e-6,
    "sector_pair_correlation": 1.1e-6,
    "top_correlated_pairs": 1.1e-6,
    "pairs_by_role": 1.1e-6,
    "facts_for_dimension_filter": 1.1e-2,
    "security_scorecard": 1.1e-2,
    "valuation_rank_in_sector": 1.1e-2,
    "rolling_volatility": 1.1e-4,
    "beta_to_tracker": 1.1e-6,
}


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()]


#: End of the return window on both sides, within the prices' dates.
AS_OF = "2026-12-24"


@pytest.fixture(autouse=True)
def fixed_window(spark):
    spark.conf.set("equilake.as_of", AS_OF)
    yield
    spark.conf.unset("equilake.as_of")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got_df = getattr(jobs, name)(spark, path)
    got = [tuple(_plain(v) for v in r) for r in got_df.collect()]
    want = _duck(path, REFERENCE_SQL[name].replace("current_date", f"DATE '{AS_OF}'"))
    ordered = name.startswith("distinct_") or name == "preview_price_rows"
    assert_rows_match(got, want, tol=TOLERANCE.get(name, 1e-9), ordered=ordered)
