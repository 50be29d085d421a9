"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet dataset per table (``<name>.parquet``): the two
index lists, the three raw tables and the three payload tables.  Jobs that
publish objects write them into the session's lake (see
:class:`equilake.sources.lake.Lake`) and return what was stored; the others
return a lazy DataFrame.

Defaults: the covariance window ends today and spans 252 calendar days;
ingestion stamps every row with one batch time, by default the newest fetch
time found in the payload tables, and the source label ``market_feed``.
Session settings override them: ``equilake.as_of`` (a date),
``equilake.lookback_days``, ``equilake.ingested_at`` (a timestamp),
``equilake.source``, ``equilake.pair_block_size`` (tickers per block of
the covariance kernel), ``equilake.market_index`` and ``equilake.sector``
(the dimension filters of ``facts_for_dimension_filter`` and
``pairs_by_role``) and ``equilake.tracker`` (the market series of
``beta_to_tracker``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.plans import analytics as A
from equilake.plans import build as B
from equilake.plans import checks as Q
from equilake.plans import covariance as C
from equilake.plans import ingest as I
from equilake.plans import layers as L
from equilake.plans import measures as M
from equilake.plans import reports as R
from equilake.plans import trends as T
from equilake.plans.portfolio import minimum_variance_portfolio as least_volatile
from equilake.schemas import DEFAULT_SOURCE
from equilake.sources.lake import Lake
from equilake.sources.tables import index_membership, read_table
from equilake.streaming import landings as S

AS_OF = None
LOOKBACK_DAYS = 252
TOP_K = 10
MARKET_INDEX = "ASX 200"
SECTOR = "Materials"
TRACKER = "ZQXM"
ROLLING_WINDOW = 63
MIN_GAP_DAYS = 5


# ---------------------------------------------------------------- inputs


def _setting(spark: SparkSession, key: str, default=None):
    value = spark.conf.get(f"equilake.{key}", None)
    return default if value in (None, "") else value


def _as_of(spark):
    return _setting(spark, "as_of", AS_OF)


def _lookback(spark) -> int:
    return int(_setting(spark, "lookback_days", LOOKBACK_DAYS))


def _source(spark) -> str:
    return _setting(spark, "source", DEFAULT_SOURCE)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_membership(_t(spark, data_dir, "us_index_tickers"), _t(spark, data_dir, "au_index_tickers"))


def _silver_prices(spark, data_dir) -> DataFrame:
    return L.silver_daily_prices(L.bronze_daily_prices(_t(spark, data_dir, "raw_daily_prices")))


def _window_prices(spark, data_dir) -> DataFrame:
    """Silver prices as far as returns inside the lookback window need them."""
    raw = L.bronze_daily_prices(_t(spark, data_dir, "raw_daily_prices"))
    return L.silver_daily_prices(C.window_landings(raw, _lookback(spark), _as_of(spark)))


def _silver_company(spark, data_dir) -> DataFrame:
    return L.silver_company_info(L.bronze_company_info(_t(spark, data_dir, "raw_company_info")))


def _silver_financials(spark, data_dir) -> DataFrame:
    return L.silver_financials(L.bronze_financials(_t(spark, data_dir, "raw_financials")))


def _dim(spark, data_dir) -> DataFrame:
    return L.dim_security(_silver_company(spark, data_dir), _lines(spark, data_dir))


def _snapshot(spark, data_dir) -> DataFrame:
    return L.fact_security_snapshot(
        _silver_prices(spark, data_dir), _silver_company(spark, data_dir), _silver_financials(spark, data_dir)
    )


def pair_blocks(spark: SparkSession, data_dir: str) -> int:
    """Ticker blocks for the pair work, sized from the raw price tickers: at least those of any return window."""
    return C.pair_blocks(_t(spark, data_dir, "raw_daily_prices"), _block_size(spark))


def _block_size(spark) -> int:
    return int(_setting(spark, "pair_block_size", C.BLOCK_SIZE))


def _covariance(spark, data_dir, tickers: DataFrame | None = None) -> DataFrame:
    return C.fact_return_covariance(
        _window_prices(spark, data_dir),
        _silver_company(spark, data_dir),
        _lookback(spark),
        _as_of(spark),
        blocks=pair_blocks(spark, data_dir),
        tickers=tickers,
    )


def register_raw(lake: Lake, data_dir: str) -> None:
    """Register the folder's three raw tables as landed; tables that ingestion stores stay apart in the raw layer."""
    for name in B.RAW_TABLES:
        lake.register_external("landed", name, f"{data_dir.rstrip('/')}/{name}.parquet")


def batch_stamp(spark: SparkSession, data_dir: str):
    """One batch time for an ingestion run: the newest fetch time in the payload tables."""
    pinned = _setting(spark, "ingested_at")
    if pinned is not None:
        return pinned
    times = None
    for name in ("price_payloads", "info_payloads", "statement_payloads"):
        t = _t(spark, data_dir, name).select("fetched_at")
        times = t if times is None else times.unionByName(t)
    return times.agg(F.max("fetched_at").alias("t")).first()["t"]


# ---------------------------------------------------------------- bronze


def bronze_daily_prices(spark, data_dir) -> DataFrame:
    lake = Lake(spark)
    register_raw(lake, data_dir)
    return B.publish_bronze(lake, "landed")["bronze_daily_prices"]


def bronze_company_info(spark, data_dir) -> DataFrame:
    lake = Lake(spark)
    register_raw(lake, data_dir)
    return B.publish_bronze(lake, "landed")["bronze_company_info"]


def bronze_financials(spark, data_dir) -> DataFrame:
    lake = Lake(spark)
    register_raw(lake, data_dir)
    return B.publish_bronze(lake, "landed")["bronze_financials"]


# ---------------------------------------------------------------- silver and gold


def silver_daily_prices(spark, data_dir) -> DataFrame:
    return B.store_silver_prices(Lake(spark), _silver_prices(spark, data_dir))


def silver_company_info(spark, data_dir) -> DataFrame:
    return Lake(spark).save_table(_silver_company(spark, data_dir), "silver", "silver_company_info")


def silver_financials(spark, data_dir) -> DataFrame:
    return Lake(spark).save_table(_silver_financials(spark, data_dir), "silver", "silver_financials")


def dim_security(spark, data_dir) -> DataFrame:
    return B.store_checked(Lake(spark), _dim(spark, data_dir), "dim_security")


def dim_security_history(spark, data_dir) -> DataFrame:
    """Past and present descriptions, rebuilt from every load, so a rerun without new loads changes nothing."""
    versions = T.dim_security_history(_t(spark, data_dir, "raw_company_info"), _t(spark, data_dir, "info_payloads"))
    return Lake(spark).save_table(versions, "gold", "dim_security_history")


def fact_annual_financials(spark, data_dir) -> DataFrame:
    return Lake(spark).save_table(L.fact_annual_financials(_silver_financials(spark, data_dir)), "gold", "fact_annual_financials")


def fact_security_snapshot(spark, data_dir) -> DataFrame:
    return B.store_checked(Lake(spark), _snapshot(spark, data_dir), "fact_security_snapshot")


def fact_return_covariance(spark, data_dir) -> DataFrame:
    return B.store_checked(Lake(spark), _covariance(spark, data_dir), "fact_return_covariance")


def risk_statistics(spark, data_dir) -> DataFrame:
    return L.risk_statistics(_silver_prices(spark, data_dir))


def build_all_layers(spark, data_dir) -> DataFrame:
    lake = Lake(spark)
    register_raw(lake, data_dir)
    return B.build_all_layers(lake, _lines(spark, data_dir), _as_of(spark), _lookback(spark), raw_layer="landed", block_size=_block_size(spark))


# ---------------------------------------------------------------- returns and pairs


def recent_log_returns(spark, data_dir) -> DataFrame:
    return C.recent_log_returns(_window_prices(spark, data_dir), _lookback(spark), _as_of(spark))


def aligned_return_pairs(spark, data_dir) -> DataFrame:
    return C.aligned_return_pairs(recent_log_returns(spark, data_dir), blocks=pair_blocks(spark, data_dir))


def sector_pair_correlation(spark, data_dir) -> DataFrame:
    return C.sector_pair_correlation(_covariance(spark, data_dir))


def top_correlated_pairs(spark, data_dir) -> DataFrame:
    return C.top_correlated_pairs(_covariance(spark, data_dir), TOP_K)


def pairs_by_role(spark, data_dir) -> DataFrame:
    dim, chosen = _dim(spark, data_dir), F.col("sector") == _setting(spark, "sector", SECTOR)
    return M.filter_pairs_by_role(_covariance(spark, data_dir, dim.where(chosen)), dim, chosen)


def rolling_volatility(spark, data_dir) -> DataFrame:
    return A.rolling_volatility(_silver_prices(spark, data_dir), ROLLING_WINDOW)


def price_gaps(spark, data_dir) -> DataFrame:
    return A.price_gaps(_silver_prices(spark, data_dir), MIN_GAP_DAYS)


def drawdown_episodes(spark, data_dir) -> DataFrame:
    return A.drawdown_episodes(_silver_prices(spark, data_dir))


def beta_to_tracker(spark, data_dir) -> DataFrame:
    return A.beta_to_tracker(_window_prices(spark, data_dir), _setting(spark, "tracker", TRACKER), _lookback(spark), _as_of(spark))


def minimum_variance_portfolio(spark, data_dir) -> DataFrame:
    return least_volatile(recent_log_returns(spark, data_dir))


def market_index_levels(spark, data_dir) -> DataFrame:
    return T.market_index_levels(_silver_prices(spark, data_dir), _lines(spark, data_dir))


# ---------------------------------------------------------------- measures


def portfolio_measures(spark, data_dir) -> DataFrame:
    return M.evaluate_measures(_dim(spark, data_dir), _snapshot(spark, data_dir))


def measures_by_sector(spark, data_dir) -> DataFrame:
    return M.evaluate_measures(_dim(spark, data_dir), _snapshot(spark, data_dir), by=["sector"])


def measures_by_market_index(spark, data_dir) -> DataFrame:
    return M.evaluate_measures(_dim(spark, data_dir), _snapshot(spark, data_dir), by=["market_index"])


def market_cap_by_currency(spark, data_dir) -> DataFrame:
    return M.market_cap_by_currency(_dim(spark, data_dir), _snapshot(spark, data_dir))


def facts_for_dimension_filter(spark, data_dir) -> DataFrame:
    return M.filter_facts_by_dimension(
        _snapshot(spark, data_dir), _dim(spark, data_dir), F.col("market_index") == _setting(spark, "market_index", MARKET_INDEX)
    )


def annual_facts_for_dimension_filter(spark, data_dir) -> DataFrame:
    annual = L.fact_annual_financials(_silver_financials(spark, data_dir))
    return M.filter_facts_by_dimension(annual, _dim(spark, data_dir), F.col("market_index") == _setting(spark, "market_index", MARKET_INDEX))


def covariance_for_dimension_filter(spark, data_dir) -> DataFrame:
    dim, chosen = _dim(spark, data_dir), F.col("market_index") == _setting(spark, "market_index", MARKET_INDEX)
    return M.filter_pairs_by_role(_covariance(spark, data_dir, dim.where(chosen)), dim, chosen, role="ticker_a")


def approx_valuation_quantiles(spark, data_dir) -> DataFrame:
    return M.approx_valuation_quantiles(_snapshot(spark, data_dir), _silver_company(spark, data_dir))


def valuation_rank_in_sector(spark, data_dir) -> DataFrame:
    return M.valuation_rank_in_sector(_snapshot(spark, data_dir), _silver_company(spark, data_dir))


def security_scorecard(spark, data_dir) -> DataFrame:
    annual = L.fact_annual_financials(_silver_financials(spark, data_dir))
    return M.security_scorecard(_dim(spark, data_dir), _snapshot(spark, data_dir), annual)


# ---------------------------------------------------------------- statement reports


def latest_financials_per_ticker(spark, data_dir) -> DataFrame:
    return R.latest_financials_per_ticker(_silver_financials(spark, data_dir))


def latest_close_per_ticker(spark, data_dir) -> DataFrame:
    return R.latest_close_per_ticker(_silver_prices(spark, data_dir))


def statement_metric_coverage(spark, data_dir) -> DataFrame:
    return R.statement_metric_coverage(_silver_financials(spark, data_dir))


def unpivot_financials(spark, data_dir) -> DataFrame:
    return R.unpivot_financials(_silver_financials(spark, data_dir))


def untracked_metric_names(spark, data_dir) -> DataFrame:
    return R.untracked_metric_names(_t(spark, data_dir, "raw_financials"))


def statement_restatement_audit(spark, data_dir) -> DataFrame:
    return R.statement_restatement_audit(_t(spark, data_dir, "raw_financials"))


def annual_fundamental_trends(spark, data_dir) -> DataFrame:
    annual = L.fact_annual_financials(_silver_financials(spark, data_dir))
    return T.annual_fundamental_trends(annual, _silver_prices(spark, data_dir))


# ---------------------------------------------------------------- raw reports


def prices_in_date_range(spark, data_dir) -> DataFrame:
    return R.prices_in_date_range(_t(spark, data_dir, "raw_daily_prices"))


def distinct_price_tickers(spark, data_dir) -> DataFrame:
    return R.distinct_price_tickers(_t(spark, data_dir, "raw_daily_prices"))


def distinct_statement_types(spark, data_dir) -> DataFrame:
    return R.distinct_statement_types(_t(spark, data_dir, "raw_financials"))


def preview_price_rows(spark, data_dir) -> DataFrame:
    return R.preview_price_rows(_t(spark, data_dir, "raw_daily_prices"))


def price_revision_audit(spark, data_dir) -> DataFrame:
    return R.price_revision_audit(_t(spark, data_dir, "raw_daily_prices"))


def weekend_dated_prices(spark, data_dir) -> DataFrame:
    return R.weekend_dated_prices(_t(spark, data_dir, "raw_daily_prices"))


def index_overlap(spark, data_dir) -> DataFrame:
    return R.index_overlap(_t(spark, data_dir, "us_index_tickers"), _t(spark, data_dir, "au_index_tickers"))


def nan_value_report(spark, data_dir) -> DataFrame:
    return R.nan_value_report(
        _t(spark, data_dir, "raw_daily_prices"), _t(spark, data_dir, "raw_company_info"), _t(spark, data_dir, "raw_financials")
    )


def profile_raw_prices(spark, data_dir) -> DataFrame:
    return R.profile_raw_prices(_t(spark, data_dir, "raw_daily_prices"))


def approx_price_profile(spark, data_dir) -> DataFrame:
    return R.approx_price_profile(_t(spark, data_dir, "raw_daily_prices"))


def profile_raw_financials(spark, data_dir) -> DataFrame:
    return R.profile_raw_financials(_t(spark, data_dir, "raw_financials"))


def company_info_coverage(spark, data_dir) -> DataFrame:
    return R.company_info_coverage(_t(spark, data_dir, "raw_company_info"))


def universe_counts(spark, data_dir) -> DataFrame:
    return R.universe_counts(_lines(spark, data_dir))


def load_index_lists(spark, data_dir) -> DataFrame:
    """Both index lists, every line kept and labelled; the list checks are stored, not enforced."""
    tables = {n: _t(spark, data_dir, n) for n in ("us_index_tickers", "au_index_tickers")}
    Lake(spark).save_table(Q.run_checks_report(tables, Q.index_list_rules()), "quality", "index_list_checks")
    return _lines(spark, data_dir)


# ---------------------------------------------------------------- quality


def _check_tables(spark, data_dir) -> dict[str, DataFrame]:
    return {
        "us_index_tickers": _t(spark, data_dir, "us_index_tickers"),
        "au_index_tickers": _t(spark, data_dir, "au_index_tickers"),
        "raw_daily_prices": _t(spark, data_dir, "raw_daily_prices"),
        "raw_company_info": _t(spark, data_dir, "raw_company_info"),
        "raw_financials": _t(spark, data_dir, "raw_financials"),
    }


def null_check_report(spark, data_dir) -> DataFrame:
    return Q.check_report(_check_tables(spark, data_dir), Q.null_check_rules())


def duplicate_key_report(spark, data_dir) -> DataFrame:
    return Q.check_report(_check_tables(spark, data_dir), Q.duplicate_key_rules())


def accepted_values_report(spark, data_dir) -> DataFrame:
    tables = {"raw_financials": _t(spark, data_dir, "raw_financials"), "dim_security": _dim(spark, data_dir)}
    return Q.check_report(tables, Q.accepted_value_rules())


def run_quality_checks(spark, data_dir) -> DataFrame:
    """All declared checks; each model is built and stored once, apart from the published tables."""
    lake = Lake(spark).beside("checked")
    raw = _check_tables(spark, data_dir)
    bronze = {
        "bronze_daily_prices": L.bronze_daily_prices(raw["raw_daily_prices"]),
        "bronze_company_info": L.bronze_company_info(raw["raw_company_info"]),
        "bronze_financials": L.bronze_financials(raw["raw_financials"]),
    }
    prices = B.store_silver_prices(lake, L.silver_daily_prices(bronze["bronze_daily_prices"]))
    company = lake.save_table(L.silver_company_info(bronze["bronze_company_info"]), "silver", "silver_company_info")
    fin = lake.save_table(L.silver_financials(bronze["bronze_financials"]), "silver", "silver_financials")
    gold = {
        "dim_security": L.dim_security(company, _lines(spark, data_dir)),
        "fact_annual_financials": L.fact_annual_financials(fin),
        "fact_security_snapshot": L.fact_security_snapshot(prices, company, fin),
        "fact_return_covariance": C.fact_return_covariance(
            prices, company, _lookback(spark), _as_of(spark), blocks=pair_blocks(spark, data_dir)
        ),
    }
    silver = {"silver_daily_prices": prices, "silver_company_info": company, "silver_financials": fin}
    return Q.run_declared_checks({**raw, **bronze, **silver, **gold})


# ---------------------------------------------------------------- ingestion


def _payloads(spark, data_dir) -> dict[str, DataFrame]:
    return {feed: _t(spark, data_dir, table) for feed, table in I.FEEDS}


def _store_failures(lake: Lake, spark, data_dir, feeds=None) -> None:
    """Store the per-ticker failure report of the feeds just loaded next to the quality checks."""
    report = I.ingestion_failure_report(_lines(spark, data_dir), _payloads(spark, data_dir))
    if feeds:
        report = report.where(F.col("feed").isin(list(feeds)))
    lake.save_table(report, "quality", "ingestion_failures")


def ingest_price_payloads(spark, data_dir) -> DataFrame:
    lake = Lake(spark)
    rows = I.ingest_prices(_lines(spark, data_dir), _t(spark, data_dir, "price_payloads"), batch_stamp(spark, data_dir), _source(spark))
    stored = I.store_raw_prices(lake, rows).select(*I.PRICE_COLUMNS)
    _store_failures(lake, spark, data_dir, ["prices"])
    return stored


def ingest_info_payloads(spark, data_dir) -> DataFrame:
    rows = I.ingest_company_info(_lines(spark, data_dir), _t(spark, data_dir, "info_payloads"), batch_stamp(spark, data_dir), _source(spark))
    return I.store_raw_company_info(Lake(spark), rows).select(*I.COMPANY_INFO_COLUMNS)


def ingest_statement_payloads(spark, data_dir) -> DataFrame:
    rows = I.ingest_financials(_lines(spark, data_dir), _t(spark, data_dir, "statement_payloads"), batch_stamp(spark, data_dir), _source(spark))
    return I.store_raw_financials(Lake(spark), rows).select(*I.FINANCIALS_COLUMNS)


def ingest_all_feeds(spark, data_dir) -> DataFrame:
    lake = Lake(spark)
    p = _payloads(spark, data_dir)
    report = I.ingest_all_feeds(
        lake, _lines(spark, data_dir), p["prices"], p["info"], p["statements"], batch_stamp(spark, data_dir), _source(spark)
    )
    _store_failures(lake, spark, data_dir)
    return report


def ingestion_failure_report(spark, data_dir) -> DataFrame:
    return I.ingestion_failure_report(_lines(spark, data_dir), _payloads(spark, data_dir))


def write_prices_by_date(spark, data_dir) -> DataFrame:
    return I.write_prices_by_date(Lake(spark), _t(spark, data_dir, "raw_daily_prices"))


# ---------------------------------------------------------------- streams


def source_lake(spark: SparkSession, data_dir: str) -> Lake:
    """A lake of its own for the streams over one source folder, which also holds their progress.

    Rerunning a stream over the same folder resumes from its checkpoint.
    """
    return Lake(spark).beside(f"streams/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}")


def _stream(job, spark, data_dir, table: str) -> DataFrame:
    lake = source_lake(spark, data_dir)
    return job(lake, f"{data_dir.rstrip('/')}/{table}.parquet", f"{lake.root}/progress/{table}", _source(spark))


def stream_price_landings(spark, data_dir) -> DataFrame:
    return _stream(S.stream_price_landings, spark, data_dir, "price_payloads")


def stream_statement_landings(spark, data_dir) -> DataFrame:
    return _stream(S.stream_statement_landings, spark, data_dir, "statement_payloads")


def stream_company_info_upsert(spark, data_dir) -> DataFrame:
    return _stream(S.stream_company_info_upsert, spark, data_dir, "info_payloads")
