"""The declared data-quality rules of every layer, and report builders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from equilake.operators.quality import Rule, accepted_values, not_null, report, run_checks, unique
from equilake.schemas import MARKET_INDICES, STATEMENT_TYPES


def declared_rules() -> list[Rule]:
    """The sixty declared checks, in layer order.

    Three only warn: dim_security company_name and sector not null, and
    fact_return_covariance correlation not null.
    """
    r = index_list_rules()
    r += not_null("raw_daily_prices", "ticker", "date_", "close_", "ingested_at", "source", layer="raw")
    r += not_null("raw_company_info", "ticker", "ingested_at", "source", layer="raw")
    r.append(unique("raw_company_info", "ticker", layer="raw"))
    r += not_null(
        "raw_financials", "ticker", "period_end", "statement_type", "metric_name", "ingested_at", "source", layer="raw"
    )
    r.append(accepted_values("raw_financials", "statement_type", STATEMENT_TYPES, layer="raw"))
    r += not_null("bronze_daily_prices", "ticker", "date_", "close_", layer="bronze")
    r += not_null("bronze_company_info", "ticker", layer="bronze")
    r.append(unique("bronze_company_info", "ticker", layer="bronze"))
    r += not_null("bronze_financials", "ticker", "period_end", "statement_type", "metric_name", layer="bronze")
    r.append(accepted_values("bronze_financials", "statement_type", STATEMENT_TYPES, layer="bronze"))
    r += not_null("silver_daily_prices", "ticker", "date", "close", layer="silver")
    r += not_null("silver_company_info", "ticker", layer="silver")
    r.append(unique("silver_company_info", "ticker", layer="silver"))
    r += not_null("silver_financials", "ticker", "period_end", "fiscal_year", layer="silver")
    r += not_null("dim_security", "ticker", layer="gold")
    r.append(unique("dim_security", "ticker", layer="gold"))
    r += not_null("dim_security", "company_name", "sector", severity="warn", layer="gold")
    r += not_null("dim_security", "market_index", layer="gold")
    r.append(accepted_values("dim_security", "market_index", MARKET_INDICES, layer="gold"))
    r += not_null("fact_security_snapshot", "ticker", layer="gold")
    r.append(unique("fact_security_snapshot", "ticker", layer="gold"))
    r += not_null(
        "fact_security_snapshot", "trading_days", "annualised_return", "annualised_volatility", layer="gold"
    )
    r += not_null("fact_annual_financials", "ticker", "fiscal_year", "period_end", layer="gold")
    r += not_null("fact_return_covariance", "ticker_a", "ticker_b", layer="gold")
    r += not_null("fact_return_covariance", "correlation", severity="warn", layer="gold")
    r += not_null("fact_return_covariance", "common_trading_days", layer="gold")
    return r


def run_declared_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All declared checks: layer, table_name, check, columns, severity, failures, status."""
    return run_checks(tables, declared_rules()).drop("position")


def null_check_rules() -> list[Rule]:
    """Required columns of the index lists and raw tables (20 rules)."""
    r: list[Rule] = []
    for seed in ("us_index_tickers", "au_index_tickers"):
        r += not_null(seed, "ticker", "company_name", "sector")
    r += not_null("raw_daily_prices", "ticker", "date_", "close_", "ingested_at", "source")
    r += not_null("raw_company_info", "ticker", "ingested_at", "source")
    r += not_null("raw_financials", "ticker", "period_end", "statement_type", "metric_name", "ingested_at", "source")
    return r


def index_list_rules() -> list[Rule]:
    """Per index list: ticker, company_name and sector not null; ticker unique."""
    r: list[Rule] = []
    for seed in ("us_index_tickers", "au_index_tickers"):
        r += not_null(seed, "ticker", "company_name", "sector", layer="seed")
        r.append(unique(seed, "ticker", layer="seed"))
    return r


def duplicate_key_rules() -> list[Rule]:
    """Keys expected to be unique, including composite grains."""
    return [
        unique("us_index_tickers", "ticker"),
        unique("au_index_tickers", "ticker"),
        unique("raw_company_info", "ticker"),
        unique("raw_daily_prices", "ticker", "date_"),
        unique("raw_financials", "ticker", "period_end", "statement_type", "metric_name"),
    ]


def accepted_value_rules() -> list[Rule]:
    return [
        accepted_values("raw_financials", "statement_type", STATEMENT_TYPES),
        accepted_values("dim_security", "market_index", MARKET_INDICES),
    ]


def check_report(tables: Mapping[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """table_name, columns, failures, status for each rule."""
    return report(run_checks(tables, rules))


def run_checks_report(tables: Mapping[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Full report (layer, table, check, columns, severity, failures, status) for some rules."""
    return run_checks(tables, rules).drop("position")
