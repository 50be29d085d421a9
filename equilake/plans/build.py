"""Rebuild every layer from the raw tables and report each published object.

Bronze objects are catalog views over the raw tables; silver and gold
objects are tables replaced whole on every build, so a rerun after a stop
yields the same tables.  Silver prices are stored bucketed by ticker, so the
gold snapshot's per-ticker windows and aggregates read them already
partitioned.  Gold models read the stored silver tables, which
also cuts the lineage between layers.  The declared quality checks run
after the build and are stored next to the gold tables.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.plans import ingest
from equilake.plans import layers as L
from equilake.plans.checks import declared_rules, run_checks_report, run_declared_checks
from equilake.plans.covariance import BLOCK_SIZE, fact_return_covariance, pair_blocks
from equilake.sources.lake import Lake

log = logging.getLogger(__name__)

RAW_TABLES = ["raw_daily_prices", "raw_company_info", "raw_financials"]


def store_silver_prices(lake: Lake, prices: DataFrame) -> DataFrame:
    """Store silver prices bucketed by ticker and sorted by date within buckets.

    The bucket count is the session's shuffle partitions, so readers that
    group or window by ticker with that setting need no exchange.
    """
    buckets = int(lake.spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return lake.save_table(
        prices, "silver", "silver_daily_prices", bucket_by=(buckets, "ticker"), sort_by=("ticker", "date")
    )


def store_checked(lake: Lake, df: DataFrame, name: str) -> DataFrame:
    """Store a gold table and, beside it, the report of the checks declared for it."""
    stored = lake.save_table(df, "gold", name)
    rules = [r for r in declared_rules() if r.table == name]
    lake.save_table(run_checks_report({name: stored}, rules), "quality", f"{name}_checks")
    return stored


def publish_bronze(lake: Lake, raw_layer: str = "raw") -> dict[str, DataFrame]:
    """Bronze views with their fixed projections over the raw tables registered in ``raw_layer``."""
    views = {
        "bronze_daily_prices": L.BRONZE_PRICE_COLUMNS,
        "bronze_company_info": L.BRONZE_COMPANY_INFO_COLUMNS,
        "bronze_financials": L.BRONZE_FINANCIALS_COLUMNS,
    }
    out = {}
    for name, cols in views.items():
        raw = name.replace("bronze_", "raw_")
        select = "SELECT " + ", ".join(f"`{c}`" for c in cols) + f" FROM {lake.qualified(raw_layer, raw)}"
        out[name] = lake.publish_view(select, "bronze", name)
    return out


def build_all_layers(
    lake: Lake,
    index_lines: DataFrame,
    as_of=None,
    lookback_days: int = 252,
    run_checks: bool = True,
    raw_layer: str = "raw",
    several_bars: bool = False,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build bronze, silver and gold from the raw tables registered in the lake.

    ``index_lines`` are the labelled lines of both index lists.  With ``several_bars``
    a landing may hold more than one bar of a ticker and date, and the highest close
    counts.  Returns layer, name, kind and row_count per object.
    """
    bronze = publish_bronze(lake, raw_layer)
    bars = bronze["bronze_daily_prices"]
    silver = {
        "silver_daily_prices": store_silver_prices(lake, L.silver_daily_prices(L.highest_bars(bars) if several_bars else bars)),
        "silver_company_info": lake.save_table(L.silver_company_info(bronze["bronze_company_info"]), "silver", "silver_company_info"),
        "silver_financials": lake.save_table(L.silver_financials(bronze["bronze_financials"]), "silver", "silver_financials"),
    }
    prices, company, fin = silver["silver_daily_prices"], silver["silver_company_info"], silver["silver_financials"]
    gold = {
        "dim_security": lake.save_table(L.dim_security(company, index_lines), "gold", "dim_security"),
        "fact_annual_financials": lake.save_table(L.fact_annual_financials(fin), "gold", "fact_annual_financials"),
        "fact_security_snapshot": lake.save_table(L.fact_security_snapshot(prices, company, fin), "gold", "fact_security_snapshot"),
        "fact_return_covariance": lake.save_table(
            fact_return_covariance(prices, company, lookback_days, as_of, blocks=pair_blocks(prices, block_size)), "gold", "fact_return_covariance"
        ),
    }
    objects = [("bronze", n, "view", df) for n, df in bronze.items()]
    objects += [("silver", n, "table", df) for n, df in silver.items()]
    objects += [("gold", n, "table", df) for n, df in gold.items()]
    if run_checks:
        tables = {
            "us_index_tickers": index_lines.where(F.col("market_index") == "S&P 100"),
            "au_index_tickers": index_lines.where(F.col("market_index") == "ASX 200"),
            **{n: lake.spark.table(lake.qualified(raw_layer, n)) for n in RAW_TABLES},
            **bronze,
            **silver,
            **gold,
        }
        lake.save_table(run_declared_checks(tables), "quality", "declared_checks")
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"
        )
        for layer, name, kind, df in objects
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh(
    lake: Lake,
    index_lines: DataFrame,
    payloads: Mapping[str, DataFrame],
    ingested_at,
    source: str,
    as_of=None,
    lookback_days: int = 252,
) -> DataFrame:
    """Bring the newest payloads through the stored raw tables into every layer; returns the new security snapshot.

    New price bars are appended to the stored history, company info and statements
    replace their tables; a feed that cannot be loaded, or holds no rows, leaves its
    table as it is.  Of several bars of a ticker on one date the highest close counts.
    """
    bars = ingest.ingest_prices(index_lines, payloads["prices"], ingested_at, source)
    loads = {
        "prices": lambda: ingest.append_batch(lake, bars),
        "info": lambda: ingest.store_raw_company_info(lake, ingest.ingest_company_info(index_lines, payloads["info"], ingested_at, source)),
        "statements": lambda: ingest.store_raw_financials(lake, ingest.ingest_financials(index_lines, payloads["statements"], ingested_at, source)),
    }
    for feed, load in loads.items():
        try:
            load()
        except Exception as error:
            log.warning("%s keep their stored rows: %s", feed, error)
    build_all_layers(lake, index_lines, as_of, lookback_days, several_bars=True)
    return lake.spark.table(lake.qualified("gold", "fact_security_snapshot"))
