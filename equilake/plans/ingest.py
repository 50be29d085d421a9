"""Ingestion: landed provider payloads to the raw tables, and raw-table loads.

The universe is the lines of both index lists (a ticker on two lines is
loaded twice).  Each entry takes its ticker's newest payload; a bad payload
only affects its own ticker.  Parsing runs on the executors; nothing but
row counts reaches the driver.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.operators.rows import latest_landing
from equilake.plans.checks import index_list_rules, run_checks_report
from equilake.schemas import (
    INFO_ATTRIBUTES,
    RAW_COMPANY_INFO_SCHEMA,
    RAW_FINANCIALS_SCHEMA,
    RAW_PRICE_SCHEMA,
)
from equilake.sources.lake import Lake, cluster_for_partitioned_write, enforce_schema, partition_values, refuse_empty
from equilake.sources.payloads import (
    distinct_fetches,
    newest_payload,
    parse_info_attributes,
    parse_price_bars,
    parse_statement_rows,
    payload_failure_reason,
)
from equilake.sources.tables import index_membership, read_index_csv

log = logging.getLogger(__name__)

PRICE_COLUMNS = [f.name for f in RAW_PRICE_SCHEMA.fields]
COMPANY_INFO_COLUMNS = [f.name for f in RAW_COMPANY_INFO_SCHEMA.fields]
FINANCIALS_COLUMNS = [f.name for f in RAW_FINANCIALS_SCHEMA.fields]


def _stamp(ingested_at, source):
    return F.lit(ingested_at).cast("timestamp").alias("ingested_at"), F.lit(source).cast("string").alias("source")


def _entries_with_newest(lines: DataFrame, payloads: DataFrame, how: str) -> DataFrame:
    return lines.select("ticker").join(newest_payload(payloads), "ticker", how)


def ingest_prices(lines: DataFrame, payloads: DataFrame, ingested_at, source: str, start=None, end=None) -> DataFrame:
    """Raw price rows for every universe entry with a usable newest price payload, from ``start`` up to before ``end``."""
    entries = _entries_with_newest(lines, payloads, "inner").select("ticker", "payload")
    bars = in_range(parse_price_bars(entries), start, end)
    return enforce_schema(bars.select("ticker", "date_", "open_", "high_", "low_", "close_", "volume_", *_stamp(ingested_at, source)), RAW_PRICE_SCHEMA)


def in_range(rows: DataFrame, start=None, end=None, column: str = "date_") -> DataFrame:
    """Rows with ``start <= column < end``; a bound that is None is none."""
    kind = dict(rows.dtypes)[column]
    rows = rows if start is None else rows.where(F.col(column) >= F.lit(start).cast(kind))
    return rows if end is None else rows.where(F.col(column) < F.lit(end).cast(kind))


def ingest_company_info(lines: DataFrame, payloads: DataFrame, ingested_at, source: str) -> DataFrame:
    """Exactly one raw company-info row per universe entry; failures keep NULL attributes."""
    entries = _entries_with_newest(lines, payloads, "left").select("ticker", "payload")
    attrs = parse_info_attributes(entries)
    return enforce_schema(attrs.select("ticker", *INFO_ATTRIBUTES, *_stamp(ingested_at, source)), RAW_COMPANY_INFO_SCHEMA)


def ingest_financials(lines: DataFrame, payloads: DataFrame, ingested_at, source: str) -> DataFrame:
    """Long statement rows for every universe entry with a usable newest statement payload."""
    entries = _entries_with_newest(lines, payloads, "inner").select("ticker", "payload")
    rows = parse_statement_rows(entries)
    return enforce_schema(
        rows.select("ticker", "period_end", "statement_type", "metric_name", "value", *_stamp(ingested_at, source)),
        RAW_FINANCIALS_SCHEMA,
    )


def parse_all_price_fetches(payloads: DataFrame, source: str) -> DataFrame:
    """Every distinct price fetch parsed, stamped with its own fetched_at; no universe filter."""
    fetches = distinct_fetches(payloads).select("ticker", "fetched_at", "payload")
    bars = parse_price_bars(fetches)
    return bars.select(
        "ticker", "date_", "open_", "high_", "low_", "close_", "volume_",
        F.col("fetched_at").alias("ingested_at"), F.lit(source).alias("source"),
    )


def parse_all_statement_fetches(payloads: DataFrame, source: str) -> DataFrame:
    fetches = distinct_fetches(payloads).select("ticker", "fetched_at", "payload")
    rows = parse_statement_rows(fetches)
    return rows.select(
        "ticker", "period_end", "statement_type", "metric_name", "value",
        F.col("fetched_at").alias("ingested_at"), F.lit(source).alias("source"),
    )


# ---------------------------------------------------------------- stores


def store_raw_prices(lake: Lake, prices: DataFrame, name: str = "raw_daily_prices") -> DataFrame:
    """Replace the raw price table, partitioned by trading date; refuse an empty load."""
    refuse_empty(prices, name)
    return lake.save_table(cluster_for_partitioned_write(prices, ["date_"]), "raw", name, partition_by=["date_"])


def store_raw_company_info(lake: Lake, info: DataFrame, name: str = "raw_company_info") -> DataFrame:
    refuse_empty(info, name)
    return lake.save_table(info, "raw", name)


def store_raw_financials(lake: Lake, rows: DataFrame, name: str = "raw_financials") -> DataFrame:
    refuse_empty(rows, name)
    return lake.save_table(rows, "raw", name)


def ingest_all_feeds(
    lake: Lake,
    lines: DataFrame,
    price_payloads: DataFrame,
    info_payloads: DataFrame,
    statement_payloads: DataFrame,
    ingested_at,
    source: str,
) -> DataFrame:
    """Load the three feeds with one batch stamp; one row per feed.

    feed, entries (universe lines), tickers_loaded (distinct tickers with a
    written row; for company info only rows with an attribute count) and rows
    written.  A failing feed is reported with zero rows and does not stop
    the others.
    """
    spark = lines.sparkSession
    entries = lines.count()
    reports = []

    def summary(feed: str, stored: DataFrame | None, loaded_cond=None) -> DataFrame:
        if stored is None:
            stats = spark.range(1).select(F.lit(0).cast("bigint").alias("tickers_loaded"), F.lit(0).cast("bigint").alias("rows"))
        else:
            loaded = F.col("ticker") if loaded_cond is None else F.when(loaded_cond, F.col("ticker"))
            stats = stored.agg(
                F.count_distinct(loaded).alias("tickers_loaded"), F.count(F.lit(1)).alias("rows")
            )
        return stats.select(F.lit(feed).alias("feed"), F.lit(entries).cast("bigint").alias("entries"), "tickers_loaded", "rows")

    try:
        stored = store_raw_prices(lake, ingest_prices(lines, price_payloads, ingested_at, source))
    except Exception as error:
        log.warning("feed not loaded: %s", error)
        stored = None
    reports.append(summary("prices", stored))
    try:
        stored = store_raw_company_info(lake, ingest_company_info(lines, info_payloads, ingested_at, source))
    except Exception as error:
        log.warning("feed not loaded: %s", error)
        stored = None
    any_attr = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in INFO_ATTRIBUTES])
    reports.append(summary("company_info", stored, any_attr))
    try:
        stored = store_raw_financials(lake, ingest_financials(lines, statement_payloads, ingested_at, source))
    except Exception as error:
        log.warning("feed not loaded: %s", error)
        stored = None
    reports.append(summary("financials", stored))
    return reduce(DataFrame.unionByName, reports)


FEEDS = [("prices", "price_payloads"), ("info", "info_payloads"), ("statements", "statement_payloads")]


def ingestion_failure_report(lines: DataFrame, payloads_by_feed: dict[str, DataFrame]) -> DataFrame:
    """(ticker, feed, reason) for every universe ticker whose newest payload cannot be loaded."""
    tickers = lines.select("ticker").distinct()
    parts = []
    for feed, _ in FEEDS:
        newest = newest_payload(payloads_by_feed[feed]).select("ticker", "payload", F.lit(True).alias("__seen"))
        joined = tickers.join(newest, "ticker", "left")
        reason = F.when(F.col("__seen").isNull(), F.lit("missing")).otherwise(payload_failure_reason(F.col("payload"), feed))
        parts.append(joined.select("ticker", F.lit(feed).alias("feed"), reason.alias("reason")))
    return reduce(DataFrame.unionByName, parts).where(F.col("reason").isNotNull())


def load_index_csv(lake: Lake, us_path: str, au_path: str) -> DataFrame:
    """Replace both stored index lists by their CSV files, store the report of the list checks, return all labelled lines."""
    files = {"us_index_tickers": us_path, "au_index_tickers": au_path}
    lists = {name: lake.save_table(read_index_csv(lake.spark, path), "raw", name) for name, path in files.items()}
    lake.save_table(run_checks_report(lists, index_list_rules()), "quality", "index_list_checks")
    return index_membership(*lists.values())


def merge_landings(target: DataFrame, landed: DataFrame, keys=("ticker", "date_"), order: str = "ingested_at") -> DataFrame:
    """Upsert: one row per key from target and landed rows, the newest landing winning."""
    cols = target.columns
    both = target.select(*cols).unionByName(landed.select(*cols))
    return latest_landing(both, list(keys), order).select(*cols)


def merge_into(lake: Lake, landed: DataFrame, name: str = "raw_daily_prices", layer: str = "raw", keys=("ticker", "date_")) -> DataFrame:
    """Upsert landed rows into a stored table, each key keeping its newest landing.

    The merged table is a new version in the stored one's layout, so a stop midway
    loses nothing, and rerunning with the same rows gives the same table.  Where the
    partition column is a key, only the partitions of landed rows are written anew.
    """
    if not lake.exists(layer, name):
        return lake.save_table(latest_landing(landed, list(keys)), layer, name)
    stored, by = lake.read(layer, name), lake.partition_column(layer, name)
    if not by:
        return lake.save_table(merge_landings(stored, landed, keys), layer, name)
    if by not in keys:
        return lake.save_table(cluster_for_partitioned_write(merge_landings(stored, landed, keys), [by]), layer, name, partition_by=[by])
    touched = partition_values(landed, by)
    merged = merge_landings(stored.where(F.col(by).isin(touched)), landed, keys)
    return lake.replace_partitions(cluster_for_partitioned_write(merged, [by]), layer, name, touched)


def append_batch(
    lake: Lake,
    batch: DataFrame,
    name: str = "raw_daily_prices",
    layer: str = "raw",
    batch_column: str = "ingested_at",
    merge_schema: bool = False,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Append a batch to a stored table without key matching; a rerun appends it once.

    Only rows of the batch that the table does not hold yet are written, each as
    often as it is missing, so a rerun completes a batch that a stop cut short.
    Stored rows are compared only within the batch's stamps and partitions.  The stored
    table keeps its layout; ``partition_by`` is that of a new one.
    """
    if not lake.exists(layer, name):
        rows = cluster_for_partitioned_write(batch, partition_by) if partition_by else batch
        return lake.save_table(rows, layer, name, partition_by=partition_by)
    stamps = batch.agg(F.min(batch_column).alias("first"), F.max(batch_column).alias("last")).first()
    if stamps["first"] is None:
        return lake.register(layer, name, merge_schema)
    stored = lake.read(layer, name, merge_schema).where(F.col(batch_column).between(stamps["first"], stamps["last"]))
    if by := lake.partition_column(layer, name):
        stored = stored.where(F.col(by).isin(partition_values(batch, by)))
    known = [F.col(c) if c in stored.columns else F.lit(None).cast(t).alias(c) for c, t in batch.dtypes]
    missing = batch.exceptAll(stored.select(*known))
    return lake.append(missing.checkpoint() if by else missing, layer, name, merge_schema)


def write_prices_by_date(lake: Lake, raw: DataFrame, name: str = "raw_daily_prices_by_date") -> DataFrame:
    """Store raw prices with one folder per trading date and read the table back."""
    stored = lake.save_table(cluster_for_partitioned_write(raw, ["date_"]), "raw", name, partition_by=["date_"])
    return stored.select(*PRICE_COLUMNS)


def backfill_prices(lake: Lake, load: DataFrame, start, end=None, name: str = "raw_daily_prices") -> DataFrame:
    """Reload a range of dates: ``load`` replaces what the stored table holds of its tickers from ``start`` up to before ``end``.

    A loaded ticker's old bars in the range go even on dates without a new one; tickers
    without a loaded bar keep theirs.  Only partitions in the range are written anew, and
    the table changes in one step, so a stop loses nothing and a rerun gives the same.
    """
    load = store_beside(lake, in_range(load, start, end), f"{name}_load")
    stored = in_range(lake.read("raw", name), start, end)
    kept = stored.join(load.select("ticker").distinct(), "ticker", "left_anti").select(*stored.columns)
    dates = partition_values(stored.select("date_").union(load.select("date_")), "date_")
    rows = cluster_for_partitioned_write(kept.unionByName(load), ["date_"])
    return lake.replace_partitions(rows, "raw", name, dates).select(*PRICE_COLUMNS)


def withdraw_batch(lake: Lake, first, last, name: str = "raw_daily_prices") -> DataFrame:
    """Take the landings stamped from ``first`` up to before ``last`` out of the stored prices; returns what remains.

    They go to ``<name>_withdrawn``, repeats included, before they leave the table, so a
    stop in between loses none and a rerun moves none twice.  Only their dates are written anew.
    """
    stored = lake.read("raw", name)
    faulty = in_range(stored, first, last, "ingested_at")
    dates = partition_values(faulty, "date_")
    if dates:
        append_batch(lake, faulty, f"{name}_withdrawn")
        touched = stored.where(F.col("date_").isin(dates))
        sound = (F.col("ingested_at") < F.lit(first).cast("timestamp")) | (F.col("ingested_at") >= F.lit(last).cast("timestamp"))
        rows = touched.where(F.coalesce(sound, F.lit(True)))
        lake.replace_partitions(cluster_for_partitioned_write(rows, ["date_"]), "raw", name, dates)
    return lake.read("raw", name)


def store_beside(lake: Lake, df: DataFrame, name: str) -> DataFrame:
    """Store rows that several steps read in the lake's staging layer."""
    return lake.save_table(df, "staging", name)
