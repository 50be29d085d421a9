"""Reports, profiles and audits over the raw and silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.functions.scalars import nan_to_null
from equilake.operators.reshape import filter_date_range, unpivot_metrics
from equilake.operators.rows import latest_per_key, preview_rows, sorted_distinct
from equilake.schemas import (
    INFO_DOUBLE_COLUMNS,
    METRIC_COLUMNS,
    PRICE_DOUBLE_COLUMNS,
    TRACKED_METRICS,
)

# ------------------------------------------------------------ silver reports


def latest_close_per_ticker(prices: DataFrame) -> DataFrame:
    """Each ticker's greatest date with a non-NULL close, and that close."""
    last = F.max(F.struct("date", "close")).alias("last")
    return (
        prices.where(F.col("close").isNotNull())
        .groupBy("ticker")
        .agg(last)
        .select("ticker", F.col("last.date").alias("last_date"), F.col("last.close").alias("last_close"))
    )


def latest_financials_per_ticker(financials: DataFrame) -> DataFrame:
    """Each ticker's silver statement row with the greatest period_end, no fallback."""
    return latest_per_key(financials.where(F.col("ticker").isNotNull()), "ticker", "period_end", unique_order=True).select(
        *financials.columns
    )


def statement_metric_coverage(financials: DataFrame) -> DataFrame:
    """Number of the tracked metric columns that are non-NULL per (ticker, period_end)."""
    present = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in METRIC_COLUMNS])
    return financials.select("ticker", "period_end", "fiscal_year", present.cast("int").alias("metrics_present"))


def unpivot_financials(financials: DataFrame) -> DataFrame:
    """Wide statement rows back to one row per metric (17 metrics plus net_debt), NULLs kept."""
    return unpivot_metrics(financials, ["ticker", "period_end"], [*METRIC_COLUMNS, "net_debt"], "metric", "value")


# ------------------------------------------------------------ raw reports


def prices_in_date_range(raw: DataFrame, start="2015-01-01", end=None) -> DataFrame:
    """Raw rows with start <= date_ < end; no end means no upper bound."""
    return filter_date_range(raw, "date_", start, end)


def distinct_price_tickers(raw: DataFrame) -> DataFrame:
    return sorted_distinct(raw, "ticker")


def distinct_statement_types(raw: DataFrame) -> DataFrame:
    return sorted_distinct(raw, "statement_type")


def preview_price_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    return preview_rows(raw, ["ticker", "date_", "ingested_at"], n)


def price_revision_audit(raw: DataFrame) -> DataFrame:
    """(ticker, date_) landed at two or more distinct times, with the close revision.

    Exact repeats of one landing collapse in the first (partially aggregated)
    step, so a heavily re-landed ticker is reduced before the second shuffle.
    """
    landings = raw.groupBy("ticker", "date_", "ingested_at").agg(F.max(nan_to_null("close_")).alias("close"))
    per_key = landings.groupBy("ticker", "date_").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min(F.struct("ingested_at", "close")).alias("first"),
        F.max(F.struct("ingested_at", "close")).alias("last"),
    )
    first, last = F.col("first.close"), F.col("last.close")
    return per_key.where(F.col("landings") >= 2).select(
        "ticker",
        "date_",
        "landings",
        "first_ingested_at",
        "last_ingested_at",
        first.alias("first_close"),
        last.alias("last_close"),
        F.when(first != 0, F.try_divide(last, first) - F.lit(1.0)).alias("close_change"),
    )


def weekend_dated_prices(raw: DataFrame) -> DataFrame:
    """Tickers with rows dated on a Saturday or Sunday, repeats counted."""
    weekend = raw.where(F.dayofweek("date_").isin(1, 7))
    return weekend.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("weekend_rows"),
        F.min("date_").alias("first_weekend_date"),
        F.max("date_").alias("last_weekend_date"),
    )


def index_overlap(us_lines: DataFrame, au_lines: DataFrame) -> DataFrame:
    """Tickers with more than one line across both index lists."""
    lines = us_lines.select("ticker", F.lit(1).alias("us"), F.lit(0).alias("au")).unionByName(
        au_lines.select("ticker", F.lit(0).alias("us"), F.lit(1).alias("au"))
    )
    counts = lines.groupBy("ticker").agg(
        F.sum("us").cast("bigint").alias("us_lines"), F.sum("au").cast("bigint").alias("au_lines")
    )
    return counts.where(F.col("us_lines") + F.col("au_lines") > 1)


def _tracked_condition():
    return reduce(
        lambda a, b: a | b,
        [(F.col("statement_type") == s) & (F.col("metric_name") == m) for s, m, _ in TRACKED_METRICS],
    )


def untracked_metric_names(raw: DataFrame) -> DataFrame:
    """(statement_type, metric_name) pairs the wide pivot ignores, with rows and tickers."""
    rows = raw.where(~F.coalesce(_tracked_condition(), F.lit(False)))
    return rows.groupBy("statement_type", "metric_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("ticker").alias("tickers")
    )


def statement_restatement_audit(raw: DataFrame) -> DataFrame:
    """Statement keys landed with two or more distinct values, and which one survives."""
    v = nan_to_null("value")
    keys = ["ticker", "period_end", "statement_type", "metric_name"]
    agg = raw.groupBy(*keys).agg(
        F.count_distinct(v).alias("versions"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.max(F.struct(F.col("ingested_at"), v.alias("v"))).alias("latest"),
    )
    return agg.where(F.col("versions") >= 2).select(
        *keys, "versions", "min_value", "max_value", F.col("latest.v").alias("latest_value")
    )


def nan_value_report(prices: DataFrame, company: DataFrame, financials: DataFrame) -> DataFrame:
    """NaN and NULL counts of every double column of the three raw tables."""

    def one(table: str, df: DataFrame, cols: list[str]) -> DataFrame:
        aggs = []
        for c in cols:
            aggs += [
                F.count_if(F.isnan(c)).alias(f"{c}__nan"),
                F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            ]
        row = df.agg(F.count(F.lit(1)).alias("__total"), *aggs)
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__nan").alias("nan_rows"),
                        F.col(f"{c}__null").alias("null_rows"),
                    )
                    for c in cols
                ]
            )
        )
        return row.select(F.lit(table).alias("table_name"), stack.alias("s"), "__total").select(
            "table_name",
            "s.column_name",
            F.col("s.nan_rows").cast("bigint").alias("nan_rows"),
            F.col("s.null_rows").cast("bigint").alias("null_rows"),
            F.col("__total").cast("bigint").alias("total"),
        )

    return (
        one("raw_daily_prices", prices, PRICE_DOUBLE_COLUMNS)
        .unionByName(one("raw_company_info", company, INFO_DOUBLE_COLUMNS))
        .unionByName(one("raw_financials", financials, ["value"]))
    )


def profile_raw_prices(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("date_").alias("first_date"),
        F.max("date_").alias("last_date"),
    )


def approx_price_profile(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and date range exactly, distinct tickers from a HyperLogLog++ sketch."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("ticker", rsd).alias("approx_tickers"),
        F.min("date_").alias("first_date"),
        F.max("date_").alias("last_date"),
    )


def profile_raw_financials(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("metric_name").alias("metrics"),
        F.sort_array(F.collect_set("statement_type")).alias("statement_types"),
        F.min("period_end").alias("first_period"),
        F.max("period_end").alias("last_period"),
    )


COVERAGE_FIELDS = ["pe_ratio_ttm", "price_to_book", "dividend_yield", "return_on_equity", "market_cap"]


def company_info_coverage(raw: DataFrame, fields=tuple(COVERAGE_FIELDS)) -> DataFrame:
    """Rows carrying each field (neither NULL nor NaN) against all rows."""
    aggs = [F.count(nan_to_null(F.col(c).cast("double"))).alias(c) for c in fields]
    row = raw.agg(F.count(F.lit(1)).alias("__total"), *aggs)
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("filled")) for c in fields])
    )
    return row.select(stack.alias("s"), "__total").select(
        "s.field", F.col("s.filled").cast("bigint").alias("filled"), F.col("__total").cast("bigint").alias("total")
    )


def universe_counts(lines: DataFrame) -> DataFrame:
    """Lines per market index plus a total row with NULL market_index."""
    return lines.rollup("market_index").agg(F.count(F.lit(1)).alias("lines"))
