"""Bronze, silver and gold models as DataFrame functions.

Each model is a pure function of its input DataFrames; storing a model is
left to :class:`equilake.sources.lake.Lake`.  Plans are chosen so that the
expensive steps scale with the data rather than with one key:

* Re-landings are collapsed by an aggregate (partial aggregation map-side)
  before anything is partitioned by ticker.
* The previous-close window, the running peak and the per-ticker statistics
  share one ``partitionBy(ticker).orderBy(date)`` layout, so the snapshot
  costs one shuffle of the deduplicated prices.
* Per-ticker lookups (company info, latest statement) are left to the
  optimiser: adaptive execution turns them into broadcast joins when the
  measured side is small and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.functions import scalars as S
from equilake.operators.reshape import nan_columns_to_null, pivot_statements
from equilake.operators.rows import latest_landing, latest_per_key, previous_value, running_max
from equilake.schemas import (
    INFO_DOUBLE_COLUMNS,
    METRIC_COLUMNS,
    PRICE_DOUBLE_COLUMNS,
    RAW_COMPANY_INFO_SCHEMA,
    RAW_FINANCIALS_SCHEMA,
    RAW_PRICE_SCHEMA,
    SNAPSHOT_FUNDAMENTALS,
    TRACKED_METRICS,
    TRADING_DAYS_PER_YEAR,
)

# ---------------------------------------------------------------- bronze

BRONZE_PRICE_COLUMNS = [f.name for f in RAW_PRICE_SCHEMA.fields]
BRONZE_COMPANY_INFO_COLUMNS = [f.name for f in RAW_COMPANY_INFO_SCHEMA.fields]
BRONZE_FINANCIALS_COLUMNS = [f.name for f in RAW_FINANCIALS_SCHEMA.fields]


def bronze_daily_prices(raw: DataFrame) -> DataFrame:
    """Fixed 9-column projection of the raw prices; no filter, no dedupe."""
    return raw.select(*BRONZE_PRICE_COLUMNS)


def bronze_company_info(raw: DataFrame) -> DataFrame:
    """Fixed 25-column projection of the raw fundamentals."""
    return raw.select(*BRONZE_COMPANY_INFO_COLUMNS)


def bronze_financials(raw: DataFrame) -> DataFrame:
    """Fixed 7-column projection of the raw statements."""
    return raw.select(*BRONZE_FINANCIALS_COLUMNS)


# ---------------------------------------------------------------- silver

SILVER_PRICE_COLUMNS = [
    "ticker",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "prev_close",
    "daily_return",
    "log_return",
    "ingested_at",
    "source",
]


def highest_bars(bronze: DataFrame) -> DataFrame:
    """Of several bars of a ticker and date in one landing, the one with the highest close; a NULL or NaN close only if all are."""
    rest = [c for c in bronze.columns if c not in ("ticker", "date_", "ingested_at")]
    best = F.max(F.struct(F.nanvl("close_", F.lit(None).cast("double")).alias("close"), *rest)).alias("bar")
    return bronze.groupBy("ticker", "date_", "ingested_at").agg(best).select("ticker", "date_", "ingested_at", "bar.*").select(*bronze.columns)


def deduplicated_prices(bronze: DataFrame) -> DataFrame:
    """One row per (ticker, date): the newest landing, NaN prices as NULL, silver names."""
    latest = latest_landing(bronze.select(*BRONZE_PRICE_COLUMNS), ["ticker", "date_"])
    return nan_columns_to_null(latest, PRICE_DOUBLE_COLUMNS).select(
        "ticker",
        F.col("date_").alias("date"),
        F.col("open_").alias("open"),
        F.col("high_").alias("high"),
        F.col("low_").alias("low"),
        F.col("close_").alias("close"),
        F.col("volume_").alias("volume"),
        "ingested_at",
        "source",
    )


def silver_daily_prices(bronze: DataFrame) -> DataFrame:
    """Deduplicated prices with the previous close and simple and log returns.

    prev_close is the close of the ticker's previous row by date, whatever the
    gap, NULLs not skipped.  Returns are rounded to 6 places.  Rows with a NULL
    close stay.
    """
    return with_returns(deduplicated_prices(bronze))


def with_returns(prices: DataFrame, *also: str) -> DataFrame:
    """Silver prices from one row per ticker and date; columns in ``also`` stay beside them."""
    with_prev = prices.withColumn("prev_close", previous_value("close"))
    return with_prev.select(
        "ticker",
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "prev_close",
        S.simple_return("close", "prev_close").alias("daily_return"),
        S.log_return("close", "prev_close").alias("log_return"),
        "ingested_at",
        "source",
        *also,
    )


def silver_company_info(bronze: DataFrame) -> DataFrame:
    """One current row per non-NULL ticker (newest ingested_at); NaN doubles to NULL."""
    rows = bronze.select(*BRONZE_COMPANY_INFO_COLUMNS).where(F.col("ticker").isNotNull())
    latest = latest_landing(rows, ["ticker"])
    return nan_columns_to_null(latest, INFO_DOUBLE_COLUMNS).select(*BRONZE_COMPANY_INFO_COLUMNS)


SILVER_FINANCIALS_COLUMNS = ["ticker", "period_end", "fiscal_year", *METRIC_COLUMNS, "net_debt", "ingested_at", "source"]


def silver_financials(bronze: DataFrame) -> DataFrame:
    """Wide statements: one row per (ticker, period_end), fiscal_year and net_debt."""
    wide = pivot_statements(bronze, TRACKED_METRICS)
    return wide.select(
        "ticker",
        "period_end",
        S.fiscal_year("period_end").alias("fiscal_year"),
        *METRIC_COLUMNS,
        S.net_debt("total_debt", "cash").alias("net_debt"),
        "ingested_at",
        "source",
    )


# ---------------------------------------------------------------- gold

DIM_SECURITY_COLUMNS = [
    "ticker",
    "company_name",
    "sector",
    "industry",
    "country",
    "currency",
    "exchange",
    "market_index",
]


def dim_security(company: DataFrame, index_lines: DataFrame) -> DataFrame:
    """Provider descriptions per ticker with exchange and index from the index lists.

    ``company`` is silver company info, ``index_lines`` the labelled lines of
    both lists.  One row per ticker and matching line (exact match); a ticker on
    no line keeps one row with NULL exchange and index.
    """
    lines = index_lines.select("ticker", "exchange", "market_index")
    return company.where(F.col("ticker").isNotNull()).join(lines, "ticker", "left").select(*DIM_SECURITY_COLUMNS)


FACT_ANNUAL_COLUMNS = ["ticker", "fiscal_year", "period_end", *[("book_equity" if c == "equity" else c) for c in METRIC_COLUMNS], "net_debt"]


def fact_annual_financials(financials: DataFrame) -> DataFrame:
    """Silver statement rows without audit columns, equity renamed book_equity."""
    keyed = financials.where(
        F.col("ticker").isNotNull() & F.col("fiscal_year").isNotNull() & F.col("period_end").isNotNull()
    )
    return keyed.withColumnRenamed("equity", "book_equity").select(*FACT_ANNUAL_COLUMNS)


RISK_COLUMNS = [
    "ticker",
    "trading_days",
    "date_from",
    "date_to",
    "annualised_return",
    "annualised_volatility",
    "sharpe_ratio",
    "max_drawdown",
]


def drawdown(close: str = "close", peak: str = "peak"):
    """(close - peak) / peak where the close is known and the peak positive, else NULL."""
    c, p = F.col(close), F.col(peak)
    return F.when(c.isNotNull() & (p > 0), (c - p) / p)


def history_coverage(prices: DataFrame) -> DataFrame:
    """Per ticker, over rows with a log return: trading_days, date_from, date_to."""
    rets = prices.where(F.col("log_return").isNotNull())
    return rets.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trading_days"), F.min("date").alias("date_from"), F.max("date").alias("date_to")
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Per ticker, the lowest (close - running peak) / peak over its whole history, 4 places."""
    staged = prices.select("ticker", "close", running_max("close").alias("peak"))
    return staged.groupBy("ticker").agg(F.round(F.min(drawdown()), 4).alias("max_drawdown"))


def risk_statistics(prices: DataFrame, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Full-history return statistics and worst drawdown per ticker.

    ``prices`` is silver prices.  Statistics are over rows with a log return
    (so date_from is normally the second price date); the drawdown is over
    rows with a close and a positive running peak, the first price included.
    A ticker without any log return has no row.
    """
    peak = running_max("close")
    staged = prices.select("ticker", "date", "close", "log_return", peak.alias("peak"))
    has_ret = F.col("log_return").isNotNull()
    agg = staged.groupBy("ticker").agg(
        F.count("log_return").alias("trading_days"),
        F.min(F.when(has_ret, F.col("date"))).alias("date_from"),
        F.max(F.when(has_ret, F.col("date"))).alias("date_to"),
        S.annualised_mean("log_return", periods).alias("r"),
        S.annualised_stddev("log_return", periods).alias("v"),
        F.min(drawdown()).alias("dd"),
    )
    return agg.where(F.col("trading_days") > 0).select(
        "ticker",
        "trading_days",
        "date_from",
        "date_to",
        F.round("r", 4).alias("annualised_return"),
        F.round("v", 4).alias("annualised_volatility"),
        S.sharpe_ratio("r", "v").alias("sharpe_ratio"),
        F.round("dd", 4).alias("max_drawdown"),
    )


SNAPSHOT_COLUMNS = [*RISK_COLUMNS, *SNAPSHOT_FUNDAMENTALS, "enterprise_value", "ev_ebitda"]


def latest_financials(financials: DataFrame) -> DataFrame:
    """Each ticker's silver statement row with the greatest period_end, NULLs kept."""
    return latest_per_key(financials.where(F.col("ticker").isNotNull()), "ticker", "period_end", unique_order=True)


def fact_security_snapshot(
    prices: DataFrame, company: DataFrame, financials: DataFrame, periods: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Risk statistics, 16 carried fundamentals, enterprise value and EV/EBITDA per ticker.

    Driven by the return statistics: one row per ticker with a log return.
    Valuation uses the newest statement row even when its values are NULL.
    """
    stats = risk_statistics(prices, periods)
    info = company.select("ticker", *SNAPSHOT_FUNDAMENTALS)
    latest = latest_financials(financials).select("ticker", "net_debt", "ebitda")
    joined = stats.join(info, "ticker", "left").join(latest, "ticker", "left")
    ev = S.enterprise_value("market_cap", "net_debt")
    return joined.select(
        *RISK_COLUMNS,
        *SNAPSHOT_FUNDAMENTALS,
        ev.alias("enterprise_value"),
        S.ev_ebitda(ev, "ebitda").alias("ev_ebitda"),
    )
