"""How companies, markets and security descriptions develop over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.operators.reshape import nan_columns_to_null
from equilake.schemas import INFO_ATTRIBUTES, INFO_DOUBLE_COLUMNS
from equilake.sources.payloads import parse_info_attributes

DESCRIPTION = ["company_name", "sector", "industry", "country", "currency"]


def _ratio(value: Column, base: Column) -> Column:
    """``value / base`` where the base is positive, else NULL."""
    return F.when(base > 0, value / base)


def annual_fundamental_trends(annual: DataFrame, prices: DataFrame) -> DataFrame:
    """Growth, margin, return on equity and price-earnings ratio of every annual statement.

    Growth compares with the ticker's statement before, whatever the gap.  The
    price is the last known close on or before the period's end: statements and
    closes are put in one order by date, so no statement meets more than one price.
    """
    closes = prices.where(F.col("close").isNotNull()).select(
        "ticker", F.col("date").alias("day"), F.struct("date", "close").alias("last"), F.lit(None).alias("row")
    )
    statements = annual.select("ticker", F.col("period_end").alias("day"), F.lit(None).alias("last"), F.struct(*annual.columns).alias("row"))
    so_far = Window.partitionBy("ticker").orderBy("day", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    dated = closes.unionByName(statements).withColumn("last", F.last("last", ignorenulls=True).over(so_far))
    rows = dated.where(F.col("row").isNotNull()).select("row.*", "last")
    series = Window.partitionBy("ticker").orderBy("period_end")
    return rows.select(
        "ticker",
        "fiscal_year",
        "period_end",
        F.lag("period_end").over(series).alias("prior_period_end"),
        (_ratio(F.col("revenue"), F.lag("revenue").over(series)) - 1).alias("revenue_growth"),
        _ratio(F.col("net_income"), F.col("revenue")).alias("net_margin"),
        _ratio(F.col("net_income"), F.col("book_equity")).alias("return_on_equity"),
        F.col("last.date").alias("close_date"),
        F.col("last.close").alias("close"),
        _ratio(F.col("last.close"), F.col("eps_diluted")).alias("pe_ratio"),
    )


def market_index_levels(prices: DataFrame, index_lines: DataFrame) -> DataFrame:
    """Each market's equally weighted daily return and its level, which starts from 100 before the first date.

    A member without a return on a date is left out of that date's mean.
    """
    members = index_lines.select("market_index", "ticker").distinct()
    rows = prices.where(F.col("daily_return").isNotNull()).select("ticker", "date", "daily_return").join(members, "ticker")
    daily = rows.groupBy("market_index", "date").agg(F.count(F.lit(1)).alias("members"), F.avg("daily_return").alias("index_return"))
    so_far = Window.partitionBy("market_index").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("level", 100 * F.product(1 + F.col("index_return")).over(so_far))


def dim_security_history(company: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every version of each security's description with its period of validity.

    Loads are the raw company-info rows at their load time and the provider payloads
    at their fetch time; a payload counts before a row of the same time, and loads
    without any attribute are failed fetches.  A version lasts while the
    description stays exactly the same.
    """
    landed = nan_columns_to_null(company, INFO_DOUBLE_COLUMNS).withColumn("at", F.col("ingested_at")).withColumn("direct", F.lit(0))
    fetched = parse_info_attributes(payloads.select("ticker", F.col("fetched_at").alias("at"), "payload")).withColumn("direct", F.lit(1))
    columns = ["ticker", "at", "direct", *INFO_ATTRIBUTES]
    loads = landed.select(*columns).unionByName(fetched.select(*columns))
    loads = loads.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in INFO_ATTRIBUTES]))
    loads = loads.withColumn("text", F.struct(*DESCRIPTION))
    loads = loads.groupBy("ticker", "at").agg(F.max_by("text", "direct").alias("text"))
    series = Window.partitionBy("ticker").orderBy("at")
    first = loads.withColumn("before", F.lag("text").over(series)).where(~F.col("text").eqNullSafe(F.col("before")))
    versions = first.withColumn("valid_to", F.lead("at").over(series))
    return versions.select("ticker", "text.*", F.col("at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
