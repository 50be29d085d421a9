"""Projections, filters and reshaping of the long and wide statement forms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.functions.scalars import nan_to_null


def to_date_value(value) -> Column:
    """A date literal or column; strings are read as ISO dates."""
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(value).cast("date")


def filter_date_range(df: DataFrame, column: str = "date_", start="2015-01-01", end=None) -> DataFrame:
    """Rows with ``start <= column < end``; no end means no upper bound."""
    cond = F.col(column) >= to_date_value(start)
    if end is not None:
        cond = cond & (F.col(column) < to_date_value(end))
    return df.where(cond)


def filter_lookback(df: DataFrame, column: str = "date", days: int = 252, as_of=None) -> DataFrame:
    """Rows dated within ``days`` calendar days up to ``as_of``, both ends inclusive.

    ``as_of`` defaults to today's date.
    """
    end = F.current_date() if as_of is None else to_date_value(as_of)
    return df.where((F.col(column) >= F.date_sub(end, days)) & (F.col(column) <= end))


def nan_columns_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in cols})


def pivot_statements(long: DataFrame, metrics: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Long statement rows to one wide row per (ticker, period_end).

    Each metric column is the largest non-NULL, non-NaN value among rows
    whose statement type and metric name both match exactly.  All rows count
    towards the groups, so a period with only untracked metrics still gets a
    row.  ``ingested_at`` and ``source`` are the group maxima.  One
    conditional aggregate per metric in a single hash aggregation, partially
    aggregated before the shuffle.
    """
    value = nan_to_null("value")
    aggs = [
        F.max(
            F.when((F.col("statement_type") == stmt) & (F.col("metric_name") == metric), value)
        ).alias(col)
        for stmt, metric, col in metrics
    ]
    return long.groupBy("ticker", "period_end").agg(
        *aggs, F.max("ingested_at").alias("ingested_at"), F.max("source").alias("source")
    )


def unpivot_metrics(
    wide: DataFrame, ids: Sequence[str], metric_cols: Sequence[str], name: str = "metric", value: str = "value"
) -> DataFrame:
    """Wide metric columns to long rows, keeping NULL values."""
    return wide.unpivot(list(ids), list(metric_cols), name, value)
