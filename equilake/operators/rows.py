"""Row-level operators: newest landing per key, series windows and top-k.

Design notes for large tables:

* :func:`latest_landing` is an aggregate (``max`` of a struct led by the
  ordering column), so Spark collapses re-landings map-side before the
  shuffle.  A key landed thousands of times (a hot ticker re-landed with
  every batch) is reduced in each map task and never gathered whole.
* The per-ticker windows run after that reduction, when a ticker holds at
  most one row per trading date; a ticker's series is bounded by the
  calendar, not by the number of landings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_landing(df: DataFrame, keys: Sequence[str], order: str = "ingested_at") -> DataFrame:
    """Keep, for each key, the row with the greatest ``order`` value.

    Rows tied on key and order must be identical (exact repeats of one
    landing), so the pick is deterministic.  Column order is preserved.
    Each column is its own ``max_by`` aggregate, so the optimiser drops the
    columns a query does not use, and a hash aggregate is used when the
    remaining columns are fixed-width.
    """
    keys = list(keys)
    aggs = []
    for c in df.columns:
        if c in keys:
            continue
        if c == order:
            aggs.append(F.max(order).alias(order))
        else:
            aggs.append(F.max_by(c, order).alias(c))
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def series_window(key: str = "ticker", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def previous_value(value: str, key: str = "ticker", order: str = "date") -> Column:
    """Value of the key's previous row by order, whatever the gap; NULLs are not skipped."""
    return F.lag(value).over(series_window(key, order))


def running_max(value: str, key: str = "ticker", order: str = "date") -> Column:
    """Highest non-null value of the key so far, current row included."""
    w = series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.max(value).over(w)


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: str, unique_order: bool = False) -> DataFrame:
    """Top-1 per key: each key's row with the greatest ``order``.

    Uses ``row_number`` so that Spark plans a ``WindowGroupLimit`` that trims
    each group before the shuffle.  Unless ``unique_order`` says that
    (key, order) is unique, ties on ``order`` are broken by the full row so
    the pick is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [] if unique_order else [c for c in df.columns if c not in keys and c != order]
    tiebreak = [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(), *tiebreak)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def top_k_per_key(
    df: DataFrame, key: str, order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each key under ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column in ascending byte order."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5, position: str = "position") -> DataFrame:
    """The first ``n`` rows under a total order, numbered from 1.

    ``orderBy().limit()`` plans a ``TakeOrderedAndProject``: each task keeps
    its own top ``n`` and only those reach the final merge.
    """
    top = df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
    w = Window.orderBy(*[F.col(c).asc() for c in order])
    return top.select(F.row_number().over(w).cast("int").alias(position), *df.columns)
