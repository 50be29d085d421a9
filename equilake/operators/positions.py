"""Exact order statistics without gathering a group into one task.

A group of the security universe (a sector, or the whole universe) grows
with the number of tickers, so exact medians and ranks are not computed
with a per-group window or a per-group buffer.  Instead the rows are
range-partitioned on (group, value), so a large group is spread over many
tasks, and each row gets its position in the global order from
``monotonically_increasing_id`` (partition index in the high bits, row
number within the partition in the low bits).  One row per (group,
partition) with its count turns into prefix offsets, and a row's position
within its group is its offset plus its place inside the partition.

The numbered rows are checkpointed once, so every consumer sees the same
numbering even if a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1
_ALL = "__all"


def group_positions(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows with a non-NULL ``value`` plus ``position`` (1-based, ascending) and ``n`` within their group.

    Groups are the distinct values of ``by`` (NULL is a group of its own);
    with no ``by`` all rows form one group.  Equal values get consecutive
    positions in an arbitrary order.
    """
    keys = list(by) or [_ALL]
    rows = df.where(F.col(value).isNotNull())
    if not by:
        rows = rows.withColumn(_ALL, F.lit(0))
    vals = rows.select(*keys, F.col(value).alias("__v"))
    order = [F.col(c).asc_nulls_first() for c in keys] + [F.col("__v").asc()]
    numbered = (
        vals.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__id", F.monotonically_increasing_id())
        .select(
            *keys,
            "__v",
            F.shiftright("__id", 33).alias("__part"),
            F.col("__id").bitwiseAND(F.lit(_LOW_BITS)).alias("__pos"),
        )
        .checkpoint(eager=True)
    )
    pieces = numbered.groupBy(*keys, "__part").agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__pos").alias("__start")
    )
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"__key{i}" for i, c in enumerate(keys)}
    pieces = pieces.select(
        *[F.col(c).alias(renamed[c]) for c in keys],
        F.col("__part").alias("__piece"),
        "__start",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__before"),
        F.sum("__cnt").over(Window.partitionBy(*keys)).alias("n"),
    )
    cond = F.col("__part") == F.col("__piece")
    for c in keys:
        cond = cond & F.col(c).eqNullSafe(F.col(renamed[c]))
    joined = numbered.join(pieces, cond)
    out = joined.select(
        *keys,
        F.col("__v").alias(value),
        (F.col("__before") + F.col("__pos") - F.col("__start") + 1).alias("position"),
        "n",
    )
    return out.drop(_ALL) if not by else out


def exact_medians(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count)."""
    pos = group_positions(df, by, value)
    n = F.col("n")
    low = F.floor((n + 1) / 2)
    high = F.ceil((n + 1) / 2)
    middle = pos.where((F.col("position") == low) | (F.col("position") == high))
    if by:
        return middle.groupBy(*by).agg(F.avg(value).alias(name))
    return middle.agg(F.avg(value).alias(name))


def group_rank(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``rank`` per group by ascending value: 1 + rows with a strictly lower value; ties share it.

    Returns the group columns, ``value`` and ``rank`` for each distinct value.
    """
    pos = group_positions(df, by, value)
    return pos.groupBy(*by, value).agg(F.min("position").alias("rank"))
