"""Exact duplicates by an extendible-hash index of text keys on shared files.

Every text has a 64-bit key.  The directory starts as one bucket over all keys; while
a bucket is overfull it splits by the next leading bit of its keys, which doubles the
directory where needed.  Each bucket, a range of keys, belongs to one owner task.  It
chains the different texts whose keys collide and compares their bytes.  A bucket that
bits cannot split holds many copies of few texts; it gets several owners, which share
its rows out by id, and their counts are added up afterwards.

The directory has a few entries per shuffle partition, however large the corpus is.
The entries of the rows and the owners' chains are stored on the cluster's shared files.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.common import ascii_lower, store


def buckets(sizes: Mapping[int, int], bits: int, capacity: int) -> Iterator[tuple[range, int]]:
    """Slots and rows of each bucket, in key order, from the rows per slot (``bits`` leading bits of a key).

    A bucket is split in halves while it holds more than ``capacity`` rows and more than one slot.
    """
    before = [0, *accumulate(sizes.get(slot, 0) for slot in range(1 << bits))]
    waiting = [range(1 << bits)]
    while waiting:
        slots = waiting.pop()
        rows, half = before[slots.stop] - before[slots.start], len(slots) // 2
        if rows > capacity and half:
            waiting += [slots[half:], slots[:half]]
        else:
            yield slots, rows


def _slot(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def directory(entries: DataFrame, capacity: int | None = None) -> tuple[DataFrame, int, int]:
    """The directory over ``entries.key``, its bits per slot, and the number of owner tasks.

    One row per used slot: ``slot``, the bucket's ``first`` owner and its ``owners``.  By
    default ``capacity`` is the rows per shuffle partition.
    """
    spark = entries.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if capacity:
        partitions = max(1, entries.count() // capacity)
    bits = partitions.bit_length() + 2
    sizes = {r["slot"]: r["count"] for r in entries.groupBy(_slot(F.col("key"), bits).alias("slot")).count().collect()}  # at most 8 per partition
    capacity = capacity or max(1, -(-sum(sizes.values()) // partitions))
    rows, made = [], 0
    for slots, n in buckets(sizes, bits, capacity):
        owners = -(-n // capacity)
        rows += [(slot, made, owners) for slot in slots if slot in sizes]
        made += owners
    return spark.createDataFrame(rows, "slot long, first int, owners int"), bits, max(made, 1)


def exact_copies(df: DataFrame, key: str = "doc_id", text: str = "text", capacity: int | None = None) -> DataFrame:
    """One row per input row: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their bytes agree after lower-casing A-Z; NULL counts as
    the empty text.  Of equal texts the largest ``key`` stays.  A row without a key
    stays only where no row of its group has one, and a repeated row gives a
    repeated result and counts again in ``group_size``.  ``capacity`` is the number
    of rows that a bucket holds before it splits.
    """
    rows = df.select(df[key].alias("id"), ascii_lower(F.coalesce(df[text], F.lit(""))).alias("norm"))
    rows = rows.withColumn("key", F.xxhash64("norm"))
    entries = store(rows.select("id", "key", F.sha2("norm", 256).alias("digest")), "text-keys")
    slots, bits, owners = directory(entries, capacity)

    def owned(found: DataFrame) -> DataFrame:
        owner = F.col("first") + F.pmod(F.xxhash64("id"), F.col("owners")).cast("int")
        found = found.withColumn("slot", _slot(F.col("key"), bits)).join(F.broadcast(slots), "slot")
        return found.withColumn("owner", owner).drop("slot", "first", "owners")

    chains = owned(rows).repartitionById(owners, "owner").groupBy("owner", "key", "norm")
    chains = chains.agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    chains = store(chains.select("owner", "key", F.sha2("norm", 256).alias("digest"), "last", "n"), "text-index")
    same = Window.partitionBy("key", "digest")  # one row per owner of the text
    index = chains.select("owner", "key", "digest", F.max("last").over(same).alias("keep_id"), F.sum("n").over(same).alias("group_size"))
    return owned(entries).join(index, ["owner", "key", "digest"]).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
