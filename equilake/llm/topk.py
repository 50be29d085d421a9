"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers.  The index keeps, for a block of vectors,
one bitmap per dimension and bit: bit ``i`` of a slice says whether vector ``i``
has that bit in that dimension.  A query adds the slices of its dimensions,
weighted by its own components, with carry-save bitmap arithmetic; this yields
the bitmaps of the scores' bits for the whole block.  The best rows are chosen
from the most significant score slice downward; rows that still tie at the
boundary are resolved exactly by their ids.  Each block gives its k best per
query, and the k best of those are the answer.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.common import store

#: Components in an index block, which bounds its memory at any vector length, and the
#: fewest vectors worth a block of their own where cores would stand idle.
BLOCK_CELLS, LEAST_ROWS = 1 << 22, 1 << 10


def quantised(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``: floor(scale * x) per component; vectors that are NULL, empty or hold a non-finite component go."""
    wide = F.transform(df[vector], lambda x: x.cast("double"))
    sound = F.size(wide).__gt__(0) & F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(df[key].alias("id"), wide.alias("w"), F.coalesce(sound, F.lit(False)).alias("sound")).where("sound")
    return rows.where(F.col("id").isNotNull()).select("id", F.transform("w", lambda x: F.floor(x * scale)).alias("v"))


def pack_bits(rows: np.ndarray) -> np.ndarray:
    """Booleans (..., n) as bitmaps of 64-bit words, padded with zeros."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    pad = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, pad)])).view(np.uint64)


class SlicedBlock:
    """The bit slices of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = self.vectors.min(axis=0)
        above = self.vectors - self.low
        self.bits = max(1, int(above.max()).bit_length())
        self.all = pack_bits(np.ones(len(ids), bool))
        slices = np.stack([pack_bits((above.T >> b & 1).astype(bool)) for b in range(self.bits)])
        #: By bit: the slice of each dimension, then the complement of each.
        self.slices = np.concatenate([slices, slices ^ self.all], axis=1).reshape(-1, len(self.all))

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the bits of each row's score above the block's smallest possible score, least significant first.

        A negative component adds the complement of its slices instead, which
        shifts all scores of the block by the same amount.
        """
        weight, dims = np.abs(query), len(query)
        digits = [np.flatnonzero(weight >> q & 1) for q in range(int(weight.max()).bit_length())]
        digits = [d + dims * (query[d] < 0) for d in digits]
        levels = self.bits + len(digits) - 1 if digits else 0
        out, carried = [], [np.zeros((1, len(self.all)), np.uint64)]
        while len(out) < levels or carried:
            at = [digits[len(out) - b] + 2 * dims * b for b in range(self.bits) if 0 <= len(out) - b < len(digits)]
            planes = np.concatenate([*([self.slices[np.concatenate(at)]] if at else []), *carried])
            carried = []
            while len(planes) > 2:  # full adders: three planes become their sum and a carry
                n = len(planes) // 3
                x, y, z = planes[:n], planes[n : 2 * n], planes[2 * n : 3 * n]
                half = x ^ y
                carry = x & y
                planes = np.concatenate([half ^ z, planes[3 * n :]])
                half &= z
                carry |= half
                carried.append(carry)
            if len(planes) == 2:
                carried.append((planes[0] & planes[1])[None])
                planes = planes[:1] ^ planes[1:]
            out.append(planes[0] if len(planes) else np.zeros_like(self.all))
            if not any(c.any() for c in carried):
                carried = []
        return out

    def top(self, number: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best ``(id, score)`` but for the query's own row, ties to the smaller id."""
        open_rows, chosen = self.all.copy(), np.zeros_like(self.all)
        own = np.arange(*np.searchsorted(self.ids, [number, number + 1]))
        if own.size:
            mask = np.zeros(len(self.ids), bool)
            mask[own] = True
            open_rows &= ~pack_bits(mask)
        taken = 0
        for plane in reversed(self.score_slices(query)):
            high = open_rows & plane
            n = int(np.bitwise_count(high).sum())
            if taken + n > k:
                open_rows = high
            else:
                chosen |= high
                taken += n
                open_rows &= ~plane
        rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (chosen, open_rows)]
        best = np.concatenate([rows[0], rows[1][: k - taken]])  # what is left open ties; rows are in order of id
        return list(zip(self.ids[best].tolist(), (self.vectors[best] @ query).tolist()))


def _search(k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best ``k`` rows of each block for each query, from rows in order of ``size, block, asks``.

    A block's vectors come first and are indexed once; its queries then stream past.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, index = None, [], None
        for batch in batches:
            size, block, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4))
            turns = np.flatnonzero((np.diff(size) != 0) | (np.diff(block) != 0) | (np.diff(asks) != 0)) + 1
            out = []
            for first, last in itertools.pairwise([0, *turns.tolist(), batch.num_rows]):
                if first == last:
                    continue
                if at != (size[first], block[first]):
                    at, waiting, index = (size[first], block[first]), [], None
                vectors = batch.column(4).slice(first, last - first).flatten().to_numpy().reshape(last - first, -1)
                if not asks[first]:
                    waiting.append((ids[first:last], vectors))
                    continue
                if waiting:
                    index, waiting = SlicedBlock(*map(np.concatenate, zip(*waiting))), []
                if index:
                    out += [(n, *hit) for n, v in zip(ids[first:last].tolist(), vectors) for hit in index.top(n, v, k)]
            found = np.array(out, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=["query_id", "id", "score"])

    return run


def top_products(df: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, <key>, score``: for each row of ``queries`` the k rows of ``df`` with the largest inner product.

    Both have the columns ``key`` and ``vector``; a query's own row is no candidate,
    nor are vectors of another length.  Ties go to the smaller id.  Queries that
    repeat an id count once.  Scores must fit in 64 bits.
    """
    rows, asked = quantised(df, key, vector, scale), quantised(queries, key, vector, scale)
    rows = store(rows.withColumn("size", F.size("v")), "vectors")
    asked = asked.dropDuplicates(["id"]).withColumn("size", F.size("v"))
    n, cells = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(cells / BLOCK_CELLS), min(cores, math.ceil(n / LEAST_ROWS)))
    # vectors are dealt by their place, so that repeated ids spread too; each travels once, and the stated queries visit every block
    dealt = rows.select("size", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"), "id", "v")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    visits = asked.select("size", every.alias("block"), F.lit(1).alias("asks"), "id", "v")
    met = dealt.union(visits).repartition(blocks, "size", "block").sortWithinPartitions("size", "block", "asks")
    best = met.mapInArrow(_search(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
