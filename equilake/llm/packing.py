"""Best-fit packing of tokenised documents into training sequences.

The plan is made over a histogram of lengths, not over documents: best-fit
decreasing places all documents of a length at once, as runs of sequences that
get so many of them each.  The histogram has at most one entry per length up
to the sequence's, so the planner's input does not grow with the corpus.  Every
piece then takes the slot that its rank within its length names.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.common import store


def plan_slots(counts: Mapping[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` of pieces per length, into sequences of ``room`` tokens.

    Returns runs ``(length, first_rank, per_sequence, first_sequence, offset)``: the
    pieces of a length, from rank ``first_rank`` on, fill consecutive sequences with
    ``per_sequence`` pieces each, from ``offset`` on.  Runs are in order of length
    and rank.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space left -> (first sequence, sequences)
    spaces: list[int] = []
    made = 0

    def leave(space: int, first: int, n: int) -> None:
        if space and n:
            if not open_runs[space]:
                insort(spaces, space)
            open_runs[space].append((first, n))

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, n = open_runs[space].pop()
                if not open_runs[space]:
                    spaces.pop(at)
            else:
                space, first, n = room, made, -(-left // (room // length))
                made += n
            each = min(space // length, left)
            full = min(n, left // each)
            runs.append((length, rank, each, first, room - space))
            leave(space - each * length, first, full)
            leave(space, first + full, n - full)
            rank, left = rank + full * each, left - full * each
    return sorted(runs)


def pieces(tokens: DataFrame, key: str, room: int, end: int) -> DataFrame:
    """Rows ``id, piece, start, length, ids``: each document's ids and the closing ``end`` id, cut only if longer than ``room``.

    All pieces of a cut document are ``room`` long but for the first.
    """
    whole = tokens.select(
        F.col(key).alias("id"),
        F.concat(F.coalesce("ids", F.lit(b"")), F.lit(end.to_bytes(4, "little"))).alias("all_ids"),
    ).withColumn("n", F.expr("octet_length(all_ids) div 4"))
    first = f"(n - 1) % {room} + 1"
    cut = whole.select("*", F.explode(F.expr(f"sequence(0L, (n - 1) div {room})")).alias("piece"))
    cut = cut.withColumn("start", F.expr(f"if(piece = 0, 0, {first} + (piece - 1) * {room})"))
    cut = cut.withColumn("length", F.expr(f"if(piece = 0, {first}, {room})").cast("long"))
    ids = F.expr("substring(all_ids, int(start * 4 + 1), int(length * 4))")
    return cut.select("id", F.col("piece").cast("int"), F.col("start").cast("long"), "length", ids.alias("ids"))


def ranked(rows: DataFrame, salts: int) -> DataFrame:
    """``rows`` with ``rank`` (from 0) within their length; a frequent length is numbered in ``salts`` parts at once."""
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(salts)))
    sizes = rows.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece")) - 1
    return rows.withColumn("place", place).join(sizes, ["length", "salt"]).withColumn("rank", F.col("before") + F.col("place")).drop("salt", "place", "before")


def pack(tokens: DataFrame, key: str = "doc_id", room: int = 2048, end: int = 0, with_ids: bool = False) -> DataFrame:
    """Place every document of ``tokens`` (``key``, ``ids`` as little-endian unsigned 32-bit) in a sequence.

    Returns one row per piece: ``key, piece, start, length, ids_crc32, sequence_id,
    offset``, and with ``with_ids`` also the piece's ``ids``: those of a sequence, joined
    by offset, are its tokens.  ``end`` closes each document, so an empty one takes one token.
    Sequences are filled without gaps from offset 0.  Repeated rows are packed as
    often as they occur.
    """
    cut = pieces(tokens, key, room, end)
    kept = ["row", "id", "piece", "start", "length", "ids_crc32"]
    numbered = cut.select(F.monotonically_increasing_id().alias("row"), "*").withColumn("ids_crc32", F.crc32("ids"))
    stored = store(numbered.select(*kept, *["ids"][: int(with_ids)]), "pieces")
    rows = stored.select(*kept)
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # at most ``room`` rows
    runs = np.array(plan_slots(counts, room), np.int64).reshape(-1, 5)
    lengths, ranks, each, first, offset = runs.T
    starts = (lengths << 40) + ranks
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"row long, id {dict(rows.dtypes)['id']}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.searchsorted(starts, (length << 40) + rank, side="right") - 1
            past = rank - ranks[run]
            where = first[run] + past // each[run], offset[run] + past % each[run] * length
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, where)], names=[*kept, "sequence_id", "offset"])

    placed = ranked(rows, salts).mapInArrow(assign, schema)
    if with_ids:
        placed = placed.join(stored.select("row", "ids"), "row")
    return placed.drop("row").withColumnRenamed("id", key)
