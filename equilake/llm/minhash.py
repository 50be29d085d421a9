"""Near-duplicates by MinHash signatures posted in an inverted index.

A document is its set of word shingles; its signature holds, per coordinate, the
smallest hash of that set.  Two sets share about as large a part of their
coordinates as of their shingles.  Documents are posted under coordinate-value
pairs, and those that agree in ``MATCHES`` coordinates are compared on full sets.

Prefix: a pair that agrees in so many of all coordinates also agrees in one of the
first ``COORDINATES - MATCHES + 1``, so only these are posted.  Skipping: links are
needed only to tell which documents hang together, so within a list a document that
is linked already is not counted against the others of its cluster again.  A list
gives links that connect its clusters, not all pairs.

Crowded lists and clusters have a centre.  Members close to it are linked to it at
once and split over tasks; only the others are compared with everyone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.bpe import slices
from equilake.llm.common import store
from equilake.llm.components import connected
from equilake.llm.phrases import bit_table, let_through

#: Values in a signature, and how many must agree: at a similarity of 0.8 a pair has fewer once in 100,000 times, at 0.85 in 10 million.
COORDINATES, MATCHES = 32, 15
PREFIX = COORDINATES - MATCHES + 1
#: Bytes of signatures in a list, and of sets in a cluster, that one task compares.
LIST_BYTES, CLUSTER_BYTES = 1 << 17, 1 << 24
#: Members of candidate clusters, of about 100 bytes each, that are broadcast to the texts; more are joined by a shuffle.
BROADCAST = 1 << 19
#: Shingles hashed for all coordinates at once.
WINDOW = 1 << 12
_random = np.random.default_rng(12)
_factors, _shifts = (_random.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))

Near = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text with fewer words is one shingle, without words it has none."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes, width = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts)), min(words, len(parts))
    mixed = np.full(len(parts) - width + 1, width, np.uint64)
    for i in range(width):  # hashes of the words in their places, added up and stirred
        mixed = (mixed ^ mixed >> np.uint64(29)) * _factors[32] + hashes[i : len(parts) - width + 1 + i]
    return np.unique((mixed ^ mixed >> np.uint64(32)) * _factors[33])


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the coordinates' hash functions."""
    low = np.full(COORDINATES, ~np.uint64(0))
    for i in range(0, len(hashes), WINDOW):
        part = (hashes[i : i + WINDOW, None] ^ _shifts[:COORDINATES]) * _factors[:COORDINATES]
        low = np.minimum(low, part.min(axis=0))
    return low


def sketches(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``id, n, mark, heads, sketch`` per row: size and digest of the set, posted values, and one byte per coordinate."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            lows = [signature(s) for s in sets]
            marks = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            heads = [(low[:PREFIX] + _shifts[:PREFIX]).tobytes() for low in lows]
            brief = [(low >> np.uint64(32)).astype(np.uint8).tobytes() for low in lows]
            columns = [batch.column(0), pa.array(map(len, sets), pa.int64()), *(pa.array(x, pa.binary()) for x in (marks, heads, brief))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "mark", "heads", "sketch"])

    return df.select(df[key], df[text]).mapInArrow(run, f"id {dict(df.dtypes)[key]}, n long, mark binary, heads binary, sketch binary")


def _post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
        rows = np.repeat(np.arange(batch.num_rows), PREFIX)
        yield pa.RecordBatch.from_arrays([pa.array(lists), batch.column(0).take(rows), batch.column(2).take(rows)], names=["list", "node", "data"])


def matching(sketches: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which of some signatures agree with one in enough coordinates."""
    table = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, COORDINATES)
    return lambda one, others: (table[others] == table[one]).sum(axis=1) >= MATCHES


def similar(percent: int) -> Near:
    """Tells which of some shingle sets share at least ``percent`` of their union with one."""

    def of(sets: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(s) // 8 for s in sets])
        starts, (values, number) = np.cumsum(sizes) - sizes, np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        own = np.zeros(len(values), bool)

        def near(one: int, others: np.ndarray) -> np.ndarray:
            mine = number[starts[one] : starts[one] + sizes[one]]
            own[mine] = True
            n = sizes[others]
            heads = np.cumsum(n) - n
            places = np.arange(int(n.sum())) + np.repeat(starts[others] - heads, n)
            shared = np.add.reduceat(own[number[places]], heads, dtype=np.int64)
            own[mine] = False
            return 100 * shared >= percent * (sizes[one] + n - shared)

        return near

    return of


def spanning_links(near: Callable[[int, np.ndarray], np.ndarray], core: np.ndarray) -> list[tuple[int, int]]:
    """Links between members of a group that connect whatever ``near`` connects; the ``core`` is connected already."""
    waiting, open_, links = np.flatnonzero(core).tolist(), np.flatnonzero(~core), []
    while open_.size:
        if not waiting:
            waiting, open_ = [int(open_[0])], open_[1:]
            continue
        one = waiting.pop()
        hit = near(one, open_)
        found = open_[hit].tolist()
        links += [(one, other) for other in found]
        waiting += found
        open_ = open_[~hit]
    return links


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups, from batches sorted by ``task``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch.column(0).to_numpy()
        if not len(task):
            continue
        cut = int(np.searchsorted(task, task[-1]))  # the last group may go on in the next batch
        if held and (cut or held[-1].column(0)[-1].as_py() != task[0]):
            ended = int(np.searchsorted(task, held[-1].column(0)[-1].as_py(), side="right"))
            yield pa.Table.from_batches([*held, batch.slice(0, ended)])
            held = []
            if cut > ended:
                yield pa.Table.from_batches([batch.slice(ended, cut - ended)])
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _compare(measure: Near):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            task, node, core = (table.column(c).to_numpy() for c in ("task", "node", "core"))
            heads = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1])))
            sizes = np.diff(np.append(heads, len(task)))
            found, data = [], table.column("data")
            for head, size in zip(heads[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                near = measure(data.slice(head, size).to_pylist())
                found += [(node[head + a], node[head + b]) for a, b in spanning_links(near, core[head : head + size])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    return run


def _to_centre(measure: Near):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                pairs = zip(part.column("data").to_pylist(), part.column("centre").to_pylist())
                core = [bool(measure([own, centre])(1, np.array([0]))[0]) for own, centre in pairs]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], part.column("first"), part.column("parts"), pa.array(core)], names=["list", "node", "data", "first", "parts", "core"])

    return run


def links_within(rows: DataFrame, measure: Near, most: int) -> DataFrame:
    """Links ``a, b`` that connect, within each ``list``, the nodes whose ``data`` are near each other.

    A list with over ``most`` bytes is split: who is near its first member is linked
    to it and goes to one part, the others go to every part.
    """
    sizes = rows.groupBy("list").agg(F.sum(F.octet_length("data")).alias("bytes"), F.min("node").alias("first"))
    crowded = store(sizes.where(F.col("bytes") > most).withColumn("parts", F.ceil(F.col("bytes") / most).cast("int")), "crowded")
    task = F.xxhash64("list", "part")
    if crowded.isEmpty():
        dealt, direct = rows.select(F.col("list").alias("task"), "node", "data", F.lit(False).alias("core")), None
    else:
        centres = crowded.join(rows.select("list", F.col("node").alias("first"), F.col("data").alias("centre")), ["list", "first"])
        large = rows.join(centres.dropDuplicates(["list"]), "list").select("list", "node", "data", "centre", "first", "parts")
        large = store(large.mapInArrow(_to_centre(measure), "list long, node long, data binary, first long, parts int, core boolean"), "crowd")
        own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
        part = F.explode(F.when(F.col("core"), F.array(own)).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
        small = rows.join(crowded.select("list"), "list", "left_anti").withColumn("part", F.lit(-1)).withColumn("core", F.lit(False))
        large_parts = large.withColumn("part", part).select("list", "node", "data", "part", "core")
        dealt = small.select("list", "node", "data", "part", "core").union(large_parts).select(task.alias("task"), "node", "data", "core")
        direct = large.where("core").select(F.col("first").alias("a"), F.col("node").alias("b"))
    links = dealt.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(measure), "a long, b long")
    return links.union(direct) if direct else links


def similar_sets(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Rows are linked when their sets of ``words``-word shingles, with A-Z in lower case,
    share at least ``percent`` (80 or more) of their union; a text with fewer words is
    one shingle.  ``component_id`` is the smallest ``key`` reachable over links, and the
    row that has it stays.  NULL, empty and blank texts have no shingles and are linked
    with nothing.  Repeated rows come out repeated; a row without a key is linked with
    equal sets only and gets their component, NULL if none of them has a key.
    """
    if percent < 80:
        raise ValueError("signatures find sets that share at least 80 percent")
    rows = store(sketches(df, key, text, words), "sketches")
    sets = rows.where("n > 0").groupBy("mark").agg(F.min("id").alias("first_id"), F.max("heads").alias("heads"), F.max("sketch").alias("sketch"))
    sets = store(sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    posted = sets.where("first_id is not null").select("node", "heads", "sketch").mapInArrow(_post, "list long, node long, data binary")
    maybe = connected(links_within(posted, matching, LIST_BYTES))
    members = store(maybe.join(sets, "node").select("node", "component", "mark", "first_id"), "candidates")
    full = full_sets(df, members, key, text, words)
    parts = connected(links_within(full, similar(percent), CLUSTER_BYTES))
    named = sets.select("mark", "first_id", "node").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select("mark", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    out = rows.select("id", "n", "mark").join(named, "mark", "left").select("id", "n", component.alias("component_id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def full_sets(df: DataFrame, members: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``list, node, data``: the whole shingle set of every member of a candidate cluster.

    A bit table of the members' keys, bounded in size, spares other texts the way to the join.
    """
    table = bit_table(members.select(F.xxhash64("first_id").alias("hash")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = batch.filter(pa.array(let_through(table, batch.column(1).to_numpy().view(np.uint64))))
            for part in slices(likely, 2):
                data = [shingle_set(t.as_py(), words).tobytes() for t in part.column(2)]
                marks = map(xxhash.xxh3_128_digest, data)
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, pa.binary()) for x in (marks, data))], names=["first_id", "mark", "data"])

    texts = df.select(df[key].alias("first_id"), F.xxhash64(df[key]).alias("hash"), df[text].alias("text")).where("first_id is not null")
    sets = texts.mapInArrow(run, f"first_id {dict(df.dtypes)[key]}, mark binary, data binary")
    members = F.broadcast(members) if members.count() <= BROADCAST else members
    # a repeated key may have other texts, hence the digest
    return store(members.join(sets, ["first_id", "mark"]).select(F.col("component").alias("list"), "node", "data"), "full-sets")
