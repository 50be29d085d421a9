"""Near-duplicates by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint is split in two halves.  Fingerprints that differ in at most
three bits differ in at most one bit in one of the halves.  31 bits of each
half are covered by the perfect Hamming code: every value lies within one bit
(the covering radius) of exactly one code word.  Each half is sent to every
code word within radius plus threshold, two bits, which makes 16 anchors, so
that two halves one bit apart always meet at one.  Only there are whole
fingerprints compared.  An anchor serves a 2^26th of all values, so few
unrelated fingerprints meet.

Equal fingerprints are compared once.  The members of a crowded anchor are
split into chunks, each pair of chunks is compared in a task of its own, and
a task returns links that connect what it found linked, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equilake.llm.common import store
from equilake.llm.components import connected

SEED = 42
#: Members of an anchor compared with one another in one task.
CHUNK = 2048
#: Shingles hashed before their bits are counted, and links kept before they are thinned.
SHINGLES, LINKS = 1 << 16, 1 << 20
HALF = 31


def fingerprint(text: str, words: int) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles; zero for a text without words."""
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined, width = b" ".join(parts), min(words, len(parts))
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(parts) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), SHINGLES):
        spans = zip(starts[i : i + SHINGLES], ends[i : i + SHINGLES])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``key`` and ``bits``: each whole text's fingerprint as a signed 64-bit number; NULL counts as empty."""
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("bits", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or "", words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=schema.names)

    return df.select(df[key], df[text]).mapInArrow(run, schema)


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices into ``half`` (31-bit values) and the code words within two bits of them."""
    syndrome = np.zeros(len(half), np.int64)
    for place in range(1, HALF + 1):
        syndrome ^= (half >> (place - 1) & 1) * place
    rows = np.arange(len(half))
    found = [(rows, half ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0))]
    for place in range(1, HALF + 1):
        other = syndrome ^ place
        at = rows[other > place]
        found.append((at, half[at] ^ (1 << (place - 1)) ^ (1 << (other[at] - 1))))
    return np.concatenate([i for i, _ in found]), np.concatenate([c for _, c in found])


def _replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for side in (0, 1):
            rows, code = anchors((bits >> np.uint64(32 * side)).astype(np.int64) & (1 << HALF) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(code << 1 | side), pa.array(bits[rows].view(np.int64))], names=["anchor", "bits"])


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values: each value with the smallest one it reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v, root = place[: len(a)], place[len(a) :], np.arange(len(nodes))
    while True:
        low = root.copy()
        np.minimum.at(low, root[u], root[v])
        np.minimum.at(low, root[v], root[u])
        while not np.array_equal(low, low[low]):
            low = low[low]
        if np.array_equal(low, root):
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = low


def near_links(group: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of the same group (rows sorted by group) whose bits differ in at most ``distance`` places."""
    a = b = np.empty(0, np.int64)
    at, step = np.arange(len(bits)), 1
    while True:
        at = at[: np.searchsorted(at, len(bits) - step)]
        at = at[group[at] == group[at + step]]
        if not at.size:
            return forest(a, b)
        near = at[np.bitwise_count((bits[at] ^ bits[at + step]).view(np.uint64)) <= distance]
        a, b = np.concatenate([a, bits[near]]), np.concatenate([b, bits[near + step]])
        if len(a) > LINKS:
            a, b = forest(a, b)
        step += 1


def _compare(distance: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = bits = np.empty(0, np.int64)

        def found(n: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, near_links(group[:n], bits[:n], distance))), names=["a", "b"])

        for batch in batches:
            group = np.concatenate([group, batch.column(0).to_numpy(zero_copy_only=False)])
            bits = np.concatenate([bits, batch.column(1).to_numpy(zero_copy_only=False)])
            whole = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            if whole:
                yield found(whole)
                group, bits = group[whole:], bits[whole:]
        if len(bits):
            yield found(len(bits))

    return run


def near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row.

    Rows are linked when their fingerprints differ in at most ``distance`` bits (up
    to three); ``component_id`` is the smallest ``key`` reachable over links.  Empty
    and NULL texts have fingerprint zero and are linked like any other.  Repeated
    rows come out repeated; a group without any key has component NULL.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the anchors find fingerprints that differ in at most 3 bits")
    rows = store(fingerprints(df, key, text, words).withColumnRenamed(key, "id"), "fingerprints")
    values = store(rows.groupBy("bits").agg(F.min("id").alias("first_id")), "fingerprint-values")
    met = values.select("bits").mapInArrow(_replicate, "anchor long, bits long")
    crowded = met.groupBy("anchor").count().where(F.col("count") > CHUNK)
    chunks = F.coalesce(F.ceil(F.col("count") / CHUNK), F.lit(1)).cast("int")
    dealt = (
        met.join(crowded, "anchor", "left")
        .select("anchor", "bits", chunks.alias("n"), F.pmod(F.xxhash64("bits"), chunks).cast("int").alias("own"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
        .select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "bits")
    )
    links = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(distance), "a long, b long")
    parts = connected(links)
    member = values.join(parts, values["bits"] == parts["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(lowest, "component").select("bits", "component_id")
    return rows.join(named, "bits").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
