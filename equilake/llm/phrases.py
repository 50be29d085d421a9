"""Frequent phrases and collocations by partitioned mining.

The corpus is split into a few shards.  A phrase that occurs ``support`` times in all
occurs at least its share of that, ``support / SHARDS`` times, in some shard.  So each
shard is mined completely at this lower support: two-word phrases first, then longer
ones, which can only be made of those.  What is frequent in any shard is a candidate,
and the candidates are counted exactly over the whole corpus.

The number of shards is fixed however large the corpus is: a shard is a set of input
partitions, mined by as many tasks.  Mining counts 8-byte hashes; phrases with equal
hashes count together, which may add candidates but loses none.  The candidates reach
the tasks as a bit table of bounded size, and only what it lets through is counted as text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.bpe import slices
from equilake.llm.common import store

#: Parts of the corpus that are mined on their own.
SHARDS = 8
#: Words in the longest phrase.
LONGEST = 4
#: Bytes of text whose phrases are counted together before they leave the task.
TOGETHER = 1 << 22
#: Counted phrases that leave a task in one batch.
ROWS = 1 << 16
#: The bit table has at least so many bits per candidate, as a power of two between these.
BITS_EACH, LEAST_BITS, MOST_BITS = 16, 16, 28
PIECE_ENDS = re.compile(rb"[.,;:!?\n-\r]")
_factors = np.random.default_rng(13).integers(0, 1 << 62, LONGEST, np.uint64) * np.uint64(4) + np.uint64(1)


class Words:
    """The words of some texts as numbers from 1; 0 ends a piece.  Two languages number the same word apart."""

    def __init__(self, langs: list[str], texts: list[str | None]):
        following = count(1).__next__
        known: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(following))
        found: list[int] = []
        for lang, text in zip(langs, texts):
            number = known[lang].__getitem__
            for piece in PIECE_ENDS.split((text or "").encode().lower()):
                found += map(number, piece.split())
                found.append(0)
        self.numbers = np.array(found, np.int64)
        entries = sorted((n, lang, word) for lang, words in known.items() for word, n in words.items())
        self.langs, self.names = ["", *(lang for _, lang, _ in entries)], [b"", *(word for _, _, word in entries)]
        seeds = {lang: xxhash.xxh64_intdigest(lang.encode()) for lang in known}
        self.hashes = np.array([0, *(xxhash.xxh64_intdigest(word, seeds[lang]) for _, lang, word in entries)], np.uint64)

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The places where phrases of so many words start, and the phrases' hashes."""
        n = max(0, len(self.numbers) - length + 1)
        whole = np.logical_and.reduce([self.numbers[i : n + i] > 0 for i in range(length)])
        at = np.flatnonzero(whole)
        mixed = np.full(len(at), length, np.uint64)
        for i in range(length):
            mixed = (mixed ^ mixed >> np.uint64(31)) * _factors[i] + self.hashes[self.numbers[at + i]]
        return at, (mixed ^ mixed >> np.uint64(32)) * _factors[0]


def _word_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    """The words of a task's texts (columns ``lang`` and ``text``), so many texts at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in slices(batch, 1):
            held.append(part)
            if sum(p.column(1).nbytes for p in held) >= TOGETHER:
                yield Words(*(pa.Table.from_batches(held).column(c).to_pylist() for c in (0, 1)))
                held = []
    if held:
        yield Words(*(pa.Table.from_batches(held).column(c).to_pylist() for c in (0, 1)))


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table with two bits set for each ``hash``; it never has more than ``2 ** MOST_BITS`` bits, a full one lets more through."""
    bits = min(max((hashes.count() * BITS_EACH).bit_length(), LEAST_BITS), MOST_BITS)
    places = F.explode(F.array("hash", F.shiftrightunsigned("hash", 32))).alias("place")
    places = hashes.select(places).select(F.expr(f"place & {(1 << bits) - 1}").alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))
    found, table = words.toArrow(), np.zeros(1 << bits - 6, np.int64)  # as many rows as the table has words, at most
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def let_through(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have both their bits set."""
    found, mask, one = np.ones(len(hashes), bool), np.uint64(len(table) * 64 - 1), np.uint64(1)
    for place in (hashes & mask, hashes >> np.uint64(32) & mask):
        found &= table[place >> np.uint64(6)] >> (place & np.uint64(63)) & one == one
    return found


def frequent_in_a_shard(texts: DataFrame, lengths: tuple[int, ...], support: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``hash`` of each phrase of these lengths that some shard holds often enough; with ``pairs``, only phrases made of those."""

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for words in _word_batches(batches):
            likely = np.zeros(len(words.numbers) + LONGEST, bool)
            if pairs is not None:
                at, hashes = words.phrases(2)
                likely[at[let_through(pairs, hashes)]] = True
            for length in lengths:
                at, hashes = words.phrases(length)
                if pairs is not None:
                    hashes = hashes[np.logical_and.reduce([likely[at + i] for i in range(length - 1)])]
                found, n = np.unique(hashes.view(np.int64), return_counts=True)
                for i in range(0, len(n), ROWS):
                    part = slice(i, i + ROWS)
                    columns = [np.full(len(n[part]), shard, np.int32), found[part], n[part]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["shard", "hash", "n"])

    counts = texts.mapInArrow(mine, "shard int, hash long, n long").groupBy("shard", "hash").agg(F.sum("n").alias("n"))
    return store(counts.where(F.col("n") >= -(-support // SHARDS)).select("hash").distinct(), "shard-phrases")


def phrase_counts(texts: DataFrame, candidates: np.ndarray) -> DataFrame:
    """``lang, phrase, words, f``: how often each word and each phrase that ``candidates`` lets through occurs in all."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _word_batches(batches):
            for length in range(1, LONGEST + 1):
                at, hashes = words.phrases(length)
                if length > 1:
                    held = let_through(candidates, hashes)
                    at, hashes = at[held], hashes[held]
                _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                for i in range(0, len(n), ROWS):
                    numbers = words.numbers[at[first[i : i + ROWS]][:, None] + np.arange(length)]
                    names = [b" ".join(map(words.names.__getitem__, row)).decode() for row in numbers.tolist()]
                    langs = [words.langs[w] for w in numbers[:, 0].tolist()]
                    columns = [pa.array(langs, pa.string()), pa.array(names, pa.string()), pa.array(np.full(len(names), length, np.int32))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(n[i : i + ROWS])], names=["lang", "phrase", "words", "f"])

    return texts.mapInArrow(tally, "lang string, phrase string, words int, f long").groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))


def frequent_phrases(df: DataFrame, text: str = "text", lang: str = "lang", support: int = 30) -> DataFrame:
    """``lang, phrase, words, f``: every word, and every phrase of 2 to 4 words that occurs ``support`` times or more in its language."""
    texts = df.select(F.coalesce(df[lang], F.lit("und")).alias("lang"), df[text].alias("text"))
    pairs = frequent_in_a_shard(texts, (2,), support)
    longer = frequent_in_a_shard(texts, tuple(range(3, LONGEST + 1)), support, bit_table(pairs))
    counts = phrase_counts(texts, bit_table(pairs.union(longer)))
    return store(counts.where((F.col("words") == 1) | (F.col("f") >= support)), "phrases")


def _inside(least: int, most: str) -> str:
    """SQL array of the phrases of ``least`` words up to ``most`` that lie within the words ``w``."""
    return f"flatten(transform(sequence({least}, {most}), k -> transform(sequence(1, size(w) - k + 1), i -> array_join(slice(w, i, k), ' '))))"


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", support: int = 30, cover: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together most: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut where it holds together
    least, ``n`` all words of the language; ``score`` is ``2,000,000 a / (l + r)``, rounded
    down.  Phrases have 2 to 4 words, do not cross punctuation or line breaks, and occur
    ``support`` times or more.  One that lies within a longer phrase at least ``cover``
    percent of the time is left to that.  A-Z count in lower case.  NULL texts count as
    empty, a NULL language as ``und``; repeated rows count each time.
    """
    counts = frequent_phrases(df, text, lang, support)
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    longer = phrases.where("size(w) > 2").select("lang", "a", F.explode(F.expr(_inside(2, "size(w) - 1"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(20)) >= {cover} * cast(a as decimal(20))")
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    cuts = kept.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("cut"), "w")
    part = lambda first, size: F.array_join(F.slice("w", first, size), " ")
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("w")).alias("right"))
    known = counts.where(F.col("f") >= support)
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(20)) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "at.l", "at.r", "n", "at.score")
