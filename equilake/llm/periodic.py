"""Periodic runs of words: stretches where a phrase repeats several times in a row.

A run with period ``q`` that repeats at least four times holds a dyadic block, of
between ``q`` and ``2q`` words and starting at a multiple of half its length,
together with the block's next occurrence ``q`` words on.  So every block asks for
its next occurrence in the window beside it.  All occurrences of a block stand
together in the suffix array of the text's words; the one that follows next in the
text is the range successor, which a wavelet tree over that array finds.  A block
and its successor start an arithmetic progression, whose step is a candidate
period.  Comparing the words a period apart gives the whole run.

The texts of a batch share one suffix array; words of different texts never match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.bpe import slices

#: A run repeats its phrase at least so often, and has at least so many words.
REPEATS, WORDS = 4, 6
#: Words of the smallest blocks; they find the periods up to this length.
BLOCK = 4
#: Bytes of text that share a suffix array.
SHARED = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class WaveletTree:
    """Answers, for many ranges of an array at once, which entry comes next after a value."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []  # by bit from the highest: entries without it before each slot
        for bit in reversed(range(self.bits)):
            zero = values >> bit & 1 == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(zero))))
            values = np.concatenate([values[zero], values[~zero]])

    def up_to(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries in slots ``low`` to ``high`` are at most ``value``."""
        found = np.zeros(len(low), np.int64)
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            left, right, one = zeros[low], zeros[high], value >> bit & 1 == 1
            found += np.where(one, right - left, 0)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return found + high - low

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest entry above ``value`` in each range, -1 where there is none."""
        place, out = self.up_to(low, high, value), np.zeros(len(low), np.int64)
        none = place >= high - low
        place = np.where(none, 0, place)
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            left, right = zeros[low], zeros[high]
            one = place >= right - left
            out |= one.astype(np.int64) << bit
            place = np.where(one, place - right + left, place)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return np.where(none, -1, out)


def candidate_periods(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a run may lie, with its period, for texts of up to ``longest`` words.

    The suffix array is made by doubling: after each step, suffixes that share their
    first ``size`` words stand together, which are the ranges that blocks of this size ask.
    """
    n, size = len(ids), 1
    order = np.argsort(ids, kind="stable")
    slots, members, keys = np.arange(n), order, ids[order]
    rank = np.empty(n, np.int64)
    used, asked = slots[:0], []
    while True:
        heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else slots[:0]
        alike = np.diff(np.append(heads, len(keys)))
        first = np.repeat(slots[heads], alike)
        rank[members] = first
        alike = np.repeat(alike, alike)
        more = alike > 1  # the others are told apart already
        slots, members, first, alike = slots[more], members[more], first[more], alike[more]
        if size == BLOCK:
            used = slots
        if size >= BLOCK:
            at = members % (size // 2) == 0
            asked.append((members[at], first[at], first[at] + alike[at], np.full(int(at.sum()), size)))
        if not slots.size or size > longest // 2:
            break
        after = members + size
        keys = first * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(keys, kind="stable")
        members, keys = members[by], keys[by]
        order[slots] = members
        size *= 2
    start, low, high, size = (np.concatenate(x) if asked else slots[:0] for x in (zip(*asked) if asked else [()] * 4))
    if not len(start):
        return start, start
    low, high = np.searchsorted(used, low), np.searchsorted(used, high)
    step = WaveletTree(order[used]).successor(low, high, start) - start
    near = (step > np.where(size == BLOCK, 0, size // 2)) & (step <= size)
    return start[near], step[near]


def word_runs(ids: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``(text, start, length, period)`` of every run, in order; ``ends`` are the places where the texts end."""
    starts = np.concatenate(([0], ends[:-1]))
    at, period = candidate_periods(ids, int((ends - starts).max(initial=0)))
    text = np.searchsorted(ends, at, side="right")
    order = np.lexsort((at, period, text))
    at, period, text = at[order], period[order], text[order]
    heads = np.flatnonzero(np.concatenate(([True], (period[1:] != period[:-1]) | (text[1:] != text[:-1])))) if len(at) else at
    found = []
    for head, end in zip(heads, np.append(heads[1:], len(at))):
        t, q = int(text[head]), int(period[head])
        words = ids[starts[t] : ends[t]]
        breaks = np.concatenate(([-1], np.flatnonzero(words[q:] != words[:-q]), [len(words) - q]))
        gap = np.unique(np.searchsorted(breaks, at[head:end] - starts[t]))
        first, length = breaks[gap - 1] + 1, breaks[gap] - breaks[gap - 1] - 1 + q
        kept = length >= max(WORDS, REPEATS * q)
        found += [(t, a, n, q) for a, n in zip(first[kept].tolist(), length[kept].tolist())]
    return sorted(found, key=lambda run: (run[0], run[1], run[3]))


def _search(texts: list[str | None]) -> tuple[list[list[dict]], list[str]]:
    """Runs and collapsed text of each text."""
    words = [(t or "").encode().split() for t in texts]
    ends = np.cumsum([len(w) for w in words])
    ids = np.empty(int(ends[-1]), np.int64)
    for w, end in zip(words, ends.tolist()):
        begin = end - len(w)  # a word's number is the place where its text has it first
        ids[begin:end] = np.fromiter(map({}.setdefault, w, count(begin)), np.int64, len(w))
    runs: list[list[dict]] = [[] for _ in texts]
    for t, start, length, period in word_runs(ids, ends):
        runs[t].append({"start": start, "length": length, "period": period})
    for t, found in enumerate(runs):
        if found:
            kept = np.ones(len(words[t]), bool)
            for run in found:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words[t] = [words[t][i] for i in np.flatnonzero(kept)]
    return runs, [b" ".join(w).decode() for w in words]


def find_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` for every row.

    ``runs`` holds ``start, length, period`` in words, by start and then period: each
    stretch with this smallest period that no neighbouring word extends, at least six
    words long and four times its period.  ``collapsed`` is the text with single spaces
    and only the first of the repeats of each run.  Words are parted by ASCII white
    space and compared as they are.  NULL, empty and blank texts have no runs and
    collapse to the empty text; repeated rows and keys stay repeated.
    """
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    schema = f"`{key}` {dict(df.dtypes)[key]}, runs {RUNS}, collapsed string"

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SHARED):
                runs, collapsed = _search(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, run_type), pa.array(collapsed, pa.string())], names=[key, "runs", "collapsed"])

    return df.select(df[key], df[text]).mapInArrow(search, schema)


def strongest(runs: str = "runs") -> Column:
    """The run that repeats most often by exact ``length / period``; ties go to the smallest start, then period."""
    more = "a.length * b.period, b.length * a.period"
    order = f"CASE WHEN greatest({more}) > least({more}) THEN IF(a.length * b.period > b.length * a.period, -1, 1) WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1) ELSE IF(a.period < b.period, -1, IF(a.period > b.period, 1, 0)) END"
    return F.expr(f"try_element_at(array_sort({runs}, (a, b) -> {order}), 1)")
