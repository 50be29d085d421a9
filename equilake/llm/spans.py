"""Spans of text that match patterns, as column expressions.

A span is a struct ``kind, start, end, value`` with offsets in code points, end
exclusive.  Patterns are Java's; they should use possessive quantifiers where
something repeats, which neither backtracks nor recurses on very long texts.

Finding a match's place takes longer the further on in a text it is.  Long texts are
therefore searched in pieces, cut where no pattern of this package can match across:
after some punctuation and line breaks, between two words of letters, and within long
rows of digits, which are neither card nor phone numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"
#: Characters in a piece of a long text; it is longer only where there is no place to cut.
PIECE = 4000
_CUT = (
    r"(?:(?<=[,;!?\n\t])|(?<=\p{L}{2} )(?=\p{L}{2})"
    r"|(?<=[0-9 -]{60} )(?<![ -]{2}[0-9 -]{0,60})(?=[0-9][0-9 -]{60})(?![0-9 -]{0,60}[ -]{2}))"
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def pieces(text: Column, lead: int = 0) -> Column:
    """The text's pieces in order: ``text``, its place ``at`` in the whole, and in ``before`` the ``lead`` characters before it."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}{_CUT}|.+?(?:{_CUT}|$)"), F.lit(0))

    def placed(parts: Column) -> Column:
        add = lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + F.char_length(part)))
        starts = F.aggregate(parts, F.array(F.lit(0)), add)
        before = F.concat(F.array(F.lit("")), F.transform(parts, lambda p: F.right(p, F.lit(lead))))
        entry = lambda at, i: F.struct(F.get(parts, i).alias("text"), at.alias("at"), F.get(before, i).alias("before"))
        return F.transform(F.slice(starts, 1, F.size(parts)), entry)

    whole = F.array(F.struct(text.alias("text"), F.lit(0).alias("at"), F.lit("").alias("before")))
    return F.when(F.char_length(text) <= PIECE, whole).otherwise(let(cut, placed))


def shifted(spans: Column, by: Column) -> Column:
    """Spans moved on by so many characters."""
    move = lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value"))
    return F.transform(spans, move)


def matches(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None, hint: str = "") -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` whose value ``keep`` accepts.

    The offsets are running sums over the text between the matches and the matches
    themselves.  With ``hint``, only texts that hold one of its characters are read.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(gaps) - 1), hits, lambda g, h: F.char_length(g) + F.char_length(h))
    ends = F.aggregate(
        steps,
        F.array().cast("array<int>"),
        lambda done, step: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + step)),
    )
    found = F.zip_with(
        ends,
        hits,
        lambda end, hit: F.struct(F.lit(kind).alias("kind"), (end - F.char_length(hit)).alias("start"), end.alias("end"), hit.alias("value")),
    )
    found = F.filter(found, lambda s: keep(s["value"])) if keep else found
    none = F.array().cast(f"array<{SPAN}>")
    usable = F.length(F.translate(text, hint, "")) < F.length(text) if len(hint) > 1 else F.contains(text, F.lit(hint))
    return F.when(usable if hint else F.lit(True), found).otherwise(none)


def digest_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def in_order(spans: Column, kinds: Sequence[str], by_start: bool) -> Column:
    """Spans sorted by start and then kind as listed, or the other way round."""
    rank = F.array(*[F.lit(k) for k in kinds])

    def entry(s: Column) -> Column:
        kind = F.array_position(rank, s["kind"]).cast("int")
        first, second = (s["start"], kind) if by_start else (kind, s["start"])
        return F.struct(first.alias("a"), second.alias("b"), s["end"].alias("c"), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, entry)), lambda e: e["span"])


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one replacement."""

    def piece(p: Column) -> Column:
        own = F.filter(spans, lambda s: (s["start"] >= p["at"]) & (s["start"] < p["at"] + F.char_length(p["text"])))
        return _masked_piece(p["text"], shifted(own, -p["at"]))

    return F.when(F.size(spans) > 0, F.array_join(F.transform(pieces(text), piece), "")).otherwise(text)


def _masked_piece(text: Column, spans: Column) -> Column:
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        tag = F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.concat(done["out"], between, tag).alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))
    return F.aggregate(ordered, start, step, rest)
