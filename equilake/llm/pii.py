"""Personal data by fixed formats and by bootstrapped contexts.

E-mail addresses, IP addresses, card numbers and phone numbers have formats that
find them.  These seed entities then teach where identifiers stand: the word
before one is a lexical pattern.  Patterns and the identifier-like values beside
them form a graph.  A pattern is trusted if most values it introduces are known: seeds,
or values that another trusted pattern introduces too.  After a few rounds the
trusted patterns reveal identifiers of formats nobody listed.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.common import store
from equilake.llm.spans import SPAN, in_order, let, masked, matches, pieces, shifted

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "id")
_MAIL = "A-Za-z0-9._%+-"
# a match starts where its first run of characters does, or where the last match ended
EMAIL = rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
#: Values that may be identifiers: letters and digits, also in groups, with a digit among them.
IDENTIFIER = r"(?<![\p{L}0-9][._/-]{0,3})(?=[\p{L}._/-]*+[0-9])[\p{L}0-9]++(?:[._/-]{1,3}+[\p{L}0-9]++)*+"
#: Shorter ones are mere numbers.
LEAST_LENGTH = 6
#: Characters before a value in which its pattern is looked for.
REACH = 40
#: Rounds of scoring; trust and different values that a pattern needs before it may reveal identifiers.
ROUNDS, TRUST, SUPPORT = 3, 0.6, 5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """Entities of the four listed formats, by kind and then start."""
    card = lambda v: F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v))
    return F.concat(
        matches(text, EMAIL, "email", hint="@"),
        matches(text, IP, "ip", lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), hint="."),
        matches(text, CARD, "card", card),
        matches(text, PHONE, "phone", lambda v: F.length(_digits(v)).between(8, 15), hint="+"),
    )


def _with_contexts(piece: Column) -> Column:
    """``pattern`` and ``span`` of each entity and each other value in a piece of text that may identify someone."""
    text, lead = piece["text"], F.char_length(piece["before"])
    long_enough = lambda v: (F.char_length(v) >= LEAST_LENGTH) & v.rlike("[0-9]")

    def apart(base: Column) -> Column:
        free = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return F.concat(base, F.filter(matches(text, IDENTIFIER, "id", long_enough), free))

    def context(s: Column) -> Column:
        end = s["start"] - piece["at"] + lead
        from_ = F.greatest(end - REACH, F.lit(0))
        word = F.regexp_extract(F.substring(F.concat(piece["before"], text), from_ + 1, end - from_), r"([^\s]+)\s*$", 1)
        return F.struct(F.lower(word).alias("pattern"), s.alias("span"))

    return F.transform(shifted(let(base_spans(text), apart), piece["at"]), context)


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """Patterns to trust, from ``edges`` of ``pattern, value, seed``."""
    edges = edges.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    totals = edges.groupBy("pattern").agg(F.sum("seed").alias("seeds"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= SUPPORT)
    unknown = edges.where("seed = 0").select("pattern", "value")
    # a pattern with few values is believed less
    trusted = totals.where(F.col("seeds") / (F.col("n") + 1) >= TRUST).select("pattern")
    for _ in range(ROUNDS - 1):
        told = unknown.join(trusted, "pattern").groupBy("value").agg(F.min("pattern").alias("first"), F.max("pattern").alias("last"))
        # a pattern's own word for a value does not count
        backed = unknown.join(told, "value").where("first <> pattern or last <> pattern").groupBy("pattern").agg(F.count(F.lit(1)).alias("backed"))
        known = F.col("seeds") + F.coalesce("backed", F.lit(0))
        trusted = totals.join(backed, "pattern", "left").where(known / (F.col("n") + 1) >= TRUST).select("pattern")
    return trusted


def find_personal_data(df: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``df`` (all by default) in a struct ``row``, with ``base`` and ``spans``: entities of the listed formats, and all.

    Both are arrays of ``kind, start, end, value``, by kind and then start.  NULL
    counts as an empty text; repeated rows repeat.
    """
    whole = F.coalesce(df[text], F.lit(""))
    mark = F.struct(F.xxhash64(whole), F.xxhash64(F.lit("second"), whole), F.octet_length(whole))
    rows = df.select(F.struct(*[df[c] for c in carry or df.columns]).alias("row"), mark.alias("mark"), pieces(whole, REACH).alias("pieces"))
    found = F.flatten(F.transform("pieces", _with_contexts))
    rows = rows.select("row", "mark", found.alias("found"))
    base = F.transform(F.filter("found", lambda f: f["span"]["kind"] != "id"), lambda f: f["span"])
    rows = store(rows.select("row", "mark", in_order(base, KINDS, by_start=False).alias("base"), "found"), "entities")
    seen = rows.where("size(found) > 0").select("mark", F.explode("found").alias("f"))
    # spans follow from the text, so copies of a text count once
    seen = seen.select("mark", "f.pattern", "f.span").where("pattern <> ''").distinct()
    edges = seen.select("pattern", F.xxhash64("span.value").alias("value"), (F.col("span.kind") != "id").cast("int").alias("seed"))
    new = seen.where("span.kind = 'id'").join(trusted_patterns(store(edges, "pattern-values")), "pattern", "left_semi")
    new = new.groupBy("mark").agg(F.collect_list("span").alias("more"))
    everything = F.concat("base", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))
    return rows.join(new, "mark", "left").select("row", "base", in_order(everything, KINDS, by_start=False).alias("spans"))


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with every entity in ``text`` replaced by its kind, as in ``[EMAIL]``; other columns stay."""
    found, clean = find_personal_data(df, text), masked(F.col("row")[text], F.col("spans"))
    return found.select(*[(clean if c == text else F.col("row")[c]).alias(c) for c in df.columns])
