"""Secrets in text by their formats and by a battery of randomness tests.

Assigned passwords and tokens, access keys and long hexadecimal strings are
found by format.  All other long tokens are tested for randomness: the encoding
is inferred from the characters, and the token's places in that alphabet must be
uniform (chi-squared), hold digits and the letters common in prose about as often
as it does, change sides of its middle as often as chance does (runs), and not
follow from one another (serial correlation).

Dismissing a token as not random is a discovery.  Within each length class the
Benjamini-Hochberg rule holds the expected share of true secrets among the
dismissed at ``ALPHA``; longer tokens give stronger evidence and are judged among
their like.  What is not dismissed is reported.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.common import store
from equilake.llm.spans import SPAN, in_order, let, matches, pieces, shifted

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+([A-Za-z0-9+/_.=-]++)"""
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"
_TOKEN = "A-Za-z0-9+/_-"
#: Tokens of 20 characters or more.
TOKEN = rf"(?<![{_TOKEN}])[{_TOKEN}]{{20,}}+"
#: A token in this format names something and opens nothing.
UUID = "^(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
#: Those of one case are written in small letters.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: The letters that make up about two thirds of words in European languages.
PROSE = "aeinorstAEINORST"
ALPHA = 0.05
#: P-values are counted in steps of a twentieth of a power of ten.
STEPS = 20


def base_spans(text: Column) -> Column:
    """Secrets of the three listed formats, by kind and then start."""
    long_enough = lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 6
    return F.concat(
        matches(text, ASSIGN, "assign", long_enough, hint=":="), matches(text, ACCESS, "access", hint="AKIA"[0]), matches(text, HEX, "hex")
    )


def _candidates(piece: Column) -> Column:
    """Secrets of the listed formats in a piece of text, and the other long tokens, apart from known identifiers."""
    text = piece["text"]

    def apart(base: Column) -> Column:
        free = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return F.concat(base, F.filter(matches(text, TOKEN, "random", lambda v: ~v.rlike(UUID)), free))

    return shifted(let(base_spans(text), apart), piece["at"])


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(tokens: DataFrame, value: str = "value") -> DataFrame:
    """``tokens`` with the inferred ``encoding``, the length ``n`` in it and ``p``, small if the token is not random."""
    token, joined = F.translate(value, "-_", "+/"), F.translate(value, "-_", "")
    # hyphens and underscores only part the groups of a key in one case
    one_case = joined.rlike("^(?:[a-z0-9]{16,}|[A-Z0-9]{16,})$")
    encoding = F.when(token.rlike("^(?i:[0-9a-f]+)$") | one_case & joined.rlike("^(?i:[0-9a-f]+)$"), "hex")
    encoding = encoding.when(one_case & joined.rlike("^[A-Za-z2-7]+$"), "base32").when(one_case, "base36")
    encoding = encoding.when(token.rlike("^[A-Za-z0-9]+$"), "base62").otherwise("base64")
    out = tokens.withColumn("encoding", encoding)
    alphabet = F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair])[F.col("encoding")]
    plain = F.when(F.col("encoding").isin("hex", "base32", "base36"), F.lower(joined)).otherwise(token)
    out = out.withColumn("alphabet", alphabet).withColumn("k", F.length("alphabet").cast("double")).withColumn("plain", plain)
    out = out.withColumn("n", F.char_length("plain").cast("double"))
    chars = F.filter(F.split("plain", ""), lambda c: c != "")
    out = out.withColumn("x", F.transform(chars, lambda c: (F.instr(F.col("alphabet"), c) - 1).cast("double")))
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, b: a + b)
    counts = F.transform(F.array_distinct("x"), lambda v: F.pow(F.size(F.filter("x", lambda o: o == v)).cast("double"), F.lit(2.0)))
    out = out.withColumn("chi", F.col("k") / F.col("n") * total(counts) - F.col("n")).withColumn("mean", total(F.col("x")) / F.col("n"))
    ahead = F.slice("x", F.lit(2), F.size("x"))
    behind = F.slice("x", F.lit(1), F.size("x") - 1)
    out = out.withColumn("var", total(F.transform("x", lambda v: (v - F.col("mean")) * (v - F.col("mean")))))
    out = out.withColumn("lag", total(F.zip_with(behind, ahead, lambda a, b: (a - F.col("mean")) * (b - F.col("mean")))))
    high = lambda v: v * 2 >= F.col("k")
    out = out.withColumn("runs", 1 + total(F.zip_with(behind, ahead, lambda a, b: (high(a) != high(b)).cast("double"))))
    out = out.withColumn("up", total(F.transform("x", lambda v: high(v).cast("double"))))
    pairs = 2 * F.col("up") * (F.col("n") - F.col("up"))
    spread = pairs * (pairs - F.col("n")) / (F.col("n") * F.col("n") * (F.col("n") - 1))
    uneven = (F.col("chi") - F.col("k") + 1) / F.sqrt(2 * (F.col("k") - 1) * (F.col("n") - 1) / F.col("n"))
    switching = F.when(spread > 0, F.abs(F.col("runs") - 1 - pairs / F.col("n")) / F.sqrt(spread)).otherwise(12.0)
    serial = F.when(F.col("var") > 0, F.abs(F.col("lag") / F.col("var")) * F.sqrt("n")).otherwise(12.0)

    def excess(characters: str) -> Column:
        """By how many standard deviations the token has more of ``characters`` than chance gives it."""
        held = lambda c: F.length(F.regexp_replace(c, f"[^{characters}]", "")).cast("double")
        share = held("alphabet") / F.col("k")
        more = held("plain") - F.col("n") * share
        return F.signum(more) * F.greatest(F.abs(more) - 0.5, F.lit(0.0)) / F.sqrt(F.col("n") * share * (1 - share))

    one_sided = [upper_tail(z) for z in (uneven, excess(PROSE))]
    two_sided = [2 * upper_tail(z) for z in (F.abs(excess("0-9")), switching, serial)]
    p = F.least(F.lit(1.0), 5 * F.least(*one_sided, *two_sided))
    return out.withColumn("p", p).select(*tokens.columns, "encoding", "n", "p")


def undismissed(tested: DataFrame) -> DataFrame:
    """Rows of ``tested`` that the false-discovery rule does not dismiss as not random, within their length class."""
    rows = tested.withColumn("class", F.floor(F.log2("n") * 2)).withColumn("step", F.floor(-F.log10("p") * STEPS))
    counts = rows.groupBy("class", "step").count()  # a few hundred steps per class
    upward = Window.partitionBy("class").orderBy(F.desc("step"))
    counts = counts.withColumn("rank", F.sum("count").over(upward)).withColumn("all", F.sum("count").over(Window.partitionBy("class")))
    dismissed = counts.where(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= ALPHA * F.col("rank") / F.col("all"))
    limits = dismissed.groupBy("class").agg(F.min("step").alias("limit"))
    return rows.join(limits, "class", "left").where("limit is null or step < limit").drop("class", "step", "limit")


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` and ``spans`` of every row: secrets of the listed formats, and all secrets.

    Both are arrays of ``kind, start, end, value``, by start and then kind.  NULL
    counts as an empty text; repeated rows repeat.
    """
    whole = F.coalesce(df[text], F.lit(""))
    mark = F.struct(F.xxhash64(whole), F.xxhash64(F.lit("second"), whole), F.octet_length(whole))
    rows = df.select(df[key].alias("id"), mark.alias("mark"), F.flatten(F.transform(pieces(whole), _candidates)).alias("found"))
    of = lambda random: F.filter("found", lambda s: (s["kind"] == "random") == random)
    rows = store(rows.select("id", "mark", of(False).alias("base"), of(True).alias("maybe")), "secrets")
    tokens = rows.where("size(maybe) > 0").select("mark", F.explode("maybe").alias("span")).distinct()
    new = undismissed(randomness(tokens.withColumn("value", F.col("span.value"))))
    new = new.groupBy("mark").agg(F.collect_list("span").alias("more"))
    none = F.array().cast(f"array<{SPAN}>")
    return rows.join(new, "mark", "left").select(
        F.col("id").alias(key),
        in_order(F.col("base"), KINDS, by_start=True).alias("base"),
        in_order(F.concat("base", F.coalesce("more", none)), KINDS, by_start=True).alias("spans"),
    )
