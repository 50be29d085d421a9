"""Parsing landed provider responses into raw rows.

Each feed lands as ``(ticker, fetched_at, payload)`` rows where the payload
is JSON text.  Parsing is done with Spark's JSON functions on the executors:
``from_json`` with string-typed leaves pulls the fields out, numbers then go
through ``try_cast`` so that text such as ``"n/a"`` or ``"NaN"`` becomes
NULL instead of failing the load.  A bad payload affects only its own
ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.functions.scalars import (
    coerce_numeric,
    fill_volume,
    parse_instant,
    truncate_to_long,
    utc_date,
)
from equilake.schemas import INFO_FIELDS, STATEMENT_TYPES

PRICE_BAR_SCHEMA = "struct<Date:string,Open:string,High:string,Low:string,Close:string,Volume:string>"
STRICT = {"allowSingleQuotes": "false"}
INFO_SCHEMA = "struct<" + ",".join(f"`{key}`:string" for key, _, _ in INFO_FIELDS) + ">"
STATEMENT_SCHEMA = "struct<" + ",".join(f"{s}:map<string,map<string,string>>" for s in STATEMENT_TYPES) + ">"


def is_blank(payload: Column) -> Column:
    """Empty or only whitespace (spaces, tabs, line breaks)."""
    return payload.rlike(r"^\s*$")


def is_valid_json(payload: Column) -> Column:
    """Whether the text is exactly one JSON value.

    The parser stops after the first complete value, so the text is read inside an
    array and inside an object: text after the value breaks at least one of them.
    """
    in_array = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", STRICT)
    in_object = F.from_json(F.concat(F.lit('{"x":'), payload, F.lit("}")), "struct<x:string>", STRICT)
    whole = (F.size(in_array) == 1) & in_object["x"].isNotNull()
    return F.coalesce(whole, F.lit(False)) | F.coalesce(F.trim(payload) == "null", F.lit(False))


def price_bar_array(payload: Column) -> Column:
    """The bars of a price payload, or NULL unless it is a valid top-level JSON array.

    ``from_json`` would read a lone object as a one-element array; a price
    payload that is not an array yields no bars.  Each element is parsed by itself,
    so one that is no object does not take the others with it.
    """
    is_array = is_valid_json(payload) & F.json_array_length(payload).isNotNull()
    elements = F.when(is_array, F.from_json(payload, "array<string>"))
    return F.transform(elements, lambda e: F.when(e.startswith("{"), F.from_json(e, PRICE_BAR_SCHEMA)))


def newest_payload(payloads: DataFrame) -> DataFrame:
    """Each ticker's payload row with the greatest fetched_at.

    Rows tied on ticker and fetched_at are copies.  An aggregate, so repeated
    fetches of a ticker collapse map-side.
    """
    newest = F.max(F.struct("fetched_at", "payload")).alias("p")
    return payloads.groupBy("ticker").agg(newest).select("ticker", "p.fetched_at", "p.payload")


def distinct_fetches(payloads: DataFrame) -> DataFrame:
    """One row per (ticker, fetched_at): a fetch delivered twice counts once."""
    return payloads.dropDuplicates(["ticker", "fetched_at"])


def parse_price_bars(payloads: DataFrame) -> DataFrame:
    """Explode each price payload into bars: ticker, date_, OHLC and volume.

    A NULL, blank, malformed or non-array payload yields no bars; a bar
    without a parseable Date is skipped.  date_ is the UTC calendar date of
    the bar's instant.  Prices that are absent, null, non-numeric or NaN are
    NULL; such a volume is 0.  Any other input columns are carried through.
    """
    carry = [c for c in payloads.columns if c not in ("payload",)]
    bars = payloads.select(*carry, F.explode(price_bar_array(F.col("payload"))).alias("bar"))
    instant = parse_instant(F.col("bar.Date"))
    return bars.where(instant.isNotNull()).select(
        *carry,
        utc_date(instant).alias("date_"),
        coerce_numeric("bar.Open").alias("open_"),
        coerce_numeric("bar.High").alias("high_"),
        coerce_numeric("bar.Low").alias("low_"),
        coerce_numeric("bar.Close").alias("close_"),
        fill_volume("bar.Volume").alias("volume_"),
    )


def parse_info_attributes(payloads: DataFrame) -> DataFrame:
    """The 22 fundamentals attributes of each payload, typed.

    A payload that is NULL, blank, malformed or not a JSON object gives all
    22 attributes NULL.  Absent keys, JSON null, non-numeric text and NaN
    give NULL; unknown keys are ignored.  Input columns other than the
    payload are carried through.
    """
    carry = [c for c in payloads.columns if c not in ("payload",)]
    payload = F.col("payload")
    is_object = is_valid_json(payload) & F.json_object_keys(payload).isNotNull()
    parsed = F.when(is_object, F.from_json(payload, INFO_SCHEMA))
    out = payloads.select(*carry, parsed.alias("info"))
    cols = []
    for key, col, kind in INFO_FIELDS:
        v = F.col(f"info.`{key}`")
        if kind == "string":
            cols.append(v.alias(col))
        elif kind == "long":
            cols.append(truncate_to_long(v).alias(col))
        else:
            cols.append(coerce_numeric(v).alias(col))
    return out.select(*carry, *cols)


def parse_statement_rows(payloads: DataFrame) -> DataFrame:
    """Stack the income, balance-sheet and cash-flow grids of each payload.

    One row per statement, metric and period: statement_type, metric_name
    (exactly as given), period_end (a ``YYYY-MM-DD`` key) and value (NULL
    when null, non-numeric or NaN).  Other top-level keys are ignored and
    empty statements give no rows.  A bad payload gives no rows.
    """
    carry = [c for c in payloads.columns if c not in ("payload",)]
    payload = F.col("payload")
    valid = is_valid_json(payload) & F.json_object_keys(payload).isNotNull()
    parsed = payloads.select(*carry, F.when(valid, F.from_json(payload, STATEMENT_SCHEMA)).alias("s"))
    statements = F.array(
        *[F.struct(F.lit(s).alias("statement_type"), F.col(f"s.{s}").alias("grid")) for s in STATEMENT_TYPES]
    )
    per_statement = parsed.where(F.col("s").isNotNull()).select(*carry, F.explode(statements).alias("st"))
    per_metric = per_statement.select(
        *carry,
        F.col("st.statement_type").alias("statement_type"),
        F.explode(F.col("st.grid")).alias("metric_name", "periods"),
    )
    per_period = per_metric.select(
        *carry,
        "statement_type",
        "metric_name",
        F.explode(F.col("periods")).alias("period_key", "raw_value"),
    )
    period_end = F.try_to_date(F.col("period_key"), "yyyy-MM-dd")
    return per_period.where(period_end.isNotNull()).select(
        *carry,
        period_end.alias("period_end"),
        "statement_type",
        "metric_name",
        coerce_numeric("raw_value").alias("value"),
    )


def payload_failure_reason(payload: Column, feed: str) -> Column:
    """Why a newest payload cannot be loaded, or NULL when it loads.

    'null' (NULL payload), 'empty' (only blanks), 'malformed' (not valid
    JSON), 'no_data' (valid JSON that yields no rows: no bars, no non-empty
    statement, or for fundamentals a value that is not an object).
    """
    if feed == "prices":
        bars = price_bar_array(payload)
        usable = F.exists(bars, lambda b: parse_instant(b["Date"]).isNotNull())
        no_data = ~F.coalesce(usable, F.lit(False))
    elif feed == "info":
        no_data = F.json_object_keys(payload).isNull()
    elif feed == "statements":
        is_object = F.json_object_keys(payload).isNotNull()
        parsed = F.when(is_object, F.from_json(payload, STATEMENT_SCHEMA))
        any_rows = F.lit(False)
        for s in STATEMENT_TYPES:
            grid = parsed[s]
            has = F.exists(
                F.map_values(grid),
                lambda periods: F.exists(
                    F.map_keys(periods), lambda k: F.try_to_date(k, "yyyy-MM-dd").isNotNull()
                ),
            )
            any_rows = any_rows | F.coalesce(has, F.lit(False))
        no_data = ~any_rows
    else:
        raise ValueError(f"unknown feed {feed!r}")
    return (
        F.when(payload.isNull(), F.lit("null"))
        .when(is_blank(payload), F.lit("empty"))
        .when(~is_valid_json(payload), F.lit("malformed"))
        .when(no_data, F.lit("no_data"))
    )
