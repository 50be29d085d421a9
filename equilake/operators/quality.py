"""Declarative data-quality checks.

A rule names a table, the checked columns, a kind (``not_null``, ``unique``
or ``accepted_values``) and a severity (``error`` or ``warn``).  All rules on
one table are answered by a single pass over it: each row tells what the rules
must count of it, and those entries are counted with map-side partial aggregation.
The report has one row per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "columns", "failures", "status"]


@dataclass(frozen=True)
class Rule:
    table: str
    columns: tuple[str, ...]
    kind: str
    severity: str = "error"
    values: tuple[str, ...] = field(default_factory=tuple)
    layer: str = ""

    @property
    def label(self) -> str:
        return ",".join(self.columns)


def not_null(table: str, *cols: str, severity: str = "error", layer: str = "") -> list[Rule]:
    return [Rule(table, (c,), "not_null", severity, layer=layer) for c in cols]


def unique(table: str, *cols: str, severity: str = "error", layer: str = "") -> Rule:
    return Rule(table, tuple(cols), "unique", severity, layer=layer)


def accepted_values(table: str, col: str, values: Sequence[str], severity: str = "error", layer: str = "") -> Rule:
    return Rule(table, (col,), "accepted_values", severity, tuple(values), layer=layer)


def _entry(rule: Rule, position: int) -> Column:
    """What a row adds to the count of a rule: the key of a ``unique`` rule, or a value that breaks another; else NULL."""
    columns = [F.col(c) for c in rule.columns]
    if rule.kind == "unique":
        counts, keys = reduce(Column.__and__, [c.isNotNull() for c in columns]), columns
    elif rule.kind == "not_null":  # NaN is not NULL
        counts, keys = columns[0].isNull(), []
    else:
        counts, keys = ~columns[0].isin(list(rule.values)), columns
    key = F.array(*[k.cast("string") for k in keys]).cast("array<string>")
    return F.when(counts, F.struct(F.lit(position).alias("position"), key.alias("key")))


def count_failures(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    """``position, failures`` of the rules on one table that have any entry, in one pass.

    A ``unique`` rule fails once per key found on more than one row, a ``not_null``
    rule per row, an ``accepted_values`` rule per distinct value outside its list.
    """
    entries = df.select(F.explode(F.array_compact(F.array(*[_entry(r, i) for i, r in rules.items()]))).alias("e")).groupBy("e.position", "e.key").count()
    kinds = {kind: [i for i, r in rules.items() if r.kind == kind] for kind in ("unique", "not_null")}
    failures = F.when(F.col("position").isin(kinds["unique"]), F.count_if(F.col("count") > 1))
    failures = failures.when(F.col("position").isin(kinds["not_null"]), F.sum("count")).otherwise(F.count(F.lit(1)))
    return entries.groupBy("position").agg(failures.alias("failures"))


def run_checks(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate rules against named tables; one report row per rule, in rule order.

    Columns: layer, table_name, check, columns, severity, failures, status
    ('pass', or the rule's severity when it fails), position.
    """
    by_table: dict[str, dict[int, Rule]] = {}
    for i, r in enumerate(rules):
        by_table.setdefault(r.table, {})[i] = r
    counted = reduce(DataFrame.unionByName, [count_failures(tables[t], indexed) for t, indexed in by_table.items()])
    names = ("layer", "table_name", "check", "columns", "severity")
    told = [F.struct(F.lit(i).alias("position"), *[F.lit(v).alias(n) for n, v in zip(names, (r.layer, r.table, r.kind, r.label, r.severity))]) for i, r in enumerate(rules)]
    declared = counted.sparkSession.range(1).select(F.explode(F.array(*told)).alias("r")).select("r.*")
    failures = F.coalesce("failures", F.lit(0)).cast("bigint")
    rows = declared.join(counted, "position", "left").select(*names, failures.alias("failures"), "position")
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return rows.select(*names, "failures", status.alias("status"), "position").orderBy("position")


def report(df: DataFrame) -> DataFrame:
    """The four-column check report: table_name, columns, failures, status."""
    return df.select(*REPORT_COLUMNS)
