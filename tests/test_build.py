"""The full build: three views and seven tables, counts, reruns and declared checks."""

from __future__ import annotations

import os

from equilake import jobs


def test_build_publishes_every_object_and_reruns_identically(spark, data_root):
    d = os.path.join(data_root, "odd")
    first = {(r["layer"], r["name"], r["kind"]): r["row_count"] for r in jobs.build_all_layers(spark, d).collect()}
    assert len(first) == 10
    assert sum(1 for k in first if k[2] == "view") == 3
    for layer, name, kind in first:
        assert spark.catalog.tableExists(f"{layer}.{name}")
    assert first[("silver", "silver_daily_prices", "table")] == jobs._silver_prices(spark, d).count()
    assert first[("gold", "fact_security_snapshot", "table")] == jobs._snapshot(spark, d).count()
    assert first[("bronze", "bronze_daily_prices", "view")] == spark.read.parquet(f"{d}/raw_daily_prices.parquet").count()
    again = {(r["layer"], r["name"], r["kind"]): r["row_count"] for r in jobs.build_all_layers(spark, d).collect()}
    assert again == first
    checks = spark.table("quality.declared_checks")
    assert checks.count() == 60
    assert checks.where("severity = 'warn'").count() == 3


def test_declared_checks_report_sixty_rules(spark, data_root):
    rows = jobs.run_quality_checks(spark, os.path.join(data_root, "odd")).collect()
    assert len(rows) == 60
    assert {r["status"] for r in rows} <= {"pass", "warn", "error"}
    assert all((r["failures"] == 0) == (r["status"] == "pass") for r in rows)
