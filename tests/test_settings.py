"""Session settings pin the job parameters."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from equilake import jobs


def test_as_of_and_lookback_settings_bound_the_window(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    try:
        spark.conf.set("equilake.as_of", "2026-06-30")
        spark.conf.set("equilake.lookback_days", "30")
        row = jobs.recent_log_returns(spark, d).agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    finally:
        spark.conf.unset("equilake.as_of")
        spark.conf.unset("equilake.lookback_days")
    assert row["hi"] <= dt.date(2026, 6, 30)
    assert row["lo"] >= dt.date(2026, 6, 30) - dt.timedelta(days=30)


def test_ingestion_stamp_and_source_settings(spark, data_root):
    d = os.path.join(data_root, "odd")
    try:
        spark.conf.set("equilake.ingested_at", "2031-02-03 04:05:06")
        spark.conf.set("equilake.source", "pinned")
        rows = jobs.ingest_info_payloads(spark, d).select("ingested_at", "source").distinct().collect()
    finally:
        spark.conf.unset("equilake.ingested_at")
        spark.conf.unset("equilake.source")
    assert [tuple(r) for r in rows] == [(dt.datetime(2031, 2, 3, 4, 5, 6), "pinned")]


def test_pair_block_size_setting_keeps_results(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    base = sorted(tuple(r) for r in jobs._covariance(spark, d).collect())
    try:
        spark.conf.set("equilake.pair_block_size", "3")
        assert jobs.pair_blocks(spark, d) > 1
        small = sorted(tuple(r) for r in jobs._covariance(spark, d).collect())
    finally:
        spark.conf.unset("equilake.pair_block_size")
    assert small == base
