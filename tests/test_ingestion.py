"""Payload parsing and loads on small hand-built payloads (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from equilake.plans import ingest as I
from equilake.plans.build import refresh
from equilake.sources.lake import Lake, cluster_for_partitioned_write
from equilake.sources.payloads import parse_price_bars
from equilake.sources.tables import index_membership

T = dt.datetime(2024, 3, 5, 12, 0)
PAYLOAD = "ticker string, fetched_at timestamp, payload string"


def _lines(spark, us, au=()):
    cols = "ticker string, company_name string, sector string, exchange string"
    u = spark.createDataFrame([(t, "n", "s", "NYSE") for t in us], cols)
    a = spark.createDataFrame([(t, "n", "s", "ASX") for t in au], cols)
    return index_membership(u, a)


def test_price_dates_are_utc_whatever_the_session_zone(spark):
    pay = '[{"Date": "2024-03-04T00:00:00+11:00", "Close": 1}, {"Date": "2024-03-04T00:00:00-05:00", "Close": "NaN", "Volume": "n/a"}, {"Date": "junk", "Close": 2}]'
    df = spark.createDataFrame([("A", T, pay)], PAYLOAD)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        got = sorted((r["date_"], r["close_"], r["volume_"]) for r in parse_price_bars(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(dt.date(2024, 3, 3), 1.0, 0), (dt.date(2024, 3, 4), None, 0)]


def test_bad_price_payloads_yield_no_rows_and_newest_wins(spark):
    rows = [
        ("A", T, '[{"Date": "2024-03-04T00:00:00-05:00", "Close": 1, "Volume": 12.7}]'),
        ("A", T - dt.timedelta(days=1), '[{"Date": "2024-03-01T00:00:00-05:00", "Close": 9}]'),
        ("B", T, None),
        ("C", T, "   "),
        ("D", T, '[{"Date": "2024-03-04T00:00:00-05:00", "Clo'),
        ("E", T, '{"Date": "2024-03-04T00:00:00-05:00", "Close": 3}'),
        ("Z", T, '[{"Date": "2024-03-04T00:00:00-05:00", "Close": 5}]'),
    ]
    payloads = spark.createDataFrame(rows, PAYLOAD)
    lines = _lines(spark, ["A", "B", "C", "D", "E", "F"], ["A"])
    got = I.ingest_prices(lines, payloads, T, "test").collect()
    assert [(r["ticker"], r["close_"], r["volume_"]) for r in got] == [("A", 1.0, 12), ("A", 1.0, 12)]
    report = {(r["ticker"], r["reason"]) for r in I.ingestion_failure_report(lines, {"prices": payloads, "info": payloads.limit(0), "statements": payloads.limit(0)}).where("feed = 'prices'").collect()}
    assert report == {("B", "null"), ("C", "empty"), ("D", "malformed"), ("E", "no_data"), ("F", "missing")}


def test_info_payloads_one_row_per_entry(spark):
    good = '{"shortName": "S\\u00e3o Co", "marketCap": 12.7, "trailingPE": "n/a", "beta": "NaN", "forwardPE": -3.5, "extra": [1]}'
    rows = [("A", T, good), ("B", T, '{"beta": 1.1, "sector": "Ener'), ("C", T, "[]")]
    payloads = spark.createDataFrame(rows, PAYLOAD)
    got = {r["ticker"]: r for r in I.ingest_company_info(_lines(spark, ["A", "B", "C", "D"]), payloads, T, "test").collect()}
    assert len(got) == 4
    assert got["A"]["company_name"] == "São Co" and got["A"]["market_cap"] == 12
    assert got["A"]["pe_ratio_ttm"] is None and got["A"]["beta"] is None and got["A"]["pe_ratio_forward"] == -3.5
    for t in ("B", "C", "D"):
        assert got[t]["beta"] is None and got[t]["sector"] is None
        assert got[t]["ingested_at"] == T and got[t]["source"] == "test"


def test_statement_payloads_stack_known_statements(spark):
    pay = (
        '{"income_statement": {"Total Revenue": {"2023-12-31": 5.0, "2022-12-31": "NaN"}, "EBITDA ": {"2023-12-31": null}},'
        ' "balance_sheet": {}, "cash_flow": {"Free Cash Flow": {"2023-12-31": 2}}, "meta": "x"}'
    )
    payloads = spark.createDataFrame([("A", T, pay), ("B", T, "{}"), ("C", T, "nope")], PAYLOAD)
    got = sorted(
        (r["statement_type"], r["metric_name"], str(r["period_end"]), r["value"])
        for r in I.ingest_financials(_lines(spark, ["A", "B", "C"]), payloads, T, "test").collect()
    )
    assert got == [
        ("cash_flow", "Free Cash Flow", "2023-12-31", 2.0),
        ("income_statement", "EBITDA ", "2023-12-31", None),
        ("income_statement", "Total Revenue", "2022-12-31", None),
        ("income_statement", "Total Revenue", "2023-12-31", 5.0),
    ]


def test_store_refuses_empty_load_and_partitions_by_date(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    payloads = spark.createDataFrame([("A", T, '[{"Date": "2024-03-04T00:00:00-05:00", "Close": 1}, {"Date": "2024-03-05T00:00:00-05:00", "Close": 2}]')], PAYLOAD)
    rows = I.ingest_prices(_lines(spark, ["A"]), payloads, T, "test")
    stored = I.store_raw_prices(lake, rows)
    assert stored.count() == 2
    folders = lake.manifest("raw", "raw_daily_prices")["folders"]
    assert sorted(folders) == ["2024-03-04", "2024-03-05"] and all(map(os.path.isdir, folders.values()))
    with pytest.raises(ValueError):
        I.store_raw_prices(lake, rows.limit(0))
    assert lake.read("raw", "raw_daily_prices").count() == 2


def test_append_once_and_merge_newest(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    base = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, T, "s")], I.RAW_PRICE_SCHEMA
    )
    lake.save_table(base, "raw", "p")
    batch = base.withColumn("ingested_at", F.lit(T + dt.timedelta(days=1))).withColumn("close_", F.lit(2.0))
    I.append_batch(lake, batch, "p")
    assert I.append_batch(lake, batch, "p").count() == 2
    merged = I.merge_into(lake, batch.withColumn("close_", F.lit(3.0)).withColumn("ingested_at", F.lit(T + dt.timedelta(days=2))), "p")
    assert [(r["close_"]) for r in merged.collect()] == [3.0]


def test_one_failing_feed_does_not_block_the_others(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lines = _lines(spark, ["A", "B"])
    prices = spark.createDataFrame([("A", T, '[{"Date": "2024-03-04T00:00:00-05:00", "Close": 1}]')], PAYLOAD)
    info = spark.createDataFrame([("A", T, '{"beta": 1.5}'), ("B", T, "\t\n ")], PAYLOAD)
    statements = spark.createDataFrame([("A", T, "{}"), ("B", T, "[]")], PAYLOAD)
    got = {r["feed"]: r for r in I.ingest_all_feeds(lake, lines, prices, info, statements, T, "test").collect()}
    assert (got["prices"]["entries"], got["prices"]["tickers_loaded"], got["prices"]["rows"]) == (2, 1, 1)
    assert (got["company_info"]["tickers_loaded"], got["company_info"]["rows"]) == (1, 2)
    assert (got["financials"]["tickers_loaded"], got["financials"]["rows"]) == (0, 0)
    report = {(r["ticker"], r["feed"]): r["reason"] for r in I.ingestion_failure_report(
        lines, {"prices": prices, "info": info, "statements": statements}).collect()}
    assert report == {("B", "prices"): "missing", ("B", "info"): "empty", ("A", "statements"): "no_data",
                      ("B", "statements"): "no_data"}


def test_loads_on_the_date_partitioned_table_keep_every_row(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    day = lambda d, close, hours=0: ("A", dt.date(2024, 1, d), close, close, close, close, 1, T + dt.timedelta(hours=hours), "s")
    frame = lambda *rows: spark.createDataFrame(list(rows), I.RAW_PRICE_SCHEMA)
    I.store_raw_prices(lake, frame(day(1, 1.0), day(2, 2.0), day(3, 3.0)))
    before = lake.read("raw", "raw_daily_prices")
    batch = frame(day(3, 3.5, 1), day(4, 4.0, 1), day(4, 4.0, 1))
    lake.append(batch.limit(1), "raw", "raw_daily_prices")  # as if a stop had cut the batch short
    for _ in range(2):
        assert I.append_batch(lake, batch).count() == 6
    merged = I.merge_into(lake, frame(day(2, 2.5, 2), day(3, 9.0, -5)))
    assert {(r["date_"].day, r["close_"]) for r in merged.collect()} == {(1, 1.0), (2, 2.5), (3, 3.5), (4, 4.0)}
    assert lake.partition_column("raw", "raw_daily_prices") == "date_"
    assert before.count() == 3  # an earlier version stays readable


def test_one_very_frequent_date_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("equilake.sources.lake.SMALL_TABLE", 0)
    lake, setting = Lake(spark, str(tmp_path / "lake")), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(200_000, numPartitions=8).selectExpr("sha2(string(id), 256) as ticker", "date'2024-01-02' as date_")
    kept = spark.conf.get(setting)
    spark.conf.set(setting, "1m")
    try:
        stored = lake.save_table(cluster_for_partitioned_write(rows, ["date_"]), "raw", "hot", partition_by=["date_"])
    finally:
        spark.conf.set(setting, kept)
    assert len(stored.inputFiles()) > 2 and stored.count() == 200_000


def _prices(spark, *rows):
    """Made-up bars: ticker, day of January 2024, close, hours after T."""
    bars = [(t, dt.date(2024, 1, d), c, c, c, c, 1, T + dt.timedelta(hours=h), "s") for t, d, c, h in rows]
    return spark.createDataFrame(bars, I.RAW_PRICE_SCHEMA)


def _bars(df):
    return sorted((r["ticker"], r["date_"].day, r["close_"]) for r in df.collect())


def test_backfill_replaces_loaded_tickers_within_the_range_only(spark, tmp_path, monkeypatch):
    lake, name = Lake(spark, str(tmp_path / "lake")), "raw_daily_prices"
    I.store_raw_prices(lake, _prices(spark, *[("A", d, 1.0, 0) for d in (1, 2, 3, 4)], ("A", 2, 1.0, 0), ("B", 2, 2.0, 0), ("B", 9, 2.0, 0)))
    before = lake.manifest("raw", name)["folders"]
    load = _prices(spark, ("A", 2, 5.0, 9), ("A", 4, 5.0, 9), ("A", 5, 5.0, 9), ("B", 9, 5.0, 9))
    bounds = ("2024-01-02", "2024-01-05")
    with monkeypatch.context() as stopped:  # a stop after the new folders are written
        stopped.setattr("equilake.sources.lake.json.dumps", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            I.backfill_prices(lake, load, *bounds)
    assert lake.manifest("raw", name)["folders"] == before
    want = [("A", 1, 1.0), ("A", 2, 5.0), ("A", 4, 5.0), ("B", 2, 2.0), ("B", 9, 2.0)]
    for _ in range(2):
        assert _bars(I.backfill_prices(lake, load, *bounds)) == want
    after = lake.manifest("raw", name)["folders"]
    assert "2024-01-03" not in after
    assert {p for p in after if after[p] == before.get(p)} == {"2024-01-01", "2024-01-09"}


def test_withdrawn_landings_move_to_a_table_of_their_own(spark, tmp_path):
    lake, name = Lake(spark, str(tmp_path / "lake")), "raw_daily_prices"
    I.store_raw_prices(lake, _prices(spark, ("A", 1, 1.0, 0), ("A", 2, 1.0, 0), ("A", 2, 9.0, 5), ("A", 2, 9.0, 5), ("A", 3, 9.0, 5), ("A", 4, 1.0, 6)))
    before = lake.manifest("raw", name)["folders"]
    for _ in range(2):
        rest = I.withdraw_batch(lake, T + dt.timedelta(hours=5), T + dt.timedelta(hours=6))
        assert _bars(rest) == [("A", 1, 1.0), ("A", 2, 1.0), ("A", 4, 1.0)]
        assert _bars(lake.read("raw", f"{name}_withdrawn")) == [("A", 2, 9.0), ("A", 2, 9.0), ("A", 3, 9.0)]
    after = lake.manifest("raw", name)["folders"]
    assert {p for p in after if after[p] == before[p]} == {"2024-01-01", "2024-01-04"}


def test_a_merge_writes_only_the_dates_it_touches(spark, tmp_path):
    lake, name = Lake(spark, str(tmp_path / "lake")), "raw_daily_prices"
    I.store_raw_prices(lake, _prices(spark, *[("A", d, 1.0, 0) for d in range(1, 9)]))
    before = lake.manifest("raw", name)["folders"]
    I.merge_into(lake, _prices(spark, ("A", 3, 2.0, 1)))
    after = lake.manifest("raw", name)["folders"]
    assert {p for p in after if after[p] != before[p]} == {"2024-01-03"}


def test_replaced_versions_go_once_they_are_old(spark, tmp_path):
    lake, name = Lake(spark, str(tmp_path / "lake")), "raw_daily_prices"
    I.store_raw_prices(lake, _prices(spark, ("A", 1, 1.0, 0), ("A", 2, 1.0, 0)))
    I.merge_into(lake, _prices(spark, ("A", 1, 2.0, 1)))
    I.merge_into(lake, _prices(spark, ("A", 1, 3.0, 2), ("A", 2, 3.0, 2)))
    assert lake.expire("raw", name, 3600) == []
    assert len(lake.expire("raw", name, 0)) == 2  # both are replaced altogether
    assert _bars(lake.read("raw", name)) == [("A", 1, 3.0), ("A", 2, 3.0)]
    for _ in range(3):
        lake.save_table(spark.range(5), "raw", "plain")
    assert len(lake.expire("raw", "plain", 0)) == 2 and lake.read("raw", "plain").count() == 5


def test_unusual_partition_values_come_back(spark, tmp_path):
    lake, values = Lake(spark, str(tmp_path / "lake")), ["a b", "x=y/z", "é:'%", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, part string")
    for _ in range(2):
        stored = lake.save_table(df, "raw", "odd", partition_by=["part"])
        assert sorted(map(tuple, stored.collect())) == list(enumerate(values))
    lake.replace_partitions(df.where("n = 1").withColumn("n", F.lit(9)), "raw", "odd", ["x=y/z"])
    assert sorted(map(tuple, lake.read("raw", "odd").collect())) == [(0, "a b"), (2, "é:'%"), (3, None), (9, "x=y/z")]


@pytest.mark.parametrize(
    ("payload", "closes"),
    [
        ('[{"Date": "2024-03-04", "Close": 1}, 5, null, "x", [1]]', [1.0]),
        ('[{"Date": "2024-03-04", "Close": "1d"}, {"Date": "2024-03-05", "Close": "2f"}]', [None, None]),
        ('[{"Date": "2024-03-04", "Close": 1}] trailing', []),
        ('[{"Date": "2024-03-04", "Close": 1}]]', []),
        ('[{"Date": "2024-03-04", "Close": 1}], 5', []),
        ('[{"Date": "2024-03-04", "Close": 1, "Close": 2}]', [2.0]),
        ('[{"Date": "2024-03-04", "Close": "-1.5e1"}]', [-15.0]),
    ],
)
def test_odd_price_payloads(spark, payload, closes):
    df = spark.createDataFrame([("A", T, payload)], PAYLOAD)
    assert [r["close_"] for r in I.ingest_prices(_lines(spark, ["A"]), df, T, "test").collect()] == closes


def test_a_payload_value_reaches_the_security_snapshot(spark, tmp_path):
    lake, lines = Lake(spark, str(tmp_path / "lake")), _lines(spark, ["A"])
    bars = [("A", dt.date(2024, 1, d), 1.0, 1.0, 1.0, 100.0 + d, 1, T - dt.timedelta(days=9), "s") for d in (1, 2, 3)]
    I.store_raw_prices(lake, spark.createDataFrame(bars, I.RAW_PRICE_SCHEMA))
    price = '[{"Date": "2024-01-04T00:00:00Z", "Close": 50}, {"Date": "2024-01-04T01:00:00Z", "Close": 51.5}]'
    feeds = {"prices": price, "info": '{"beta": 1.25}', "statements": '{"income_statement": {"EBITDA": {"2023-12-31": 7}}}'}
    payloads = {k: spark.createDataFrame([("A", T, v)], PAYLOAD) for k, v in feeds.items()}
    for _ in range(2):
        row = refresh(lake, lines, payloads, T, "test", as_of="2024-01-31").collect()
        assert [(r["trading_days"], r["beta"], r["max_drawdown"]) for r in row] == [(3, 1.25, -0.5)]
    payloads["info"] = payloads["info"].withColumn("payload", F.lit("broken"))
    assert refresh(lake, lines, payloads, T, "test", as_of="2024-01-31").first()["trading_days"] == 3


def test_index_lists_come_back_from_csv_as_written(spark, tmp_path):
    us, au = tmp_path / "us.csv", tmp_path / "au.csv"
    head = "ticker,company_name,sector,exchange\n"
    us.write_text(head + 'NA," A ""quoted"", \\ name\nline two ",,007\nNA,null,TRUE,\n', encoding="utf-8", newline="")
    au.write_text(head + '"1Ü.AX", Ünï ,"",ASX\n', encoding="utf-8", newline="")
    lake = Lake(spark, str(tmp_path / "lake"))
    got = sorted((tuple(r) for r in I.load_index_csv(lake, str(us), str(au)).collect()), key=str)
    assert got == sorted([
        ("NA", ' A "quoted", \\ name\nline two ', None, "007", "S&P 100"), ("NA", "null", "TRUE", None, "S&P 100"), ("1Ü.AX", " Ünï ", None, "ASX", "ASX 200")
    ], key=str)
    failed = lake.read("quality", "index_list_checks").where("status = 'error'")
    assert {r["table_name"] for r in failed.collect()} == {"us_index_tickers", "au_index_tickers"}
