"""Queries without reference SQL, checked against plain-Python versions on the real tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import pytest

from equilake import jobs
from equilake.plans import ingest as I
from equilake.schemas import INFO_FIELDS, RAW_PRICE_SCHEMA, STATEMENT_TYPES
from equilake.sources.lake import enforce_schema

STAMP = dt.datetime(2030, 1, 1)


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else x


def _newest(rows):
    best = {}
    for t, f, p in rows:
        if t not in best or f > best[t][0]:
            best[t] = (f, p)
    return best


def _load(p):
    if p is None or not p.strip():
        return None
    try:
        return json.loads(p)
    except ValueError:
        return None


def _instant_date(text):
    try:
        s = text.strip()
        if len(s) == 10:
            s += "T00:00:00+00:00"
        elif not (s.endswith("Z") or s[-6] in "+-"):
            s += "+00:00"
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except (ValueError, AttributeError, IndexError):
        return None
    return t.astimezone(dt.timezone.utc).date()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _inputs(spark, folder, table):
    lines = [r["ticker"] for r in jobs._lines(spark, folder).collect()]
    payloads = [(r["ticker"], r["fetched_at"], r["payload"]) for r in jobs._t(spark, folder, table).collect()]
    return lines, _newest(payloads)


def test_price_ingestion_matches_plain_python(spark, folder):
    lines, newest = _inputs(spark, folder, "price_payloads")
    want = Counter()
    for t in lines:
        doc = _load(newest[t][1]) if t in newest else None
        if not isinstance(doc, list):
            continue
        for bar in doc:
            if not isinstance(bar, dict):
                continue
            d = _instant_date(bar.get("Date")) if isinstance(bar.get("Date"), str) else None
            if d is None:
                continue
            vol = _num(bar.get("Volume"))
            want[(t, d, _num(bar.get("Open")), _num(bar.get("High")), _num(bar.get("Low")), _num(bar.get("Close")),
                  int(vol) if vol is not None and abs(vol) < 9e18 else 0)] += 1
    got_df = I.ingest_prices(jobs._lines(spark, folder), jobs._t(spark, folder, "price_payloads"), STAMP, "test")
    got = Counter(tuple(r)[:7] for r in got_df.collect())
    assert got == want


def test_info_ingestion_matches_plain_python(spark, folder):
    lines, newest = _inputs(spark, folder, "info_payloads")
    want = Counter()
    for t in lines:
        doc = _load(newest[t][1]) if t in newest else None
        if not isinstance(doc, dict):
            doc = {}
        vals = []
        for key, _, kind in INFO_FIELDS:
            v = doc.get(key)
            if kind == "string":
                vals.append(None if v is None else (v if isinstance(v, str) else json.dumps(v)))
            elif kind == "long":
                x = _num(v)
                vals.append(int(x) if x is not None else None)
            else:
                vals.append(_num(v))
        want[(t, *vals)] += 1
    got_df = I.ingest_company_info(jobs._lines(spark, folder), jobs._t(spark, folder, "info_payloads"), STAMP, "test")
    got = Counter(tuple(r)[:23] for r in got_df.collect())
    assert got == want


def test_statement_ingestion_matches_plain_python(spark, folder):
    lines, newest = _inputs(spark, folder, "statement_payloads")
    want = Counter()
    for t in lines:
        doc = _load(newest[t][1]) if t in newest else None
        if not isinstance(doc, dict):
            continue
        for st in STATEMENT_TYPES:
            grid = doc.get(st)
            if not isinstance(grid, dict):
                continue
            for metric, periods in grid.items():
                if not isinstance(periods, dict):
                    continue
                for key, v in periods.items():
                    try:
                        d = dt.date.fromisoformat(key)
                    except ValueError:
                        continue
                    want[(t, d, st, metric, _num(v))] += 1
    got_df = I.ingest_financials(jobs._lines(spark, folder), jobs._t(spark, folder, "statement_payloads"), STAMP, "test")
    got = Counter(tuple(r)[:5] for r in got_df.collect())
    assert got == want


def test_approx_price_profile_within_tolerance(spark, folder):
    approx = jobs.approx_price_profile(spark, folder).first()
    exact = jobs.profile_raw_prices(spark, folder).first()
    assert approx["row_count"] == exact["row_count"]
    assert (approx["first_date"], approx["last_date"]) == (exact["first_date"], exact["last_date"])
    assert abs(approx["approx_tickers"] - exact["tickers"]) <= 0.05 * exact["tickers"]


def test_approx_quantiles_within_rank_tolerance(spark, folder):
    snap = jobs._snapshot(spark, folder)
    company = jobs._silver_company(spark, folder)
    values = {}
    for r in snap.join(company.select("ticker", "sector"), "ticker", "left").collect():
        values.setdefault(r["sector"], {"pe": [], "ev": []})
        if r["pe_ratio_ttm"] is not None:
            values[r["sector"]]["pe"].append(r["pe_ratio_ttm"])
        if r["ev_ebitda"] is not None:
            values[r["sector"]]["ev"].append(r["ev_ebitda"])
    got = {r["sector"]: r for r in jobs.approx_valuation_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for sector, v in values.items():
        for kind in ("pe", "ev"):
            xs = sorted(v[kind])
            n = len(xs)
            assert got[sector][f"n_{kind}"] == n
            for q in (25, 50, 75):
                value = got[sector][f"{kind}_q{q}"]
                if n == 0:
                    assert value is None
                    continue
                target = math.ceil(q / 100 * n)
                slack = max(1, 0.01 * n)
                positions = [i + 1 for i, x in enumerate(xs) if x == value]
                assert any(abs(p - target) <= slack for p in positions)


def test_required_columns_raise_instead_of_writing_nulls(spark):
    rows = [(None, dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, STAMP, "s")]
    ddl = "ticker string, date_ date, open_ double, high_ double, low_ double, close_ double, volume_ bigint, ingested_at timestamp, source string"
    df = spark.createDataFrame(rows, ddl)
    with pytest.raises(Exception, match="NULL in required column ticker"):
        enforce_schema(df, RAW_PRICE_SCHEMA).collect()


def _reason(feed, payload):
    if payload is None:
        return "null"
    if not payload.strip():
        return "empty"
    try:
        doc = json.loads(payload)
    except ValueError:
        return "malformed"
    if feed == "prices":
        ok = isinstance(doc, list) and any(
            isinstance(b, dict) and isinstance(b.get("Date"), str) and _instant_date(b["Date"]) for b in doc
        )
    elif feed == "info":
        ok = isinstance(doc, dict)
    else:
        ok = False
        if isinstance(doc, dict):
            for st in STATEMENT_TYPES:
                grid = doc.get(st)
                if isinstance(grid, dict):
                    for periods in grid.values():
                        if isinstance(periods, dict):
                            for key in periods:
                                try:
                                    dt.date.fromisoformat(key)
                                    ok = True
                                except ValueError:
                                    pass
    return None if ok else "no_data"


def test_failure_report_matches_plain_python(spark, folder):
    tickers = {r["ticker"] for r in jobs._lines(spark, folder).collect()}
    want = set()
    for feed, table in I.FEEDS:
        newest = _newest([(r["ticker"], r["fetched_at"], r["payload"]) for r in jobs._t(spark, folder, table).collect()])
        for t in tickers:
            reason = "missing" if t not in newest else _reason(feed, newest[t][1])
            if reason:
                want.add((t, feed, reason))
    got = {tuple(r) for r in jobs.ingestion_failure_report(spark, folder).collect()}
    assert got == want
