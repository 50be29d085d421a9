"""Reference SQL for DuckDB stating what the main queries return.

Each constant is a standalone query over the raw tables registered as views
under their own names (``raw_daily_prices``, ``raw_company_info``,
``raw_financials``, ``us_index_tickers``, ``au_index_tickers``).  They are
written independently of the Spark plans and serve as an oracle in the
tests.  DuckDB's ``log`` is base 10, so ``ln`` is used; the covariance window
ends on ``current_date`` like the Spark job's default.
"""

from __future__ import annotations

from equilake.schemas import INFO_DOUBLE_COLUMNS, SNAPSHOT_FUNDAMENTALS, TRACKED_METRICS


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_SILVER_PRICES_CTE = f"""
prices_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date_ ORDER BY ingested_at DESC) AS rn
    FROM raw_daily_prices) WHERE rn = 1
),
prices_clean AS (
  SELECT ticker, date_ AS date, {_nan_null('open_')} AS open, {_nan_null('high_')} AS high,
         {_nan_null('low_')} AS low, {_nan_null('close_')} AS close, volume_ AS volume, ingested_at, source
  FROM prices_latest
),
prices_prev AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM prices_clean
),
silver_prices AS (
  SELECT ticker, date, open, high, low, close, volume, prev_close,
         CASE WHEN prev_close <> 0 THEN round((close - prev_close) / prev_close, 6) END AS daily_return,
         CASE WHEN prev_close > 0 AND close > 0 THEN round(ln(close / prev_close), 6) END AS log_return,
         ingested_at, source
  FROM prices_prev
)"""

_COMPANY_COLUMNS = (
    "ticker, company_name, sector, industry, country, currency, market_cap, "
    + ", ".join(f"{_nan_null(c)} AS {c}" for c in INFO_DOUBLE_COLUMNS)
    + ", quote_type, ingested_at, source"
)

_SILVER_COMPANY_CTE = f"""
company_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ingested_at DESC) AS rn
    FROM raw_company_info WHERE ticker IS NOT NULL) WHERE rn = 1
),
silver_company AS (SELECT {_COMPANY_COLUMNS} FROM company_latest)"""

_METRIC_AGGS = ",\n         ".join(
    f"max(CASE WHEN statement_type = '{s}' AND metric_name = '{m}' AND NOT isnan(value) THEN value END) AS {c}"
    for s, m, c in TRACKED_METRICS
)

_SILVER_FINANCIALS_CTE = f"""
fin_wide AS (
  SELECT ticker, period_end, CAST(year(period_end) AS INTEGER) AS fiscal_year,
         {_METRIC_AGGS},
         max(ingested_at) AS ingested_at, max(source) AS source
  FROM raw_financials GROUP BY ticker, period_end
),
silver_financials AS (
  SELECT ticker, period_end, fiscal_year, {", ".join(c for _, _, c in TRACKED_METRICS)},
         total_debt - cash AS net_debt, ingested_at, source
  FROM fin_wide
)"""

_RISK_CTE = """
peaks AS (
  SELECT ticker, date, close, log_return,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM silver_prices
),
risk_raw AS (
  SELECT ticker, count(log_return) AS trading_days,
         min(CASE WHEN log_return IS NOT NULL THEN date END) AS date_from,
         max(CASE WHEN log_return IS NOT NULL THEN date END) AS date_to,
         avg(log_return) * 252 AS r, stddev_samp(log_return) * sqrt(252) AS v,
         min(CASE WHEN close IS NOT NULL AND peak > 0 THEN (close - peak) / peak END) AS dd
  FROM peaks GROUP BY ticker HAVING count(log_return) > 0
),
risk AS (
  SELECT ticker, trading_days, date_from, date_to, round(r, 4) AS annualised_return,
         round(v, 4) AS annualised_volatility, CASE WHEN v <> 0 THEN round(r / v, 4) END AS sharpe_ratio,
         round(dd, 4) AS max_drawdown, r, v
  FROM risk_raw
)"""

_LINES_CTE = """
index_lines AS (
  SELECT ticker, company_name, sector, exchange, 'S&P 100' AS market_index FROM us_index_tickers
  UNION ALL
  SELECT ticker, company_name, sector, exchange, 'ASX 200' AS market_index FROM au_index_tickers
)"""

SILVER_DAILY_PRICES_SQL = f"WITH {_SILVER_PRICES_CTE}\nSELECT * FROM silver_prices"

SILVER_COMPANY_INFO_SQL = f"WITH {_SILVER_COMPANY_CTE}\nSELECT * FROM silver_company"

SILVER_FINANCIALS_SQL = f"WITH {_SILVER_FINANCIALS_CTE}\nSELECT * FROM silver_financials"

RISK_STATISTICS_SQL = f"""WITH {_SILVER_PRICES_CTE}, {_RISK_CTE}
SELECT ticker, trading_days, date_from, date_to, annualised_return, annualised_volatility, sharpe_ratio, max_drawdown
FROM risk"""

FACT_SECURITY_SNAPSHOT_SQL = f"""WITH {_SILVER_PRICES_CTE}, {_RISK_CTE}, {_SILVER_COMPANY_CTE}, {_SILVER_FINANCIALS_CTE},
latest_fin AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period_end DESC) AS rn FROM silver_financials) WHERE rn = 1
)
SELECT k.ticker, k.trading_days, k.date_from, k.date_to, k.annualised_return, k.annualised_volatility,
       k.sharpe_ratio, k.max_drawdown, {", ".join("c." + c for c in SNAPSHOT_FUNDAMENTALS)},
       c.market_cap + f.net_debt AS enterprise_value,
       CASE WHEN f.ebitda > 0 THEN round((c.market_cap + f.net_debt) / f.ebitda, 2) END AS ev_ebitda
FROM risk k LEFT JOIN silver_company c ON c.ticker = k.ticker LEFT JOIN latest_fin f ON f.ticker = k.ticker"""

DIM_SECURITY_SQL = f"""WITH {_SILVER_COMPANY_CTE}, {_LINES_CTE}
SELECT c.ticker, c.company_name, c.sector, c.industry, c.country, c.currency, l.exchange, l.market_index
FROM silver_company c LEFT JOIN index_lines l ON l.ticker = c.ticker"""

FACT_ANNUAL_FINANCIALS_SQL = f"""WITH {_SILVER_FINANCIALS_CTE}
SELECT ticker, fiscal_year, period_end,
       {", ".join(("equity AS book_equity" if c == "equity" else c) for _, _, c in TRACKED_METRICS)}, net_debt
FROM silver_financials
WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL AND period_end IS NOT NULL"""

RECENT_LOG_RETURNS_SQL = f"""WITH {_SILVER_PRICES_CTE}
SELECT ticker, date, log_return FROM silver_prices
WHERE log_return IS NOT NULL AND date >= current_date - 252 AND date <= current_date"""

FACT_RETURN_COVARIANCE_SQL = f"""WITH {_SILVER_PRICES_CTE}, {_SILVER_COMPANY_CTE},
rets AS (
  SELECT ticker, date, log_return FROM silver_prices
  WHERE log_return IS NOT NULL AND date >= current_date - 252 AND date <= current_date
),
pairs AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.log_return AS ra, b.log_return AS rb
  FROM rets a JOIN rets b ON a.date = b.date
),
agg AS (
  SELECT ticker_a, ticker_b, covar_samp(ra, rb) AS cov, stddev_samp(ra) AS sa, stddev_samp(rb) AS sb, count(*) AS n
  FROM pairs GROUP BY ticker_a, ticker_b
)
SELECT ticker_a, ticker_b,
       CASE WHEN sa <> 0 AND sb <> 0 THEN round(cov / (sa * sb), 6) END AS correlation,
       round(cov, 10) AS covariance_daily, round(cov * 252, 6) AS covariance_annual,
       n AS common_trading_days, ca.sector AS sector_a, cb.sector AS sector_b
FROM agg LEFT JOIN silver_company ca ON ca.ticker = agg.ticker_a LEFT JOIN silver_company cb ON cb.ticker = agg.ticker_b"""

LATEST_CLOSE_PER_TICKER_SQL = f"""WITH {_SILVER_PRICES_CTE}
SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close
FROM silver_prices WHERE close IS NOT NULL GROUP BY ticker"""

STATEMENT_METRIC_COVERAGE_SQL = f"""WITH {_SILVER_FINANCIALS_CTE}
SELECT ticker, period_end, fiscal_year,
       CAST({" + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for _, _, c in TRACKED_METRICS)} AS INTEGER) AS metrics_present
FROM silver_financials"""

DISTINCT_PRICE_TICKERS_SQL = "SELECT DISTINCT ticker FROM raw_daily_prices ORDER BY ticker"

DISTINCT_STATEMENT_TYPES_SQL = "SELECT DISTINCT statement_type FROM raw_financials ORDER BY statement_type"

PROFILE_RAW_PRICES_SQL = """SELECT count(*) AS row_count, count(DISTINCT ticker) AS tickers,
       min(date_) AS first_date, max(date_) AS last_date FROM raw_daily_prices"""

WEEKEND_DATED_PRICES_SQL = """SELECT ticker, count(*) AS weekend_rows, min(date_) AS first_weekend_date,
       max(date_) AS last_weekend_date
FROM raw_daily_prices WHERE dayofweek(date_) IN (0, 6) GROUP BY ticker"""

INDEX_OVERLAP_SQL = """WITH l AS (
  SELECT ticker, 1 AS us, 0 AS au FROM us_index_tickers UNION ALL SELECT ticker, 0, 1 FROM au_index_tickers
)
SELECT ticker, CAST(sum(us) AS BIGINT) AS us_lines, CAST(sum(au) AS BIGINT) AS au_lines
FROM l GROUP BY ticker HAVING count(*) > 1"""

UNIVERSE_COUNTS_SQL = f"""WITH {_LINES_CTE}
SELECT market_index, count(*) AS lines FROM index_lines GROUP BY market_index
UNION ALL SELECT NULL, count(*) FROM index_lines"""

LOAD_INDEX_LISTS_SQL = f"WITH {_LINES_CTE}\nSELECT * FROM index_lines"

UNTRACKED_METRIC_NAMES_SQL = (
    "SELECT statement_type, metric_name, count(*) AS row_count, count(DISTINCT ticker) AS tickers\n"
    "FROM raw_financials WHERE NOT (\n  "
    + "\n  OR ".join(f"(statement_type = '{s}' AND metric_name = '{m}')" for s, m, _ in TRACKED_METRICS)
    + ")\nGROUP BY statement_type, metric_name"
)

STATEMENT_RESTATEMENT_AUDIT_SQL = f"""WITH v AS (
  SELECT ticker, period_end, statement_type, metric_name, ingested_at, {_nan_null('value')} AS value FROM raw_financials
)
SELECT ticker, period_end, statement_type, metric_name, count(DISTINCT value) AS versions,
       min(value) AS min_value, max(value) AS max_value,
       (array_agg(value ORDER BY ingested_at DESC))[1] AS latest_value
FROM v GROUP BY ticker, period_end, statement_type, metric_name HAVING count(DISTINCT value) >= 2"""

PRICE_REVISION_AUDIT_SQL = f"""WITH landings AS (
  SELECT ticker, date_, ingested_at, max({_nan_null('close_')}) AS close
  FROM raw_daily_prices GROUP BY ticker, date_, ingested_at
)
SELECT ticker, date_, count(*) AS landings, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       (array_agg(close ORDER BY ingested_at))[1] AS first_close,
       (array_agg(close ORDER BY ingested_at DESC))[1] AS last_close,
       CASE WHEN (array_agg(close ORDER BY ingested_at))[1] <> 0
            THEN (array_agg(close ORDER BY ingested_at DESC))[1] / (array_agg(close ORDER BY ingested_at))[1] - 1 END AS close_change
FROM landings GROUP BY ticker, date_ HAVING count(*) >= 2"""

COMPANY_INFO_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count({_nan_null(f'CAST({c} AS DOUBLE)')}) AS filled, count(*) AS total FROM raw_company_info"
    for c in ["pe_ratio_ttm", "price_to_book", "dividend_yield", "return_on_equity", "market_cap"]
)

_MEASURES_SELECT = """count(DISTINCT d.ticker) AS security_count,
       CAST(sum(s.market_cap) AS BIGINT) AS total_market_cap,
       avg(s.annualised_return) AS avg_annualised_return, avg(s.annualised_volatility) AS avg_volatility,
       avg(s.sharpe_ratio) AS avg_sharpe_ratio, avg(s.max_drawdown) AS avg_max_drawdown,
       max(s.sharpe_ratio) AS best_sharpe_ratio, min(s.max_drawdown) AS worst_max_drawdown,
       avg(s.beta) AS avg_beta, median(s.pe_ratio_ttm) AS median_pe_ttm, median(s.ev_ebitda) AS median_ev_ebitda,
       avg(s.dividend_yield) AS avg_dividend_yield, avg(s.price_to_book) AS avg_price_to_book,
       avg(s.return_on_equity) AS avg_return_on_equity, avg(s.operating_margin) AS avg_operating_margin"""


def _measures_sql(by: str | None) -> str:
    group_cols = f"{by}, " if by else ""
    members = f"SELECT DISTINCT {group_cols}ticker FROM dim WHERE ticker IS NOT NULL"
    select_by = f"d.{by}, " if by else ""
    group = f"GROUP BY d.{by}" if by else ""
    return f"""WITH snapshot AS ({FACT_SECURITY_SNAPSHOT_SQL}),
dim AS ({DIM_SECURITY_SQL}),
members AS ({members})
SELECT {select_by}{_MEASURES_SELECT}
FROM members d LEFT JOIN snapshot s ON s.ticker = d.ticker
{group}"""


PORTFOLIO_MEASURES_SQL = _measures_sql(None)
MEASURES_BY_SECTOR_SQL = _measures_sql("sector")
MEASURES_BY_MARKET_INDEX_SQL = _measures_sql("market_index")

_COV_BODY = FACT_RETURN_COVARIANCE_SQL

SECTOR_PAIR_CORRELATION_SQL = f"""WITH cov AS ({_COV_BODY})
SELECT sector_a, sector_b, count(*) AS pairs, avg(correlation) AS avg_correlation,
       min(correlation) AS min_correlation, max(correlation) AS max_correlation
FROM cov WHERE ticker_a <> ticker_b AND correlation IS NOT NULL
GROUP BY sector_a, sector_b"""

TOP_CORRELATED_PAIRS_SQL = f"""WITH cov AS ({_COV_BODY}),
ranked AS (
  SELECT ticker_a, ticker_b, correlation, common_trading_days,
         row_number() OVER (PARTITION BY ticker_a ORDER BY correlation DESC, ticker_b ASC) AS corr_rank
  FROM cov WHERE ticker_a <> ticker_b AND correlation IS NOT NULL
)
SELECT ticker_a, CAST(corr_rank AS INTEGER) AS corr_rank, ticker_b, correlation, common_trading_days
FROM ranked WHERE corr_rank <= 10"""

MARKET_CAP_BY_CURRENCY_SQL = f"""WITH snapshot AS ({FACT_SECURITY_SNAPSHOT_SQL}),
dim AS ({DIM_SECURITY_SQL}),
members AS (SELECT DISTINCT currency, ticker FROM dim WHERE ticker IS NOT NULL)
SELECT m.currency, count(DISTINCT m.ticker) AS security_count, CAST(sum(s.market_cap) AS BIGINT) AS total_market_cap,
       count(s.market_cap) AS tickers_with_cap
FROM members m LEFT JOIN snapshot s ON s.ticker = m.ticker
GROUP BY m.currency"""

VALUATION_RANK_IN_SECTOR_SQL = f"""WITH snapshot AS ({FACT_SECURITY_SNAPSHOT_SQL}),
company AS ({SILVER_COMPANY_INFO_SQL}),
rows AS (
  SELECT s.ticker, c.sector, s.ev_ebitda FROM snapshot s LEFT JOIN company c ON c.ticker = s.ticker
  WHERE s.ev_ebitda IS NOT NULL
)
SELECT ticker, sector, ev_ebitda,
       CAST(rank() OVER (PARTITION BY sector ORDER BY ev_ebitda) AS INTEGER) AS sector_rank,
       count(*) OVER (PARTITION BY sector) AS sector_size
FROM rows"""

FACTS_FOR_DIMENSION_FILTER_SQL = f"""WITH snapshot AS ({FACT_SECURITY_SNAPSHOT_SQL}),
dim AS ({DIM_SECURITY_SQL})
SELECT * FROM snapshot WHERE ticker IN (SELECT ticker FROM dim WHERE market_index = 'ASX 200')"""

PAIRS_BY_ROLE_SQL = f"""WITH cov AS ({_COV_BODY}),
dim AS ({DIM_SECURITY_SQL})
SELECT * FROM cov WHERE ticker_b IN (SELECT ticker FROM dim WHERE sector = 'Materials')"""

SECURITY_SCORECARD_SQL = f"""WITH snapshot AS ({FACT_SECURITY_SNAPSHOT_SQL}),
dim AS ({DIM_SECURITY_SQL}),
annual AS ({FACT_ANNUAL_FINANCIALS_SQL}),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period_end DESC) AS rn FROM annual) WHERE rn = 1
)
SELECT d.ticker, d.company_name, d.sector, d.market_index, s.annualised_return, s.annualised_volatility,
       s.sharpe_ratio, s.max_drawdown, s.ev_ebitda, l.fiscal_year, l.revenue, l.net_income, l.book_equity
FROM dim d LEFT JOIN snapshot s ON s.ticker = d.ticker LEFT JOIN latest l ON l.ticker = d.ticker"""

LATEST_FINANCIALS_PER_TICKER_SQL = f"""WITH {_SILVER_FINANCIALS_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period_end DESC) AS rn
  FROM silver_financials WHERE ticker IS NOT NULL) WHERE rn = 1"""

UNPIVOT_FINANCIALS_SQL = f"""WITH {_SILVER_FINANCIALS_CTE}
SELECT ticker, period_end, metric, value
FROM (SELECT ticker, period_end, {", ".join(c for _, _, c in TRACKED_METRICS)}, net_debt FROM silver_financials)
UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(c for _, _, c in TRACKED_METRICS)}, net_debt))"""

PRICES_IN_DATE_RANGE_SQL = "SELECT * FROM raw_daily_prices WHERE date_ >= DATE '2015-01-01'"

PREVIEW_PRICE_ROWS_SQL = """SELECT CAST(row_number() OVER (ORDER BY ticker, date_, ingested_at) AS INTEGER) AS position, *
FROM raw_daily_prices ORDER BY ticker, date_, ingested_at LIMIT 5"""

PROFILE_RAW_FINANCIALS_SQL = """SELECT count(*) AS row_count, count(DISTINCT ticker) AS tickers,
       count(DISTINCT metric_name) AS metrics, list_sort(list(DISTINCT statement_type)) AS statement_types,
       min(period_end) AS first_period, max(period_end) AS last_period
FROM raw_financials"""

NULL_CHECK_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS columns, count_if({c} IS NULL) AS failures, "
    f"CASE WHEN count_if({c} IS NULL) = 0 THEN 'pass' ELSE 'error' END AS status FROM {t}"
    for t, cols in [
        ("us_index_tickers", ["ticker", "company_name", "sector"]),
        ("au_index_tickers", ["ticker", "company_name", "sector"]),
        ("raw_daily_prices", ["ticker", "date_", "close_", "ingested_at", "source"]),
        ("raw_company_info", ["ticker", "ingested_at", "source"]),
        ("raw_financials", ["ticker", "period_end", "statement_type", "metric_name", "ingested_at", "source"]),
    ]
    for c in cols
)

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS columns, count(*) AS failures, "
    f"CASE WHEN count(*) = 0 THEN 'pass' ELSE 'error' END AS status FROM ("
    f"SELECT {', '.join(k)} FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} "
    f"GROUP BY {', '.join(k)} HAVING count(*) > 1)"
    for t, k in [
        ("us_index_tickers", ["ticker"]),
        ("au_index_tickers", ["ticker"]),
        ("raw_company_info", ["ticker"]),
        ("raw_daily_prices", ["ticker", "date_"]),
        ("raw_financials", ["ticker", "period_end", "statement_type", "metric_name"]),
    ]
)

NAN_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if(isnan({c})) AS nan_rows, "
    f"count_if({c} IS NULL) AS null_rows, count(*) AS total FROM {t}"
    for t, cols in [
        ("raw_daily_prices", ["open_", "high_", "low_", "close_"]),
        ("raw_company_info", INFO_DOUBLE_COLUMNS),
        ("raw_financials", ["value"]),
    ]
    for c in cols
)

ROLLING_VOLATILITY_SQL = f"""WITH {_SILVER_PRICES_CTE},
rets AS (SELECT ticker, date, log_return FROM silver_prices WHERE log_return IS NOT NULL),
framed AS (
  SELECT ticker, date, log_return,
         count(log_return) OVER w AS n, stddev_samp(log_return) OVER w * sqrt(252) AS v
  FROM rets WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, log_return, CASE WHEN n = 63 THEN round(v, 4) END AS rolling_volatility FROM framed"""

PRICE_GAPS_SQL = f"""WITH {_SILVER_PRICES_CTE},
steps AS (
  SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap_start, date AS gap_end FROM silver_prices
)
SELECT ticker, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM steps WHERE gap_start IS NOT NULL AND gap_end - gap_start > 5"""

BETA_TO_TRACKER_SQL = f"""WITH {_SILVER_PRICES_CTE},
rets AS (
  SELECT ticker, date, log_return FROM silver_prices
  WHERE log_return IS NOT NULL AND date >= current_date - 252 AND date <= current_date
),
m AS (SELECT date, log_return AS r_m FROM rets WHERE ticker = 'ZQXM'),
agg AS (
  SELECT r.ticker, covar_samp(r.log_return, m.r_m) AS cov, var_samp(m.r_m) AS var_m,
         stddev_samp(r.log_return) AS sd_i, count(*) AS common_trading_days
  FROM rets r JOIN m ON m.date = r.date GROUP BY r.ticker
)
SELECT ticker, CASE WHEN var_m <> 0 THEN round(cov / var_m, 6) END AS beta,
       CASE WHEN sd_i <> 0 AND var_m <> 0 THEN round(cov / (sd_i * sqrt(var_m)), 6) END AS correlation,
       common_trading_days
FROM agg"""

BRONZE_DAILY_PRICES_SQL = """SELECT ticker, date_, open_, high_, low_, close_, volume_, ingested_at, source
FROM raw_daily_prices"""

BRONZE_COMPANY_INFO_SQL = (
    "SELECT ticker, company_name, sector, industry, country, currency, market_cap, "
    + ", ".join(INFO_DOUBLE_COLUMNS)
    + ", quote_type, ingested_at, source FROM raw_company_info"
)

BRONZE_FINANCIALS_SQL = """SELECT ticker, period_end, statement_type, metric_name, value, ingested_at, source
FROM raw_financials"""

ALIGNED_RETURN_PAIRS_SQL = f"""WITH {_SILVER_PRICES_CTE},
rets AS (
  SELECT ticker, date, log_return FROM silver_prices
  WHERE log_return IS NOT NULL AND date >= current_date - 252 AND date <= current_date
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.date, a.log_return AS return_a, b.log_return AS return_b
FROM rets a JOIN rets b ON a.date = b.date"""

ACCEPTED_VALUES_REPORT_SQL = f"""WITH {_SILVER_COMPANY_CTE}, {_LINES_CTE},
dim AS (SELECT l.market_index FROM silver_company c LEFT JOIN index_lines l ON l.ticker = c.ticker)
SELECT 'raw_financials' AS table_name, 'statement_type' AS columns,
       count(DISTINCT CASE WHEN statement_type NOT IN ('income_statement', 'balance_sheet', 'cash_flow') THEN statement_type END) AS failures,
       CASE WHEN count(DISTINCT CASE WHEN statement_type NOT IN ('income_statement', 'balance_sheet', 'cash_flow')
                 THEN statement_type END) = 0 THEN 'pass' ELSE 'error' END AS status
FROM raw_financials
UNION ALL
SELECT 'dim_security', 'market_index',
       count(DISTINCT CASE WHEN market_index NOT IN ('S&P 100', 'ASX 200') THEN market_index END),
       CASE WHEN count(DISTINCT CASE WHEN market_index NOT IN ('S&P 100', 'ASX 200') THEN market_index END) = 0
            THEN 'pass' ELSE 'error' END
FROM dim"""

ANNUAL_FUNDAMENTAL_TRENDS_SQL = f"""WITH {_SILVER_PRICES_CTE}, {_SILVER_FINANCIALS_CTE},
annual AS (
  SELECT *, lag(period_end) OVER w AS prior_period_end, lag(revenue) OVER w AS prior_revenue
  FROM silver_financials WINDOW w AS (PARTITION BY ticker ORDER BY period_end)
)
SELECT a.ticker, a.fiscal_year, a.period_end, a.prior_period_end,
       CASE WHEN a.prior_revenue > 0 THEN a.revenue / a.prior_revenue - 1 END AS revenue_growth,
       CASE WHEN a.revenue > 0 THEN a.net_income / a.revenue END AS net_margin,
       CASE WHEN a.equity > 0 THEN a.net_income / a.equity END AS return_on_equity,
       p.date AS close_date, p.close,
       CASE WHEN a.eps_diluted > 0 THEN p.close / a.eps_diluted END AS pe_ratio
FROM annual a ASOF LEFT JOIN (SELECT ticker, date, close FROM silver_prices WHERE close IS NOT NULL) p
  ON a.ticker = p.ticker AND a.period_end >= p.date"""

MARKET_INDEX_LEVELS_SQL = f"""WITH {_SILVER_PRICES_CTE}, {_LINES_CTE},
daily AS (
  SELECT l.market_index, p.date, count(*) AS members, avg(p.daily_return) AS index_return
  FROM silver_prices p JOIN (SELECT DISTINCT market_index, ticker FROM index_lines) l ON p.ticker = l.ticker
  WHERE p.daily_return IS NOT NULL GROUP BY ALL
)
SELECT market_index, date, members, index_return,
       100 * product(1 + index_return) OVER (PARTITION BY market_index ORDER BY date) AS level
FROM daily"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "silver_daily_prices": SILVER_DAILY_PRICES_SQL,
    "silver_company_info": SILVER_COMPANY_INFO_SQL,
    "silver_financials": SILVER_FINANCIALS_SQL,
    "risk_statistics": RISK_STATISTICS_SQL,
    "fact_security_snapshot": FACT_SECURITY_SNAPSHOT_SQL,
    "dim_security": DIM_SECURITY_SQL,
    "fact_annual_financials": FACT_ANNUAL_FINANCIALS_SQL,
    "recent_log_returns": RECENT_LOG_RETURNS_SQL,
    "fact_return_covariance": FACT_RETURN_COVARIANCE_SQL,
    "latest_close_per_ticker": LATEST_CLOSE_PER_TICKER_SQL,
    "statement_metric_coverage": STATEMENT_METRIC_COVERAGE_SQL,
    "distinct_price_tickers": DISTINCT_PRICE_TICKERS_SQL,
    "distinct_statement_types": DISTINCT_STATEMENT_TYPES_SQL,
    "profile_raw_prices": PROFILE_RAW_PRICES_SQL,
    "weekend_dated_prices": WEEKEND_DATED_PRICES_SQL,
    "index_overlap": INDEX_OVERLAP_SQL,
    "universe_counts": UNIVERSE_COUNTS_SQL,
    "load_index_lists": LOAD_INDEX_LISTS_SQL,
    "untracked_metric_names": UNTRACKED_METRIC_NAMES_SQL,
    "statement_restatement_audit": STATEMENT_RESTATEMENT_AUDIT_SQL,
    "price_revision_audit": PRICE_REVISION_AUDIT_SQL,
    "company_info_coverage": COMPANY_INFO_COVERAGE_SQL,
    "portfolio_measures": PORTFOLIO_MEASURES_SQL,
    "measures_by_sector": MEASURES_BY_SECTOR_SQL,
    "measures_by_market_index": MEASURES_BY_MARKET_INDEX_SQL,
    "sector_pair_correlation": SECTOR_PAIR_CORRELATION_SQL,
    "top_correlated_pairs": TOP_CORRELATED_PAIRS_SQL,
    "market_cap_by_currency": MARKET_CAP_BY_CURRENCY_SQL,
    "valuation_rank_in_sector": VALUATION_RANK_IN_SECTOR_SQL,
    "facts_for_dimension_filter": FACTS_FOR_DIMENSION_FILTER_SQL,
    "pairs_by_role": PAIRS_BY_ROLE_SQL,
    "security_scorecard": SECURITY_SCORECARD_SQL,
    "latest_financials_per_ticker": LATEST_FINANCIALS_PER_TICKER_SQL,
    "unpivot_financials": UNPIVOT_FINANCIALS_SQL,
    "prices_in_date_range": PRICES_IN_DATE_RANGE_SQL,
    "preview_price_rows": PREVIEW_PRICE_ROWS_SQL,
    "profile_raw_financials": PROFILE_RAW_FINANCIALS_SQL,
    "null_check_report": NULL_CHECK_REPORT_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "nan_value_report": NAN_VALUE_REPORT_SQL,
    "bronze_daily_prices": BRONZE_DAILY_PRICES_SQL,
    "bronze_company_info": BRONZE_COMPANY_INFO_SQL,
    "bronze_financials": BRONZE_FINANCIALS_SQL,
    "aligned_return_pairs": ALIGNED_RETURN_PAIRS_SQL,
    "accepted_values_report": ACCEPTED_VALUES_REPORT_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "beta_to_tracker": BETA_TO_TRACKER_SQL,
    "price_gaps": PRICE_GAPS_SQL,
    "annual_fundamental_trends": ANNUAL_FUNDAMENTAL_TRENDS_SQL,
    "market_index_levels": MARKET_INDEX_LEVELS_SQL,
}
