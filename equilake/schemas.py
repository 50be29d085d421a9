"""Declared schemas and the fixed name maps the pipeline relies on.

The raw tables are the landing format of the three provider feeds (daily
prices, company fundamentals and annual statements).  Keys are declared
non-null; measures are nullable.  The maps below tie the provider's field
names to our column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date_", T.DateType(), False),
        T.StructField("open_", T.DoubleType(), True),
        T.StructField("high_", T.DoubleType(), True),
        T.StructField("low_", T.DoubleType(), True),
        T.StructField("close_", T.DoubleType(), True),
        T.StructField("volume_", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("source", T.StringType(), False),
    ]
)

RAW_FINANCIALS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("period_end", T.DateType(), False),
        T.StructField("statement_type", T.StringType(), False),
        T.StructField("metric_name", T.StringType(), False),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("source", T.StringType(), False),
    ]
)

# Provider fundamentals keys and the raw column each one lands in, in the
# raw table's column order.  Types: "string", "long" (truncated toward zero)
# or "double".
INFO_FIELDS: list[tuple[str, str, str]] = [
    ("shortName", "company_name", "string"),
    ("sector", "sector", "string"),
    ("industry", "industry", "string"),
    ("country", "country", "string"),
    ("currency", "currency", "string"),
    ("marketCap", "market_cap", "long"),
    ("beta", "beta", "double"),
    ("trailingPE", "pe_ratio_ttm", "double"),
    ("forwardPE", "pe_ratio_forward", "double"),
    ("priceToBook", "price_to_book", "double"),
    ("dividendYield", "dividend_yield", "double"),
    ("trailingEps", "eps_ttm", "double"),
    ("returnOnEquity", "return_on_equity", "double"),
    ("returnOnAssets", "return_on_assets", "double"),
    ("debtToEquity", "debt_to_equity", "double"),
    ("currentRatio", "current_ratio", "double"),
    ("operatingMargins", "operating_margin", "double"),
    ("profitMargins", "profit_margin", "double"),
    ("grossMargins", "gross_margin", "double"),
    ("revenueGrowth", "revenue_growth_yoy", "double"),
    ("earningsGrowth", "earnings_growth_yoy", "double"),
    ("quoteType", "quote_type", "string"),
]

_SPARK_TYPES = {"string": T.StringType(), "long": T.LongType(), "double": T.DoubleType()}

RAW_COMPANY_INFO_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType(), False)]
    + [T.StructField(col, _SPARK_TYPES[kind], True) for _, col, kind in INFO_FIELDS]
    + [
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("source", T.StringType(), False),
    ]
)

INFO_ATTRIBUTES = [col for _, col, _ in INFO_FIELDS]
INFO_DOUBLE_COLUMNS = [col for _, col, kind in INFO_FIELDS if kind == "double"]

# The statement metrics the wide statement table tracks: (statement_type,
# metric_name as the provider spells it, column), in output column order.
TRACKED_METRICS: list[tuple[str, str, str]] = [
    ("income_statement", "Total Revenue", "revenue"),
    ("income_statement", "Gross Profit", "gross_profit"),
    ("income_statement", "Operating Income", "operating_income"),
    ("income_statement", "EBIT", "ebit"),
    ("income_statement", "EBITDA", "ebitda"),
    ("income_statement", "Net Income", "net_income"),
    ("income_statement", "Basic EPS", "eps_basic"),
    ("income_statement", "Diluted EPS", "eps_diluted"),
    ("balance_sheet", "Total Assets", "total_assets"),
    ("balance_sheet", "Stockholders Equity", "equity"),
    ("balance_sheet", "Total Debt", "total_debt"),
    ("balance_sheet", "Cash And Cash Equivalents", "cash"),
    ("balance_sheet", "Current Assets", "current_assets"),
    ("balance_sheet", "Current Liabilities", "current_liabilities"),
    ("cash_flow", "Operating Cash Flow", "operating_cash_flow"),
    ("cash_flow", "Capital Expenditure", "capex"),
    ("cash_flow", "Free Cash Flow", "free_cash_flow"),
]

METRIC_COLUMNS = [col for _, _, col in TRACKED_METRICS]

# Statement types a statement payload may carry and the raw table accepts.
STATEMENT_TYPES = ["income_statement", "balance_sheet", "cash_flow"]

# Index labels given to the two hand-kept index lists.
US_INDEX_LABEL = "S&P 100"
AU_INDEX_LABEL = "ASX 200"
MARKET_INDICES = [US_INDEX_LABEL, AU_INDEX_LABEL]

# Fundamentals the security snapshot carries over from company info, in the
# snapshot's column order.
SNAPSHOT_FUNDAMENTALS = [
    "market_cap",
    "beta",
    "pe_ratio_ttm",
    "pe_ratio_forward",
    "price_to_book",
    "dividend_yield",
    "eps_ttm",
    "return_on_equity",
    "return_on_assets",
    "operating_margin",
    "profit_margin",
    "gross_margin",
    "revenue_growth_yoy",
    "earnings_growth_yoy",
    "debt_to_equity",
    "current_ratio",
]

PRICE_DOUBLE_COLUMNS = ["open_", "high_", "low_", "close_"]

# Trading sessions per year used to annualise daily statistics.
TRADING_DAYS_PER_YEAR = 252

# Label stamped on rows landed by this pipeline's loaders.
DEFAULT_SOURCE = "market_feed"
