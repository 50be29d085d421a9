"""Scalar column expressions: returns, valuation and value coercion.

Every function takes and returns a ``Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation.  Division uses
``try_divide`` so that ANSI mode never raises on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from equilake.schemas import TRADING_DAYS_PER_YEAR


NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def coerce_numeric(c: Column | str) -> Column:
    """Parse text or numbers as a double; unparsable text and NaN give NULL."""
    text = F.trim(_col(c).cast("string"))
    # a cast alone would also read type suffixes, as in "1d"
    return nan_to_null(F.when(text.rlike(NUMBER), text.try_cast("double")))


def truncate_to_long(c: Column | str) -> Column:
    """Truncate a number toward zero to a bigint, keeping missing values (12.7 -> 12)."""
    return coerce_numeric(c).try_cast("bigint")


def fill_volume(c: Column | str) -> Column:
    """Volume truncated toward zero; missing, non-numeric or NaN volume is 0."""
    return F.coalesce(truncate_to_long(c), F.lit(0).cast("bigint"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp; text without a zone is read as UTC.

    ``2024-03-04T00:00:00+11:00`` keeps its offset; ``2024-03-04`` and
    ``2024-03-04T00:00:00`` are taken as UTC so that the result does not
    depend on the session time zone.  Unparsable text gives NULL.
    """
    s = F.trim(_col(text))
    has_zone = s.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    date_only = s.rlike(r"^\d{4}-\d{2}-\d{2}$")
    normalised = (
        F.when(has_zone, s)
        .when(date_only, F.concat(s, F.lit("T00:00:00Z")))
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return normalised.try_cast("timestamp")


def simple_return(close: Column | str, prev: Column | str, scale: int = 6) -> Column:
    """(close - prev) / prev rounded half away from zero; NULL if prev is NULL or 0."""
    close, prev = _col(close), _col(prev)
    return F.round(F.try_divide(close - prev, prev), scale)


def log_return(close: Column | str, prev: Column | str, scale: int = 6) -> Column:
    """Natural log of close / prev, rounded; NULL unless both prices are positive."""
    close, prev = _col(close), _col(prev)
    return F.when((prev > 0) & (close > 0), F.round(F.ln(close / prev), scale))


def annualised_mean(c: Column | str, periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Aggregate: mean of a daily series times the periods per year."""
    return F.avg(_col(c)) * F.lit(float(periods))


def annualised_stddev(c: Column | str, periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Aggregate: sample standard deviation times the root of the periods per year."""
    return F.stddev_samp(_col(c)) * F.sqrt(F.lit(float(periods)))


def sharpe_ratio(ret: Column | str, vol: Column | str, scale: int = 4) -> Column:
    """Return over volatility, no risk-free rate; NULL if volatility is NULL or 0."""
    ret, vol = _col(ret), _col(vol)
    return F.round(F.when(vol != 0, F.try_divide(ret, vol)), scale)


def net_debt(total_debt: Column | str, cash: Column | str) -> Column:
    """Debt less cash; NULL if either is missing."""
    return _col(total_debt) - _col(cash)


def enterprise_value(market_cap: Column | str, net_debt_col: Column | str) -> Column:
    """Market capitalisation plus net debt as a double; NULL if either is missing."""
    return _col(market_cap).cast("double") + _col(net_debt_col)


def ev_ebitda(ev: Column | str, ebitda: Column | str, scale: int = 2) -> Column:
    """Enterprise value over EBITDA, only for positive EBITDA."""
    ev, ebitda = _col(ev), _col(ebitda)
    return F.when(ebitda > 0, F.round(F.try_divide(ev, ebitda), scale))


def fiscal_year(period_end: Column | str) -> Column:
    """Calendar year of a period end."""
    return F.year(_col(period_end)).cast("int")
