"""Further return analytics over silver prices.

* ``rolling_volatility``: each ticker's annualised volatility over its last
  ``window`` log returns, per date.  The frame is a fixed number of rows of
  one ticker's series, so memory per task is bounded by the frame.
* ``price_gaps``: stretches between consecutive price dates of a ticker
  longer than a threshold (halts, suspensions, missing loads).
* ``beta_to_tracker``: each ticker's beta and correlation against a
  broad-market tracker over the covariance lookback window.  The tracker's
  series has at most one row per calendar day of the window, a size bound
  that does not grow with the universe, so it is broadcast to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.plans.covariance import recent_log_returns
from equilake.schemas import TRADING_DAYS_PER_YEAR


def rolling_volatility(prices: DataFrame, window: int = 63, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per ticker and date with a log return: annualised sample volatility of the last ``window`` returns.

    NULL until ``window`` returns are available.  Rounded to 4 places.
    """
    rets = prices.where(F.col("log_return").isNotNull()).select("ticker", "date", "log_return")
    frame = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(window - 1), Window.currentRow)
    n = F.count("log_return").over(frame)
    vol = F.stddev_samp("log_return").over(frame) * F.sqrt(F.lit(float(periods)))
    return rets.select(
        "ticker",
        "date",
        "log_return",
        F.when(n == window, F.round(vol, 4)).alias("rolling_volatility"),
    )


def beta_to_tracker(prices: DataFrame, tracker: str, lookback_days: int = 252, as_of=None) -> DataFrame:
    """Beta, correlation and shared days of each ticker's log returns against the tracker's.

    beta = sample covariance / sample variance of the tracker over the shared
    dates (6 places); NULL for fewer than two shared dates or a flat tracker.
    """
    rets = recent_log_returns(prices, lookback_days, as_of)
    market = rets.where(F.col("ticker") == tracker).select("date", F.col("log_return").alias("r_m"))
    joined = rets.join(F.broadcast(market), "date")
    agg = joined.groupBy("ticker").agg(
        F.covar_samp("log_return", "r_m").alias("cov"),
        F.var_samp("r_m").alias("var_m"),
        F.stddev_samp("log_return").alias("sd_i"),
        F.count(F.lit(1)).alias("common_trading_days"),
    )
    sd_m = F.sqrt(F.col("var_m"))
    return agg.select(
        "ticker",
        F.round(F.when(F.col("var_m") != 0, F.try_divide(F.col("cov"), F.col("var_m"))), 6).alias("beta"),
        F.round(
            F.when((F.col("sd_i") != 0) & (F.col("var_m") != 0), F.try_divide(F.col("cov"), F.col("sd_i") * sd_m)), 6
        ).alias("correlation"),
        "common_trading_days",
    )


def price_gaps(prices: DataFrame, min_gap_days: int = 5) -> DataFrame:
    """Each gap of more than ``min_gap_days`` calendar days between a ticker's consecutive price dates.

    ``prices`` is silver prices (one row per ticker and date).  Columns:
    ticker, gap_start (last date before the gap), gap_end (first date after
    it), gap_days (calendar days between them).
    """
    w = Window.partitionBy("ticker").orderBy("date")
    steps = prices.select("ticker", F.lag("date").over(w).alias("gap_start"), F.col("date").alias("gap_end"))
    gaps = steps.where(F.col("gap_start").isNotNull()).withColumn(
        "gap_days", F.datediff("gap_end", "gap_start")
    )
    return gaps.where(F.col("gap_days") > min_gap_days)


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Every fall of a ticker's close from a peak: start, trough, recovery (NULL if none yet) and depth.

    A row at the peak so far begins a stretch, and the rows below the peak up to the
    next such row belong to it; a stretch with rows below is an episode.
    ``max_drawdown`` is the ticker's deepest one, rounded to 4 places.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    rows = prices.where(F.col("close").isNotNull()).select("ticker", "date", "close")
    rows = rows.withColumn("peak", F.max("close").over(series))
    rows = rows.withColumn("below", (F.col("close") < F.col("peak")) & (F.col("peak") > 0))
    rows = rows.withColumn("stretch", F.sum((~F.col("below")).cast("int")).over(series))
    lowest = F.min(F.when(F.col("below"), F.struct("close", "date")))
    found = rows.groupBy("ticker", "stretch").agg(F.min("date").alias("start_date"), F.max("peak").alias("peak"), lowest.alias("low"))
    found = found.withColumn("recovery_date", F.lead("start_date").over(Window.partitionBy("ticker").orderBy("stretch")))
    found = found.where(F.col("low").isNotNull()).withColumn("depth", (F.col("low.close") - F.col("peak")) / F.col("peak"))
    worst = F.round(F.min("depth").over(Window.partitionBy("ticker")), 4).alias("max_drawdown")
    return found.select("ticker", "start_date", F.col("low.date").alias("trough_date"), "recovery_date", "depth", worst)
