"""The long-only portfolio with the least volatility.

A portfolio's variance is the squared length of a weighted mean of the
securities' return series, and the best such mean needs no more securities than
the window has dates.  So the full covariance matrix is never built: the weights
are solved for a small working set, Spark compares every security's series with
that portfolio, and the ones that would lower its variance most join the set.
The search ends when none would, which proves that the weights are the best.

The working set holds at most one series per date of the window plus
``JOINING``, whatever the number of securities.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.schemas import TRADING_DAYS_PER_YEAR

#: Securities that join the working set at a time.
JOINING = 64
#: The search ends when every covariance with the portfolio reaches this share of its variance.
ENOUGH = 0.999


def least_variance(series: np.ndarray) -> np.ndarray:
    """Weights, at least 0 and summing to 1, whose mean of the rows of ``series`` is shortest.

    Solved as non-negative least squares with one more equation, that the weights
    sum to one; its solution is the wanted one but for a factor.
    """
    size = np.sqrt((series**2).sum(axis=1).mean()) or 1.0
    a = np.vstack([series.T / size, np.ones(len(series))])
    goal = np.zeros(len(a))
    goal[-1] = 1.0
    weights, used = np.zeros(len(series)), np.zeros(len(series), bool)
    for _ in range(10 * len(series)):
        gain = a.T @ (goal - a @ weights)
        gain[used] = -np.inf
        if gain.max() <= 1e-10:
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros(len(series))
            best[used] = np.linalg.lstsq(a[:, used], goal, rcond=None)[0]
            below = used & (best <= 0)
            if not below.any():
                weights = best
                break
            # go as far towards the solution as no weight turns negative, and let go of what reaches zero
            step = (weights[below] / np.maximum(weights[below] - best[below], 1e-300)).min()
            weights = weights + step * (best - weights)
            used &= weights > 1e-14
            weights[~used] = 0.0
            if not used.any():
                break
    total = weights.sum()
    return weights / total if total else np.full(len(series), 1 / len(series))


def deviation_series(returns: DataFrame) -> DataFrame:
    """``ticker`` and ``x``: the deviations from its mean return on every date of the window, 0 where it has none.

    Only securities with returns on at least half of the dates, not all equal.
    """
    days = [r["date"] for r in returns.select("date").distinct().orderBy("date").collect()]  # one per date of the window
    own = returns.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "log_return"))).alias("r"),
        F.avg("log_return").alias("mean"),
        F.count(F.lit(1)).alias("n"),
        (F.min("log_return") < F.max("log_return")).alias("moves"),
    )
    own = own.where(F.col("moves") & (2 * F.col("n") >= len(days)))
    dates = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    return own.select("ticker", F.transform(dates, lambda d: F.coalesce(F.col("r")[d] - F.col("mean"), F.lit(0.0))).alias("x"))


def _product(x: Column, y: Column) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)


def minimum_variance_portfolio(returns: DataFrame, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Weight of every eligible security, and the portfolio's annual volatility on each row.

    ``returns`` holds one log return per ticker and date of the window.  Without an
    eligible security there are no rows.
    """
    series = deviation_series(returns).checkpoint(eager=True)

    def lowest(score: Column, known: Sequence[str]) -> list:
        """The securities outside the working set with the smallest ``score``."""
        rows = series.select("ticker", "x", score.alias("score")).where(~F.col("ticker").isin(list(known)))
        return rows.orderBy("score", "ticker").limit(JOINING).collect()

    joining = lowest(_product(F.col("x"), F.col("x")), [])
    tickers: list[str] = []
    x = np.zeros((0, len(joining[0]["x"]) if joining else 0))
    weights, variance = np.zeros(0), float("inf")
    while joining:
        tickers += [r["ticker"] for r in joining]
        x = np.vstack([x, [r["x"] for r in joining]])
        weights = least_variance(x)
        held = weights > 0
        tickers, x, weights = [t for t, h in zip(tickers, held) if h], x[held], weights[held]
        mean = weights @ x
        variance, before = float(mean @ mean), variance
        if variance > before * (1 - 1e-9):  # nothing that joined helped: the limits of floating point
            break
        found = lowest(_product(F.col("x"), F.array(*[F.lit(float(v)) for v in mean])), tickers)
        joining = [r for r in found if r["score"] < ENOUGH * variance - 1e-15]
    volatility = float(np.sqrt(periods * variance / max(x.shape[1] - 1, 1))) if tickers else None
    chosen = series.sparkSession.createDataFrame(list(zip(tickers, weights.tolist())), "ticker string, weight double")
    return series.select("ticker").join(chosen, "ticker", "left").select(
        "ticker", F.coalesce("weight", F.lit(0.0)).alias("weight"), F.lit(volatility).cast("double").alias("portfolio_volatility")
    )
