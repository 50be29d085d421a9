"""Star-schema measures and dimension filters over the gold tables.

The security dimension filters the facts: a fact row belongs to a group when
its ticker has a dimension row in that group.  Facts whose ticker has no
dimension row are left out.  A ticker listed on several index lines counts
once per group (the dimension is reduced to distinct (group, ticker) before
the join).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.functions.measures import ALL_MEASURES
from equilake.operators.positions import exact_medians, group_rank
from equilake.operators.rows import latest_per_key


# Measures computed as exact order statistics by position instead of an
# aggregate that buffers a whole group: measure name -> snapshot column.
_MEDIANS = {"median_pe_ttm": "pe_ratio_ttm", "median_ev_ebitda": "ev_ebitda"}


def evaluate_measures(
    dim: DataFrame,
    snapshot: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    measures: Sequence[Callable[[], Column]] = ALL_MEASURES,
) -> DataFrame:
    """Measures over the snapshot for the dimension's tickers, grouped by dimension columns.

    One row per group value (NULL forms its own group); with no ``by``, one
    row over the whole (filtered) dimension.  The exact medians come from
    :func:`equilake.operators.positions.exact_medians`, so a group as large
    as the whole universe is never gathered into one task; the other
    measures are partial aggregates.
    """
    d = dim.where(F.col("ticker").isNotNull())
    if where is not None:
        d = d.where(where)
    by = list(by)
    members = d.select(*by, "ticker").distinct()
    # One row per (group, ticker): both the partial aggregates and the
    # positional medians read it, so it is materialised once.
    joined = members.join(snapshot, "ticker", "left").checkpoint(eager=True)
    plain = [m() for m in measures if m.__name__ not in _MEDIANS]
    wanted = [m.__name__ for m in measures if m.__name__ in _MEDIANS]
    names = [m.__name__ for m in measures]
    if wanted:
        # Both medians in one positional pass: one row per (group, measure, value).
        stacked_values = joined.select(
            *by,
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("__m"), F.col(_MEDIANS[n]).alias("__x")) for n in wanted])
            ).alias("__s"),
        ).select(*by, "__s.__m", "__s.__x")
        per_measure = exact_medians(stacked_values, [*by, "__m"], "__x", "__median")
        medians = per_measure.groupBy(*by).agg(
            *[F.max(F.when(F.col("__m") == n, F.col("__median"))).alias(n) for n in wanted]
        )
    if not by:
        # One row each: stack them and keep each column's only value.
        stacked = joined.agg(*plain)
        if wanted:
            stacked = stacked.unionByName(medians, allowMissingColumns=True)
        return stacked.agg(*[F.max(c).alias(c) for c in names])
    base = joined.groupBy(*by).agg(*plain)
    if wanted:
        cond = F.lit(True)
        for c in by:
            cond = cond & base[c].eqNullSafe(medians[c])
        base = base.join(medians, cond, "left").select(base["*"], *[medians[n] for n in wanted])
    return base.select(*by, *[m.__name__ for m in measures])


def market_cap_by_currency(dim: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Security count and summed snapshot market cap per dimension currency."""
    members = dim.where(F.col("ticker").isNotNull()).select("currency", "ticker").distinct()
    joined = members.join(snapshot.select("ticker", "market_cap"), "ticker", "left")
    return joined.groupBy("currency").agg(
        F.count_distinct("ticker").alias("security_count"),
        F.sum("market_cap").cast("bigint").alias("total_market_cap"),
        F.count("market_cap").alias("tickers_with_cap"),
    )


def filter_facts_by_dimension(fact: DataFrame, dim: DataFrame, predicate: Column, key: str = "ticker", dim_key: str = "ticker") -> DataFrame:
    """Fact rows whose key has at least one dimension row matching the predicate, each once."""
    selected = dim.where(predicate).select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull())
    return fact.join(selected, key, "left_semi").select(*fact.columns)


def filter_pairs_by_role(covariance: DataFrame, dim: DataFrame, predicate: Column, role: str = "ticker_b") -> DataFrame:
    """Covariance rows selected through one of the two ticker roles; the few tickers go to the many pairs."""
    return filter_facts_by_dimension(covariance, F.broadcast(dim.where(predicate)), predicate, key=role)


def approx_valuation_quantiles(snapshot: DataFrame, company: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of trailing P/E and EV/EBITDA per sector.

    ``percentile_approx`` keeps a bounded sketch per group, so a sector of any
    size costs constant memory; with the default accuracy the rank error is at
    most one ten-thousandth of the group.
    """
    sectors = company.select("ticker", "sector")
    rows = snapshot.select("ticker", "pe_ratio_ttm", "ev_ebitda").join(sectors, "ticker", "left")
    qs = [0.25, 0.5, 0.75]
    agg = rows.groupBy("sector").agg(
        F.count("pe_ratio_ttm").alias("n_pe"),
        F.percentile_approx("pe_ratio_ttm", qs, accuracy).alias("pe_q"),
        F.count("ev_ebitda").alias("n_ev"),
        F.percentile_approx("ev_ebitda", qs, accuracy).alias("ev_q"),
    )
    return agg.select(
        "sector",
        "n_pe",
        *[F.col("pe_q")[i].alias(f"pe_q{int(q * 100)}") for i, q in enumerate(qs)],
        "n_ev",
        *[F.col("ev_q")[i].alias(f"ev_q{int(q * 100)}") for i, q in enumerate(qs)],
    )


def valuation_rank_in_sector(snapshot: DataFrame, company: DataFrame) -> DataFrame:
    """Rank by EV/EBITDA within sector, cheapest first; ties share a rank.

    Ranks come from positions in a range-partitioned order
    (:func:`equilake.operators.positions.group_rank`), so a sector holding a
    large share of the universe is spread over many tasks; the sector size
    is a grouped count.
    """
    rows = (
        snapshot.where(F.col("ev_ebitda").isNotNull())
        .select("ticker", "ev_ebitda")
        .join(company.select("ticker", "sector"), "ticker", "left")
        .checkpoint(eager=True)  # read for the ranks, the sizes and the result
    )
    ranks = group_rank(rows, ["sector"], "ev_ebitda")
    sizes = rows.groupBy("sector").agg(F.count(F.lit(1)).alias("sector_size"))
    ranked = rows.join(
        ranks, rows["sector"].eqNullSafe(ranks["sector"]) & (rows["ev_ebitda"] == ranks["ev_ebitda"])
    ).select(rows["ticker"], rows["sector"], rows["ev_ebitda"], ranks["rank"].cast("int").alias("sector_rank"))
    return ranked.join(sizes, ranked["sector"].eqNullSafe(sizes["sector"]), "left").select(
        "ticker", ranked["sector"], "ev_ebitda", "sector_rank", "sector_size"
    )


def security_scorecard(dim: DataFrame, snapshot: DataFrame, annual: DataFrame) -> DataFrame:
    """One row per dimension row with risk, valuation and the newest annual statement."""
    risk = snapshot.select(
        "ticker", "annualised_return", "annualised_volatility", "sharpe_ratio", "max_drawdown", "ev_ebitda"
    )
    latest = latest_per_key(annual.where(F.col("ticker").isNotNull()), "ticker", "period_end").select(
        "ticker", "fiscal_year", "revenue", "net_income", "book_equity"
    )
    return (
        dim.select("ticker", "company_name", "sector", "market_index")
        .join(risk, "ticker", "left")
        .join(latest, "ticker", "left")
        .select(
            "ticker",
            "company_name",
            "sector",
            "market_index",
            "annualised_return",
            "annualised_volatility",
            "sharpe_ratio",
            "max_drawdown",
            "ev_ebitda",
            "fiscal_year",
            "revenue",
            "net_income",
            "book_equity",
        )
    )
