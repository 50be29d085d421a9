"""Reading stored tables and the hand-kept index lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.schemas import AU_INDEX_LABEL, US_INDEX_LABEL


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """An index list from its headed CSV file; every field stays text as written, an empty one is NULL."""
    reader = spark.read.schema("ticker string, company_name string, sector string, exchange string")
    # quotes are doubled inside quoted fields, which may hold line breaks and backslashes
    lines = reader.options(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8").csv(path)
    return lines.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in lines.columns])


def index_membership(us_lines: DataFrame, au_lines: DataFrame) -> DataFrame:
    """Label each index-list line with its index and stack both lists.

    Every line stays as stored: repeated lines and tickers on both lists are
    kept, nothing is trimmed or re-cased.
    """
    cols = ["ticker", "company_name", "sector", "exchange"]
    us = us_lines.select(*cols, F.lit(US_INDEX_LABEL).alias("market_index"))
    au = au_lines.select(*cols, F.lit(AU_INDEX_LABEL).alias("market_index"))
    return us.unionByName(au)
