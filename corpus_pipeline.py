"""Turns raw documents into packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
stored as Parquet and read again as the next stage's ``docs``.  All but the last
keep the columns of ``documents``.  The result has a row for every piece of a document:
its token ids, and the sequence and offset where they stand.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm import bpe, exact_dedup, jobs, packing, pii, simhash
from equilake.llm.common import ascii_lower, store


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return jobs.good_documents(spark, docs, data_dir)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the largest id, once if its row repeats.

    Rows that share an id but not their text are documents of their own.
    """
    digest = F.sha2(ascii_lower(F.coalesce(docs["text"], F.lit(""))), 256)
    rows = docs.withColumn("__row", F.concat_ws(":", docs["doc_id"].cast("string"), digest))
    kept = exact_dedup.exact_copies(docs).where("kept")
    kept = kept.select(F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256").alias("__row"))
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id; one without an id comes last.

    Rows that share an id but not their text are documents of their own.
    """
    row = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"], F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("digest"))
    rows = docs.withColumn("__row", row)
    dropped = simhash.near_copies(rows, key="__row").where(F.col("__row") != F.col("component_id")).select("__row")
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and place their token ids in sequences of 2,048."""
    return packing.pack(bpe.encode_texts(docs, jobs.vocabulary()), with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_of_equal),
    ("near dedup", keep_one_of_similar),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
