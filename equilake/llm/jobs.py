"""The corpus operators applied to stored tables, with production parameters.

Each job takes the session and the folder that holds ``documents``, ``labels``,
``pages`` and ``embeddings``, and reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.llm import bpe, exact_dedup, html_text, minhash, packing, phrases, pii, quality, secret_scan, simhash, topk, toxicity
from equilake.llm.common import held_out
from equilake.llm.spans import count_kind, digest_text


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _judged(scores: DataFrame, folds: int, fold: int, limit: float) -> DataFrame:
    predicted = (F.col("score") >= limit).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score", predicted)


def _quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> quality.Scorer:
    seen = ~held_out(F.col("doc_id"), 5, 0)
    labels = _read(spark, data_dir, "labels").where(seen).select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs.where(seen), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from reviewed good ones outside the held-out fifth."""
    docs = _read(spark, data_dir, "documents")
    return _judged(quality.score(docs, _quality_model(spark, data_dir, docs)), 5, 0, 0.3)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that the quality classifier rejects."""
    docs = docs.withColumn("__row", F.struct(*docs.columns))
    scores = quality.score(docs, _quality_model(spark, data_dir, docs), key="__row")
    return scores.where("score >= 0.3").select("__row.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack(bpe.encode_texts(_read(spark, data_dir, "documents"), vocabulary()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labelled ones outside the held-out third."""
    docs, seen = _read(spark, data_dir, "documents"), ~held_out(F.col("doc_id"), 3, 1)
    labels = _read(spark, data_dir, "labels").where(seen).select("doc_id", F.col("toxic").alias("label"))
    return _judged(toxicity.score(docs, toxicity.train(docs, labels)), 3, 1, 0.7)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return html_text.extract_text(_read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_copies(_read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    tokens = bpe.encode_texts(_read(spark, data_dir, "documents"), vocabulary(), decoded=True)
    return tokens.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products with all other vectors, for every fiftieth vector."""
    vectors = _read(spark, data_dir, "embeddings")
    return topk.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def _span_report(found: DataFrame, key: Column, kinds: tuple[str, ...]) -> DataFrame:
    return found.select(
        key.alias("doc_id"),
        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in kinds],
        F.sha2(digest_text(F.col("base")), 256).alias("base_sha256"),
        digest_text(F.col("spans")).alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(_read(spark, data_dir, "documents"), carry=["doc_id"])
    return _span_report(found, F.col("row.doc_id"), pii.BASE)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of passwords, keys and tokens in every document."""
    return _span_report(secret_scan.find_secrets(_read(spark, data_dir, "documents")), F.col("doc_id"), secret_scan.BASE)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.exact_copies(_read(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return minhash.similar_sets(_read(spark, data_dir, "documents"), percent=85)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most."""
    return phrases.collocations(_read(spark, data_dir, "documents"))
