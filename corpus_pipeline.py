"""Prepares a table of documents for training: drops poor ones and near-duplicates, removes repeated
passages and personal data, and packs what is left into sequences.

Each stage takes (spark, docs, tables_dir) and returns the next stage's documents; the last returns
pieces of sequences. Stages are written to the shared scratch folder, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import packing, quality_model, repeats, simhash, surrogates
from millrace.llm.queries import GOOD_SCORE, read, surrogate_key, tokenizer_file
from millrace.session import scratch_path


def with_text(docs: DataFrame, text: str | Column) -> DataFrame:
    """The documents with another text and its length."""
    changed = docs.withColumn("text", F.col(text) if isinstance(text, str) else text)
    return changed.withColumn("n_chars", F.length("text").cast("bigint"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.fit_quality(docs, read(spark, tables_dir, "labels"))
    return docs.where(quality_model.quality_score("text", model) >= GOOD_SCORE)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest doc_id, rows without one last.
    Rows are told apart by a key of their own, so null and repeated ids do no harm."""
    row = "_row"
    while row in {c.lower() for c in docs.columns}:
        row += "_"
    path = scratch_path(spark, "keyed_documents")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = simhash.near_duplicates(spark, keyed.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    ids = keyed.select(row, F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row")).alias("place"))
    first = groups.join(ids, row).groupBy("component_id").agg(F.min("place").alias("place"))
    return keyed.join(first.select(F.col("place.row").alias(row)), row, "left_semi").select(*docs.columns)


def unrepeated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    shorter = repeats.remove_repeats(docs.select("doc_id", "text", others)).select("doc_id", "text", "others.*")
    return with_text(shorter, "text").select(*docs.columns)


def pseudonymous_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return with_text(docs, surrogates.with_surrogates("text", surrogate_key(spark))["text"]).select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json")), groups=packing.group_count(docs))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", unrepeated_documents),
    ("personal data", pseudonymous_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
