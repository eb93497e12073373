"""The operators of this package applied to the tables of a folder: ``documents``, ``pages``,
``conversations`` and ``labels``. Each function takes (spark, tables_dir) and returns one row for each
document, page, conversation or piece, with digests in place of long texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, divergence, neighbours, packing, quality_model, quality_rules, repeats, resampling, simhash, surrogates, wrapper

#: Scores from which a document counts as good.
GOOD_SCORE = 0.3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str) -> F.Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = wrapper.extract_main_text(spark, read(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, scored by a model that learned from four fifths of the labels."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = quality_model.fit_quality(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_model.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it is kept: long enough, not mostly repetition, and
    more likely good than bad by the votes of all rules."""
    too_poor = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    judged = quality_rules.judge_texts(spark, read(spark, tables_dir, "documents"), learn_from=f"NOT ({too_poor})")
    failed = F.expr(too_poor)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*columns, failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, and what they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = read(spark, tables_dir, "documents").select("doc_id", bpe.encode("text", ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode("ids", ranks).alias("decoded"))
    decimal = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of 13 words that an earlier one has."""
    shorter = repeats.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace("text", quality_rules.SPACE + "+", " ")
    return shorter.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicates(spark, read(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def surrogate_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.millrace.surrogate.key``; a new one for this run if unset."""
    return spark.conf.get("spark.millrace.surrogate.key", None) or os.urandom(32).hex()


def pseudonymous_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for personal data, and how much of it there was."""
    docs = read(spark, tables_dir, "documents")
    replaced = docs.select("doc_id", surrogates.with_surrogates("text", surrogate_key(spark)).alias("found"))
    return replaced.select("doc_id", "found.text", "found.kinds", F.size("found.kinds").alias("n_replaced"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    docs = read(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests, groups=packing.group_count(docs))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the quarter drawn."""
    return resampling.resample(spark, read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the documents' sources are apart in each language, and the terms that mark each one."""
    return divergence.source_divergence(spark, read(spark, tables_dir, "documents"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(spark, vectors, vectors.where(F.col("vec_id") % 100 == 0))
