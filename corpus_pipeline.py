"""Corpus pipeline: toxicity filtering, near-deduplication, benchmark decontamination, secret masking and tokenization.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the last
preserve the input schema. Null and empty texts pass the filters, are treated as duplicates of each other, and produce
no tokens. Duplicate rows are reduced to one. Texts are never truncated. Extra columns pass through, except for
``token_ids`` and ``n_tokens``, which the last stage overwrites. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, zeroifnull

from tallyloom.llm import bpe
from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.expressions import temp_column_name
from tallyloom.llm.jobs import ENCODING_TOKENIZER, read_corpus_table, toxicity_model
from tallyloom.llm.pre_tokens import tokenizer_file
from tallyloom.llm.secret_scan import redact_secrets
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.llm.toxicity import drop_toxic
from tallyloom.runtime import new_checkpoint_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, toxicity_model(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each text and adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    old_length_col = temp_column_name()
    masked = redact_secrets(docs.withColumn(old_length_col, length("text")))
    return masked.withColumn(
        "n_chars", col("n_chars") + zeroifnull(length("text") - col(old_length_col))
    ).drop(old_length_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding or overwriting the ``token_ids`` and ``n_tokens`` columns."""
    encoded = bpe.encode(docs, tokenizer_file(ENCODING_TOKENIZER))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet in shared storage."""
    checkpoint_dir = new_checkpoint_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
