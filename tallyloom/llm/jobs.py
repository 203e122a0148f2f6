"""Jobs that run each operator, with its production settings, over a full table from an input directory.

The directory contains Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding), ``conversations`` (conv_id,
turn, role, text) and, optionally, ``url_labels`` (url, blocked). Reports replace long outputs with digests so that two
runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyloom.llm import bpe
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.divergence import compute_source_divergence
from tallyloom.llm.expressions import text_of
from tallyloom.llm.language_model import score_corpus
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.neighbours import find_nearest_neighbours
from tallyloom.llm.pre_tokens import tokenizer_file
from tallyloom.llm.prefix_trie import PrefixTrie, build_trie, with_end_digests
from tallyloom.llm.quality import fit_quality_model, score_quality
from tallyloom.llm.secret_scan import BASE_RULES, find_secrets
from tallyloom.llm.simhash import find_near_duplicate_groups
from tallyloom.llm.token_counts import count_tokens
from tallyloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tallyloom.llm.url_examples import build_seed_urls
from tallyloom.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tallyloom.llm.vector_index import build_index
from tallyloom.sources.tables import InputDirs, InputError, locate_table

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUERY_SPACING = 100
QUALITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, input_dir: InputDirs, name: str
) -> DataFrame:
    """Read a Parquet table from the first input directory that contains it."""
    path = locate_table(spark, input_dir, name)
    if path is None or not path.endswith(".parquet"):
        raise InputError(
            f"Input table {name} is missing: no {name}.parquet in {input_dir}"
        )
    return spark.read.parquet(path)


def url_verdicts(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model when no rule matches.

    The model is trained on ``url_labels``, or on the seed URLs if that table is missing.
    """
    has_labels = locate_table(spark, input_dir, "url_labels") is not None
    train_df = (
        read_corpus_table(spark, input_dir, "url_labels")
        if has_labels
        else build_seed_urls(spark)
    )
    classified_df = classify_urls(
        read_corpus_table(spark, input_dir, "pages"), fit_url_model(train_df), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out one of five folds for evaluation."""
    return fit_toxicity_model(docs, labels.where(~_is_in_fold(0, of=5)))


def toxicity_scores(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Return each document's toxicity probability and its offending sentence spans as ``start:end``."""
    docs = _read_document_texts(spark, input_dir)
    scored_df = score_toxicity(
        docs, toxicity_model(docs, read_corpus_table(spark, input_dir, "labels"))
    )
    return scored_df.select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_sentences",
        _format_struct_list(col("offending"), "start", "end").alias("offending"),
    )


def simhash_groups(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Return each document's hex SimHash over 3-word shingles and the smallest id in its near-duplicate group.

    Groups are the connected components of fingerprints within Hamming distance 3.
    """
    groups_df = find_near_duplicate_groups(
        _read_document_texts(spark, input_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_neighbours(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Find the ten nearest neighbours by Euclidean distance for each embedding whose id is divisible by 100."""
    vectors_df = read_corpus_table(spark, input_dir, "embeddings")
    knn_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.where(col("vec_id") % QUERY_SPACING == 0)
    )
    return knn_df.selectExpr(
        "bigint(query_id)",
        "rank",
        "bigint(neighbour_id) AS vec_id",
        "distance AS score",
    )


def secret_report(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a SHA-256 digest of base-rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(_read_document_texts(spark, input_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(
            _format_struct_list(filter_by_kind(*base_kinds), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_struct_list(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: InputDirs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its ids and decoded text."""
    path = tokenizer_file(ENCODING_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(_read_document_texts(spark, input_dir), path).select(
        "doc_id",
        expr("length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Return each document's log10 probability under a trigram model of the corpus, holding out one of seven folds."""
    scored_corpus = score_corpus(
        _read_document_texts(spark, input_dir), trains=~_is_in_fold(2, of=7), order=3
    )
    return scored_corpus.scores.select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(scored_corpus.training.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def license_report(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Report each document's best-matching licence, if any, and all its matches as ``license:first:last``."""
    matches = _format_struct_list(col("license_matches"), "license", "first", "last")
    return scan_licenses(_read_document_texts(spark, input_dir)).select(
        "doc_id", "license", "dice", matches.alias("matches")
    )


def contamination_report(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Flag documents containing benchmark items, with the count, maximum similarity and ``item_id:start:end`` spans."""
    matches_df = find_contamination(
        _read_document_texts(spark, input_dir),
        read_corpus_table(spark, input_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        _format_struct_list(col("matches"), "item_id", "start", "end").alias("matches"),
    )


def token_count_report(
    spark: SparkSession, input_dir: InputDirs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the 4,096-token context window."""
    return count_tokens(
        _read_document_texts(spark, input_dir),
        tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir),
    ).select(
        "doc_id",
        octet_length(text_of("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Score each document by the high-quality share of its labelled neighbours, holding out one of five folds."""
    docs = _read_document_texts(spark, input_dir)
    is_held_out = _is_in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_corpus_table(spark, input_dir, "labels").where(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "nearest_similarity",
    )


def source_divergence(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Per language, report each source's distance to every other source and its 200 most overrepresented terms."""
    return compute_source_divergence(
        read_corpus_table(spark, input_dir, "documents"), min_documents=3, top_terms=200
    )


def conversation_prefixes(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Report each distinct conversation prefix, the conversations that share it, and the savings from caching it."""
    return prefix_report(
        build_trie(read_corpus_table(spark, input_dir, "conversations"))
    )


def prefix_report(trie: PrefixTrie) -> DataFrame:
    """Return one row per trie node, keyed by its smallest conversation id and depth. Each byte counts as one token."""
    return with_end_digests(trie).selectExpr(
        "bigint(conv_id)",
        "depth",
        "bigint(parent_conv_id)",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes AS saved_tokens",
        "ends_sha256",
    )


def _read_document_texts(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a decimal string, modulo ``of``, equals ``fold``."""
    return crc32(col("doc_id").cast("string")) % of == fold


def _format_struct_list(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string of distinct entries, with fields joined by colons."""
    entries = transform(
        structs, lambda entry: concat_ws(":", *[entry[field] for field in fields])
    )
    return array_join(array_distinct(entries), ",")
