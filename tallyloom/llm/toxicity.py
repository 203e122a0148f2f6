"""Toxicity detection with multiple-instance learning: a document is toxic if any of its sentences is.

Each sentence is scored by a logistic model over its words and stems, and the document score is the noisy-OR of its
sentence scores. The sentence model is trained on document-level labels only, yet can locate the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from tallyloom.llm.batches import (
    expand_run_lengths,
    lists,
    map_texts,
    to_struct_array,
    slice_by_bytes,
)
from tallyloom.llm.expressions import column, text_of, with_struct_fields
from tallyloom.llm.noisy_or import BIAS, Bags, fit_noisy_or, hazard
from tallyloom.llm.words import TokenizedTexts, hash_shingles, hash_spans, splitmix64
from tallyloom.runtime import materialize

# A stem is a fixed-length prefix of a longer word.
STEM_LENGTHS = range(3, 11)
SENTENCE_TERMINATORS = b".!?"
# A candidate feature needs this much lift in toxic documents and a G statistic significant at the 5% level. The
# G-test is unreliable for a single document, whose rare words would all pass, hence the minimum document count.
MIN_LIFT = 3
MIN_EVIDENCE = 3.84
MIN_TOXIC_DOCUMENTS = 2
# The L1 penalty for a feature whose association with the label may be spurious. It decays as the G statistic grows.
L1_PENALTY = 0.3
NUM_MINHASHES = 4
MINHASH_SHINGLE_WORDS = 8
COUNT_SLICE_BYTES = 2 << 20
SCORE_SCHEMA = "struct<score:double,n_sentences:int,offending:array<struct<start:int,end:int,score:double>>>"


class ToxicityModel(NamedTuple):
    """Sentence-level model: the log odds are ``bias`` plus the ``weights`` of the hashed ``features`` present.

    Weights are non-negative, so benign words cannot offset toxic ones.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float = BIAS


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 50_000,
    max_sample_bytes: int = 200 << 20,
) -> ToxicityModel:
    """Fit the sentence model on document-level labels, where true or 1 means toxic.

    Training uses a hash-based sample of untruncated texts, capped at ``max_documents`` and ``max_sample_bytes``.
    Feature selection is distributed and has no cap; only occurrences of the selected words and stems are collected.

    Null labels and ids are ignored, and an id with conflicting labels is toxic. Exact and near duplicates count once.
    Unless both classes are present, the model has no features and flags nothing as toxic.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("boolean").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"))
        .limit(max_documents)
    )
    texts = docs.select(column(id_col).alias("id"), text_of(text_col).alias("text"))
    sample = _deduplicate_and_sample(
        texts.join(broadcast(sampled_labels), "id").drop("id"),
        max_documents,
        max_sample_bytes,
    )

    features, p_values = _select_features(sample)
    weights = (
        fit_noisy_or(_collect_bags(sample, features), L1_PENALTY * p_values)
        if len(features)
        else np.zeros(0)
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add or overwrite the ``score``, ``n_sentences`` and ``offending`` columns, without a shuffle.

    ``score`` is the probability that at least one sentence is toxic. ``offending`` lists the sentences whose own score
    reaches ``threshold``, as zero-based, end-exclusive character spans from first word to last. Null texts and texts
    without words score 0. Long texts are not truncated, and duplicate rows are scored independently. Empty input
    returns an empty DataFrame.
    """
    return with_struct_fields(
        docs, map_texts(text_col, partial(_score_texts, model, threshold), SCORE_SCHEMA)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged.

    Null and empty texts are kept. Long texts are not truncated, duplicate rows are treated identically, and empty
    input returns an empty DataFrame.
    """
    return docs.where(
        map_texts(text_col, partial(_score_texts, model, threshold), SCORE_SCHEMA)[
            "score"
        ]
        < threshold
    )


class _Sentences:
    """Sentence boundaries for a batch of texts: a newline, or ``.``, ``!`` or ``?`` followed by whitespace."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts.alphanumeric(texts)
        terminators = np.flatnonzero(
            np.any([words.data == byte for byte in SENTENCE_TERMINATORS], axis=0)
        )
        boundaries = np.concatenate(
            [
                [0],
                terminators[words.data[terminators + 1] <= 0x20],
                np.flatnonzero(words.data == 0x0A),
            ]
        )
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[np.searchsorted(words.starts, boundaries)] = True
        self.word_offsets = np.flatnonzero(is_sentence_start)
        self.of_word = np.cumsum(is_sentence_start[:-1]) - 1
        self.offsets = np.searchsorted(self.word_offsets, words.offsets)

    def hits(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) matches as two arrays, sorted by sentence."""
        word_idx, hashes = _extract_word_features(self.words)
        feature_idx = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        matches = np.flatnonzero(feature_idx >= 0)
        stride = len(features) + 1
        return np.divmod(
            np.unique(self.of_word[word_idx[matches]] * stride + feature_idx[matches]),
            stride,
        )


def _extract_word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature hash for every word and each of its stems."""
    lengths = words.ends - words.starts
    word_indices = [np.arange(len(lengths))]
    hashes = [words.hashes()]
    for stem_length in STEM_LENGTHS:
        longer_idx = np.flatnonzero(lengths > stem_length)
        word_indices.append(longer_idx)
        hashes.append(
            ~hash_spans(
                words.data,
                words.starts[longer_idx],
                np.full(len(longer_idx), stem_length),
            )
        )
    return np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)


def _score_texts(model: ToxicityModel, threshold: float, texts: pa.Array) -> pa.Array:
    sentences = _Sentences(texts)
    words = sentences.words
    sentence_counts = np.diff(sentences.offsets)
    sentence_idx, feature_idx = sentences.hits(model.features)
    hazards = hazard(
        model.bias
        + np.bincount(sentence_idx, model.weights[feature_idx], sentence_counts.sum())
    )
    scores = -np.expm1(-hazards)
    flagged = np.flatnonzero(scores >= threshold)
    offending = to_struct_array(
        start=words.code_points(words.starts[sentences.word_offsets[flagged]]),
        end=words.code_points(words.ends[sentences.word_offsets[flagged + 1] - 1]),
        score=scores[flagged],
    )
    return to_struct_array(
        score=np.abs(
            np.expm1(
                -np.bincount(
                    expand_run_lengths(sentence_counts)[0], hazards, len(texts)
                )
            )
        ),
        n_sentences=sentence_counts,
        offending=lists(offending, np.searchsorted(flagged, sentences.offsets)),
    )


def _deduplicate_and_sample(
    labelled_df: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Keep one text per group of near duplicates within each label, up to the document and byte limits.

    Without deduplication, every rare word in a heavily duplicated toxic text would look like a toxic feature.
    """
    with_minhash = labelled_df.withColumn(
        "sketch", map_texts("text", _compute_minhash, "array<bigint>")
    )
    with_row_id = materialize(
        with_minhash.withColumn("row", monotonically_increasing_id())
    )
    keys = [
        "label",
        "sketch",
        xxhash64("text").alias("draw"),
        octet_length("text").alias("n_bytes"),
    ]
    candidates = (
        with_row_id.groupBy(*keys)
        .agg(F.min("row").alias("row"))
        .orderBy("draw", "label")
        .limit(max_documents)
    )
    minhash_windows = [
        Window.partitionBy("label", col("sketch")[i]).orderBy("draw")
        for i in range(NUM_MINHASHES)
    ]
    ranked = candidates.withColumn(
        "place", greatest(*[row_number().over(window) for window in minhash_windows])
    )
    deduplicated = ranked.where("place = 1").withColumn(
        "total", F.sum("n_bytes").over(Window.orderBy("draw", "label"))
    )
    sampled_ids = materialize(
        deduplicated.where(col("total") <= max_bytes).select("row")
    )
    return with_row_id.join(broadcast(sampled_ids), "row").select("text", "label")


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute a short MinHash signature per text. Near duplicates share at least one value with high probability."""
    words = TokenizedTexts.alphanumeric(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that its shingles never cross into the next text and a short text still yields one.
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], MINHASH_SHINGLE_WORDS), 0
    )
    starts = words.offsets[:-1] + MINHASH_SHINGLE_WORDS * np.arange(len(texts))
    spans = np.stack(
        [starts, starts + np.maximum(word_counts - MINHASH_SHINGLE_WORDS + 1, 1)],
        axis=1,
    ).ravel()
    shingles = np.append(hash_shingles(padded, MINHASH_SHINGLE_WORDS), np.uint64(0))
    minhashes = [
        np.minimum.reduceat(splitmix64(shingles + np.uint64(i)), spans)[::2]
        for i in range(NUM_MINHASHES)
    ]
    return lists(
        np.stack(minhashes, axis=1).ravel().view(np.int64),
        NUM_MINHASHES * np.arange(len(texts) + 1),
    )


def _select_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features over-represented in toxic documents and their approximate Bonferroni-adjusted p-values."""
    n_toxic, n_clean = sample.agg(count_if("label"), count_if(~col("label"))).first()
    if not n_toxic or not n_clean:
        return np.zeros(0, np.int64), np.zeros(0)
    partial_counts = sample.mapInArrow(
        _count_document_frequencies, "feature bigint, toxic bigint, clean bigint"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    candidates = materialize(
        totals.where(col("toxic") / n_toxic >= MIN_LIFT * col("clean") / n_clean)
    )
    scored = candidates.withColumn(
        "evidence", _g_statistic(col("toxic"), col("clean"), n_toxic, n_clean)
    )
    significant = scored.where(
        f"evidence >= {MIN_EVIDENCE} AND toxic >= {MIN_TOXIC_DOCUMENTS}"
    )
    selected = significant.select("feature", "evidence").toArrow().sort_by("feature")
    return selected["feature"].to_numpy(), np.minimum(
        1, candidates.count() * np.exp(-selected["evidence"].to_numpy() / 2)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and clean document frequencies for every slice of a batch."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], COUNT_SLICE_BYTES):
            words = TokenizedTexts.alphanumeric(batch["text"][row_slice])
            labels = np.asarray(batch["label"][row_slice])
            word_idx, hashes = _extract_word_features(words)
            encoded = pa.array(hashes).dictionary_encode()
            word_to_doc = expand_run_lengths(np.diff(words.offsets))[0]
            pairs = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(labels)
                + word_to_doc[word_idx]
            )
            feature_idx, doc_idx = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], len(labels)
            )
            clean, toxic = (
                np.bincount(
                    2 * feature_idx + labels[doc_idx],
                    minlength=2 * len(encoded.dictionary),
                )
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"feature": encoded.dictionary, "toxic": toxic, "clean": clean}
            )


def _g_statistic(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Compute the G statistic: twice the log-likelihood gain from separate toxicity rates with and without a feature."""

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (n_pos + n_neg))).otherwise(0)
            for count in (n_pos, n_neg)
        )

    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    return 2 * (split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean)))


def _collect_bags(sample: DataFrame, features: np.ndarray) -> Bags:
    def encode_bags(texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.hits(features)
        matched, first_hit_idx = np.unique(sentence_idx, return_index=True)
        instances = lists(feature_idx, np.append(first_hit_idx, len(feature_idx)))
        return to_struct_array(
            size=np.diff(sentences.offsets),
            marked=lists(instances, matched.searchsorted(sentences.offsets)),
        )

    bag = map_texts("text", encode_bags, "struct<size:int,marked:array<array<int>>>")
    encoded = with_struct_fields(sample, bag).select(
        "label", "size", "marked", xxhash64("text").alias("draw")
    )
    table = encoded.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
    bag_instances = table["marked"].combine_chunks()
    return Bags(
        labels=table["label"].to_numpy(),
        sizes=table["size"].to_numpy(),
        bag_of_instance=pc.list_parent_indices(bag_instances).to_numpy(),
        instance_of_hit=pc.list_parent_indices(bag_instances.flatten()).to_numpy(),
        feature_of_hit=bag_instances.flatten().flatten().to_numpy(),
    )
