"""Text scoring with an n-gram language model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate at each order. The
mixture weights are bucketed by the length of the longest context seen in training and the log2 of that context's
count. They are fitted by expectation-maximisation (EM) on leave-one-out counts: each training document in turn is
removed from the counts and predicted from the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyloom.llm.batches import expand_run_lengths, lists
from tallyloom.llm.expressions import column, text_of
from tallyloom.llm.ngram_counts import (
    BLOCK_BYTES,
    SHARD_TOKENS,
    TokenBlock,
    count_ngrams,
)
from tallyloom.runtime import releasing_shuffles

MAX_ORDER = 5
NUM_LOG2_BUCKETS = 24
# Within a bucket, held-out tokens are pooled when their estimates quantise to the same levels, which cover -log2(p)
# from 0 to HALVINGS. All orders share the bits of a pool id, so a bucket's pools fit in one task at any corpus size.
HALVINGS, POOL_BITS, MAX_LEVEL_BITS = 64, 21, 7
EM_ITERATIONS = 100
HELD_OUT_STATS_SCHEMA = "bucket int, pool int, n bigint, sums array<double>"
SCORES_SCHEMA = (
    "trains boolean, n_tokens bigint, n_known bigint, base_score double, score double"
)


class TrainingStats(NamedTuple):
    """Counts of documents, tokens and distinct tokens (types) in the training set."""

    docs: int
    tokens: int
    types: int


class ScoredCorpus(NamedTuple):
    """Per-document ``scores`` and per-bucket mixture ``weights``, ordered from uniform to the highest n-gram order."""

    scores: DataFrame
    weights: np.ndarray
    training: TrainingStats


def score_corpus(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> ScoredCorpus:
    """Train on the rows where ``trains`` is true, then score the full text of every row.

    Each output row has the id, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability under an add-one unigram model) and ``score`` (under the interpolated model). All out-of-vocabulary
    words count as one additional type.

    A null or blank text contains only the end token, and a null ``trains`` is treated as false. Duplicate rows are
    counted and scored separately, and ids may be null. With no training rows, every token has probability 1. Other
    columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be 1 to {MAX_ORDER}")
    df = docs.select(
        column(id_col), text_of(text_col), coalesce(trains, lit(False))
    ).toDF("id", "text", "trains")
    corpus = count_ngrams(df, order, block_bytes, shard_tokens)
    training = TrainingStats(
        corpus.n_train_docs, corpus.n_train_tokens, corpus.n_train_types
    )

    stats_df = corpus.map_blocks(
        partial(_compute_leave_one_out_stats, training), HELD_OUT_STATS_SCHEMA
    )
    with releasing_shuffles(docs.sparkSession):
        weights = _fit_weights_by_bucket(stats_df, order, training)

    scores_df = corpus.map_blocks(
        partial(_score_block, training, weights),
        f"id {df.dtypes[0][1]}, {SCORES_SCHEMA}",
    )
    return ScoredCorpus(scores_df.withColumnRenamed("id", id_col), weights, training)


def fit_mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit per-bucket mixture weights by EM to maximise held-out likelihood. ``estimates`` has one row per component.

    Each component available to a bucket gets a pseudocount of one, so no text has zero probability and an empty bucket
    gets uniform weights. Orders with an unseen context get zero weight, so every bucket's mixture sums to one over the
    vocabulary.
    """
    n_components = len(estimates)
    is_available = (
        np.arange(n_components)
        <= np.arange(n_components * NUM_LOG2_BUCKETS)[:, None] // NUM_LOG2_BUCKETS
    )
    weights = is_available / is_available.sum(axis=1, keepdims=True)
    for _ in range(EM_ITERATIONS):
        posteriors = weights.T[:, buckets] * estimates
        posteriors *= counts / posteriors.sum(axis=0)
        expected_counts = (
            np.stack(
                [np.bincount(buckets, p, len(weights)) for p in posteriors], axis=1
            )
            + is_available
        )
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    return weights


def _estimate_ngram_probabilities(
    block: TokenBlock,
    counts: Sequence[np.ndarray],
    n_docs: int,
    n_tokens: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and one row of estimates per order, given the counts of the n-grams ending at it."""
    buckets = np.zeros(len(block.tokens), np.int64)
    estimates = np.empty((len(counts), len(block.tokens)))
    context_counts = np.broadcast_to(n_tokens, buckets.shape)
    for n, ngram_counts in enumerate(counts, 1):
        estimates[n - 1] = ngram_counts / np.maximum(context_counts, 1)
        np.copyto(
            buckets,
            n * NUM_LOG2_BUCKETS
            + np.minimum(np.frexp(context_counts)[1], NUM_LOG2_BUCKETS)
            - 1,
            where=context_counts > 0,
        )
        # Every n-gram except the last in a text is followed by a token, so its count equals its count as a context.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[block.starts] = n_docs
    return buckets, estimates


def _prepend_uniform_estimate(
    estimates: np.ndarray, training: TrainingStats
) -> np.ndarray:
    return np.vstack([np.full(estimates.shape[1], 1 / (training.types + 1)), estimates])


def _compute_leave_one_out_stats(
    training: TrainingStats, block: TokenBlock, totals: list[np.ndarray]
) -> pa.Table:
    """Aggregate leave-one-document-out estimates for the block's training tokens by bucket and pool."""
    doc_idx = expand_run_lengths(block.lengths)[0]
    counts = []
    for n, total in enumerate(totals, 1):
        ngram_idx = block.ngrams(n)[1]
        doc_ngram_ids = (
            pa.array(ngram_idx * len(block.lengths) + doc_idx)
            .dictionary_encode()
            .indices.to_numpy()
        )
        counts.append(total[ngram_idx] - np.bincount(doc_ngram_ids)[doc_ngram_ids])
    buckets, estimates = _estimate_ngram_probabilities(
        block, counts, training.docs - 1, training.tokens - block.lengths[doc_idx]
    )

    train_mask = block.trains[doc_idx]
    buckets, estimates = buckets[train_mask], estimates[:, train_mask]
    n_levels = 1 << min(POOL_BITS // len(totals), MAX_LEVEL_BITS)
    neg_log_probs = -np.log2(estimates + np.finfo(float).tiny)
    levels = np.minimum(neg_log_probs * n_levels / HALVINGS, n_levels - 1).astype(
        np.int64
    )
    keys = pa.array(
        buckets << POOL_BITS | np.ravel_multi_index(levels, [n_levels] * len(totals))
    ).dictionary_encode()
    key_idx = keys.indices.to_numpy()
    offsets = len(totals) * np.arange(len(keys.dictionary) + 1)
    bucket, pool = np.array(
        np.divmod(keys.dictionary.to_numpy(), 1 << POOL_BITS), np.int32
    )
    sums = np.array([np.bincount(key_idx, row) for row in estimates], float)
    return pa.table(
        {
            "bucket": bucket,
            "pool": pool,
            "n": np.bincount(key_idx),
            "sums": lists(sums.ravel("F"), offsets),
        }
    )


def _fit_weights_by_bucket(
    stats_df: DataFrame, order: int, training: TrainingStats
) -> np.ndarray:
    """Fit each bucket independently on the executors and collect only the resulting weights to the driver."""

    def fit_bucket(pools: pa.Table) -> pa.Table:
        buckets, _, sizes, *estimates = (
            values.to_numpy() for values in pools.sort_by("pool").columns
        )
        bucket_weights = fit_mixture_weights(
            buckets, _prepend_uniform_estimate(np.array(estimates), training), sizes
        )[buckets[0]]
        return pa.table({"bucket": buckets[:1], "weights": [bucket_weights]})

    means = [
        (F.sum(col("sums")[n]) / F.sum("n")).alias(f"mean_{n}") for n in range(order)
    ]
    pooled_df = stats_df.groupBy("bucket", "pool").agg(F.sum("n").alias("size"), *means)
    weights = fit_mixture_weights(
        np.zeros(0, np.int64), np.zeros((order + 1, 0)), np.zeros(0)
    )
    for bucket, bucket_weights in (
        pooled_df.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket int, weights array<double>")
        .collect()
    ):
        weights[bucket] = bucket_weights
    return weights


def _score_block(
    training: TrainingStats,
    weights: np.ndarray,
    block: TokenBlock,
    totals: list[np.ndarray],
) -> pa.Table:
    counts = [total[block.ngrams(n)[1]] for n, total in enumerate(totals, 1)]
    buckets, estimates = _estimate_ngram_probabilities(
        block, counts, training.docs, training.tokens
    )
    token_metrics = {
        "n_known": (counts[0] > 0).astype(np.int64),
        "base_score": np.log10(
            (counts[0] + 1) / (training.tokens + training.types + 1)
        ),
        "score": np.log10(
            (
                weights.T[:, buckets] * _prepend_uniform_estimate(estimates, training)
            ).sum(axis=0)
        ),
    }
    doc_metrics = {
        name: np.add.reduceat(values, block.starts)
        for name, values in token_metrics.items()
    }
    return pa.table(
        {
            "id": block.ids,
            "trains": block.trains,
            "n_tokens": block.lengths,
            **doc_metrics,
        }
    )
