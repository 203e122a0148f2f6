"""Tests for the n-gram language model against a dictionary-based reference implementation."""

from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyloom.llm import ngram_counts
from tallyloom.llm.jobs import language_model_scores
from tallyloom.llm.language_model import (
    NUM_LOG2_BUCKETS,
    MAX_ORDER,
    POOL_BITS,
    TrainingStats,
    _compute_leave_one_out_stats,
    fit_mixture_weights,
    score_corpus,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    blank_separated,
    collect_by_doc_id,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_dir,
)


def extract_ngrams(text, order):
    """Return the n-gram ending at each token, including the end marker, left-padded with start markers."""
    padded = [" start"] * (order - 1) + blank_separated(text) + [" end"]
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def count(texts, order):
    ngrams = Counter(
        ngram[-n:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for n in range(1, order + 1)
    )
    return ngrams, Counter(ngram[:-1] for ngram in ngrams.elements())


def reference_interpolation_components(ngram, ngrams, contexts, vocab_size):
    bucket, estimates = 0, [1 / (vocab_size + 1)]
    for n in range(1, len(ngram) + 1):
        context_count = contexts[ngram[-n:-1]]
        estimates.append(ngrams[ngram[-n:]] / max(context_count, 1))
        bucket = (
            n * NUM_LOG2_BUCKETS + context_count.bit_length() - 1
            if context_count
            else bucket
        )
    return bucket, estimates


@pytest.mark.parametrize(
    ("order", "layout"), [(3, {"block_bytes": 400, "shard_tokens": 150}), (2, {})]
)
def test_scores_and_weights_match_brute_force_across_layouts(
    spark, monkeypatch, order, layout
):
    monkeypatch.setattr(ngram_counts, "MAX_SENDERS", 4)
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randrange(40), 25).replace("w1 ", "w1 w2 w3 ")
        for _ in range(80)
    ]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4]
    docs = documents(spark, texts).withColumns({"id": lit(0), "score": lit(0)})
    scored = score_corpus(docs, col("doc_id") % 4 > 0, order, **layout)

    ngrams, contexts = count(train_texts, order)
    vocab_size = sum(len(ngram) == 1 for ngram in ngrams)
    assert scored.training == (len(train_texts), contexts[()], vocab_size)

    def probability(ngram):
        bucket, estimates = reference_interpolation_components(
            ngram, ngrams, contexts, vocab_size
        )
        return scored.weights[bucket] @ estimates

    expected = [
        sum(log10(probability(ngram)) for ngram in extract_ngrams(text, order))
        for text in texts
    ]
    assert collect_by_doc_id(scored.scores, "score") == pytest.approx(expected)
    vocabulary = [ngram for ngram in ngrams if len(ngram) == 1] + [(" unseen",)]
    for context in [
        ("w1", "w2"),
        ("never", "w2"),
        ("w1", "never"),
        (" start", " start"),
    ]:
        assert sum(
            probability((context + word)[-order:]) for word in vocabulary
        ) == pytest.approx(1)

    leave_one_out = []
    for text in train_texts:
        other_counts = [
            total - doc_counts
            for total, doc_counts in zip((ngrams, contexts), count([text], order))
        ]
        leave_one_out += [
            reference_interpolation_components(ngram, *other_counts, vocab_size)
            for ngram in extract_ngrams(text, order)
        ]
    buckets, estimates = map(np.array, zip(*leave_one_out))
    np.testing.assert_allclose(
        scored.weights,
        fit_mixture_weights(buckets, estimates.T, np.ones(len(buckets))),
        atol=0.05,
    )


@pytest.mark.parametrize("order", [1, MAX_ORDER])
def test_pool_and_bucket_ids_stay_in_range_for_large_counts(spark, order):
    docs = documents(spark, [generate_text(Random(seed), 200, 9) for seed in range(20)])
    corpus = ngram_counts.count_ngrams(
        docs.selectExpr("doc_id AS id", "text", "true AS trains"), order
    )
    blocks = corpus.blocks.toArrow()
    large_corpus_stats = TrainingStats(10**13, 10**18, 10)
    totals = [
        ngram_counts._decompress_int64(compressed) ** 5
        for compressed in blocks["totals"][0].as_py()
    ]
    pools = _compute_leave_one_out_stats(
        large_corpus_stats, ngram_counts.TokenBlock.read(blocks), totals
    ).to_pandas()
    assert (
        0 <= pools.pool.min() < pools.pool.max() < 2**POOL_BITS
        and pools.bucket.max() < (order + 1) * NUM_LOG2_BUCKETS
    )


def test_expectation_maximisation_recovers_known_weights():
    weights = fit_mixture_weights(
        np.full(2, NUM_LOG2_BUCKETS),
        np.array([[0.5, 0.5], [1.0, 0.0]]),
        np.array([850_000, 150_000]),
    )
    np.testing.assert_allclose(
        weights[[0, NUM_LOG2_BUCKETS, NUM_LOG2_BUCKETS + 1]],
        [[1, 0], [0.3, 0.7], [0.5, 0.5]],
        atol=1e-3,
    )


def test_counts_all_tokens_in_oversized_texts_and_duplicate_rows(spark):
    rows = [(1, "a b " * 200_000), (None, "a"), (None, "a")]
    scored = score_corpus(
        create_df(spark, "doc_id bigint, text string", rows),
        lit(True),
        1,
        block_bytes=100,
    )
    assert scored.training == (3, 400_005, 3) and "Exchange" not in get_physical_plan(
        scored.scores
    )
    assert collect_sorted_rows(scored.scores.select("doc_id", "n_known")) == [
        (None, 2),
        (None, 2),
        (1, 400_001),
    ]


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_log_probabilities_are_zero_without_training_rows(spark, texts):
    scores = score_corpus(documents(spark, texts), lit(None).cast("boolean")).scores
    assert collect_sorted_rows(scores.select("n_known", "base_score", "score")) == [
        (0, 0, 0)
    ] * len(texts)


def test_job_computes_exact_baseline_and_outperforms_it_on_held_out_texts(spark):
    texts = load_sample_texts("sf0.01")
    held_out = [crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))]
    counts, contexts = count(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], 1
    )
    token_counts = [
        np.array([counts[ngram] for ngram in extract_ngrams(text, 1)]) for text in texts
    ]
    result = (
        language_model_scores(spark, get_sample_dir("sf0.01"))
        .toPandas()
        .sort_values("doc_id")
    )
    assert result.held_out.tolist() == held_out and set(result.train_tokens) == {
        contexts[()]
    }
    assert result[["n_tokens", "n_known"]].values.tolist() == [
        [len(c), np.count_nonzero(c)] for c in token_counts
    ]
    base_scores = [
        np.log10((c + 1) / (contexts[()] + len(counts) + 1)).sum() for c in token_counts
    ]
    np.testing.assert_allclose(result.base_score, base_scores, rtol=1e-12)
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )
