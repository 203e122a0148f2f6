"""Tests for k-nearest-neighbour quality scoring against brute force and held-out labels."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyloom.llm.jobs import quality_scores
from tallyloom.llm.latent_semantics import (
    WORD_TERMS,
    pack_counts,
    count_terms,
    unpack_counts,
    compute_tfidf,
)
from tallyloom.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tallyloom.llm.tree_merge import FAN_IN, tree_aggregate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    blank_separated,
    collect_by_doc_id,
    documents,
    generate_text,
    load_sample_rows,
)
from tests.support import create_df, pairwise_auc, get_physical_plan, get_sample_dir

# Synthetic texts, plus copies deliberately degraded with all caps and exclamation marks or with repetition.
HIGH_QUALITY_TEXTS = [generate_text(Random(seed), 60, 300) for seed in range(12)]
LOW_QUALITY_TEXTS = [
    text.upper().replace(" ", "!! ") for text in HIGH_QUALITY_TEXTS[:5]
] + [f"{text[:20]} " * 15 for text in HIGH_QUALITY_TEXTS[5:10]]
LABELS = [1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS)


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
        create_labels_df(spark, list(enumerate(LABELS))),
    )


def test_scores_match_brute_force_knn_with_exact_svd(spark, model):
    counts = count_terms(pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    idf = 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))
    components = np.linalg.svd(compute_tfidf(counts, idf), full_matrices=False).Vh

    def embed(text):
        projected = components @ (np.sqrt(count_terms(pa.array([text]))[0]) * idf)
        return projected / np.linalg.norm(projected)

    texts = [
        generate_text(Random(50), 40, 300),
        HIGH_QUALITY_TEXTS[0][:150] + LOW_QUALITY_TEXTS[1][:200],
        LOW_QUALITY_TEXTS[7][:90] + HIGH_QUALITY_TEXTS[3],
        "A!! B!!",
        HIGH_QUALITY_TEXTS[2],
    ]
    expected = []
    for text in texts:
        votes = sorted(
            (embed(text) @ embed(example), label)
            for example, label in zip(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS, LABELS)
        )[-7:]
        expected.append(
            sum(cosine * label for cosine, label in votes)
            / sum(cosine for cosine, _ in votes)
        )
    scored_df = score_quality(documents(spark, texts), model, neighbours=7)
    assert (
        collect_by_doc_id(scored_df, "score") == pytest.approx(expected)
        and len(set(np.round(expected, 6))) > 2
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_truncated_svd_approximates_top_singular_vectors(spark):
    space = fit_quality_model(
        documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
        create_labels_df(spark, list(enumerate(LABELS))),
        dimensions=3,
    ).space
    tfidf = compute_tfidf(
        count_terms(pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)), space.rarity
    )
    optimal_energy = np.square(np.linalg.svd(tfidf, compute_uv=False)[:3]).sum()
    assert (
        space.axes.shape[1] == 3
        and np.square(tfidf @ space.axes).sum() > 0.99 * optimal_energy
    )


def test_term_counts_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batch_counts = count_terms(pa.array(texts))
    assert (
        batch_counts
        == np.concatenate([count_terms(pa.array([text])) for text in texts])
    ).all()
    assert batch_counts[:, :WORD_TERMS].sum(axis=1).tolist() == [
        len(blank_separated(text)) for text in texts
    ]
    assert (unpack_counts(pack_counts(batch_counts)) == batch_counts).all()


def test_handles_edge_case_long_and_duplicate_texts_and_column_name_collisions(
    spark, model
):
    text_with_noisy_suffix = f"{HIGH_QUALITY_TEXTS[0]} " + " ".join(
        f"W{i}!!" for i in range(200_000)
    )
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            text_with_noisy_suffix,
            HIGH_QUALITY_TEXTS[1],
            HIGH_QUALITY_TEXTS[1],
        ],
    ).withColumn("score", lit("mine"))
    scores = collect_by_doc_id(score_quality(docs, model, neighbours=3), "score")
    assert (
        scores[:4] == [0] * 4
        and all(0 <= score <= 1 for score in scores)
        and scores[-3:] == [0, 1, 1]
    )
    filtered_df = drop_low_quality(docs, model, neighbours=3)
    assert collect_by_doc_id(filtered_df, "score") == ["mine"] * sum(
        score >= 0.3 for score in scores
    )
    assert score_quality(docs.limit(0), model).count() == 0


def test_deduplicates_examples_and_includes_all_tied_neighbours(spark):
    docs = documents(
        spark, ["same old text"] * 30 + ["other words here", None, " ", "unlabelled"]
    )
    rows = [
        *[(i, 0) for i in range(30)],
        (30, 1),
        (30, 1),
        (31, 1),
        (32, 1),
        (33, None),
        (None, 1),
        (99, 1),
    ]
    model = fit_quality_model(docs.union(docs), create_labels_df(spark, rows))
    assert sorted(model.labels) == [0, 1]
    tied_model = model._replace(vectors=model.vectors[[0, 0]])
    assert collect_by_doc_id(
        score_quality(documents(spark, ["same words"]), tied_model, neighbours=1),
        "score",
    ) == [0.5]


def test_respects_max_examples_and_handles_empty_training_set(spark):
    docs = documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    labels = create_labels_df(spark, list(enumerate(LABELS)))
    assert len(fit_quality_model(docs, labels, max_examples=5).vectors) == 5
    empty_model = fit_quality_model(docs.limit(0), labels.limit(0))
    assert collect_by_doc_id(
        score_quality(documents(spark, ["some words", None]), empty_model), "score"
    ) == [0.5, 0]


def test_job_meets_auc_and_accuracy_targets_on_held_out_documents(spark):
    scores = quality_scores(spark, get_sample_dir("sf0.1")).toPandas()
    held_out = scores[scores.held_out].merge(
        pa.Table.from_pylist(load_sample_rows("labels", "sf0.1")).to_pandas()
    )
    assert (
        len(scores) == 10_000 and pairwise_auc(held_out.quality, held_out.score) > 0.9
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    baseline_df = quality_scores(spark, get_sample_dir("sf0.001"))
    held_out_ids = {row.doc_id for row in baseline_df.where("held_out").collect()}
    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_ids)}
        for row in load_sample_rows("labels")
    ]
    for name, rows in {
        "labels": flipped_labels,
        "documents": load_sample_rows("documents"),
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert collect_by_doc_id(
        quality_scores(spark, str(tmp_path)), "score"
    ) == pytest.approx(collect_by_doc_id(baseline_df, "score"))


def test_tree_aggregate_merges_across_multiple_levels(spark):
    df = spark.range(1000, numPartitions=2 * FAN_IN + 3)
    total = tree_aggregate(
        df,
        lambda batch: [np.bincount(batch[0].to_numpy() % 3, minlength=3)],
        np.add,
        np.zeros(3, int),
    )
    assert total.tolist() == [334, 333, 333]
