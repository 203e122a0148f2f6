"""Text quality scoring by k-nearest-neighbour voting in a latent semantic space.

The vectors of a bounded number of labelled examples are broadcast. Each document is compared with all of them by exact
cosine similarity, computed in blocks, so no text is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from tallyloom.llm.batches import (
    lists,
    map_texts,
    broadcast_with_worker_cache,
    to_struct_array,
)
from tallyloom.llm.expressions import column, with_struct_fields
from tallyloom.llm.latent_semantics import (
    LatentSpace,
    fit_latent_space,
    pack_counts,
    iter_row_blocks,
    count_terms,
    unpack_counts,
)
from tallyloom.runtime import materialize

# Similarities this close are treated as ties, since they differ only by floating-point summation order.
TIE_TOLERANCE = 1e-12
EXAMPLES_PER_TASK = 2000
VOTE_SCHEMA = "struct<score:double,nearest_similarity:double>"


class QualityModel(NamedTuple):
    """Training examples as unit ``vectors`` in a latent ``space``; ``labels`` holds each one's positive fraction."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 10_000,
    dimensions: int = 64,
) -> QualityModel:
    """Embed labelled documents in a latent space of at most ``dimensions`` axes. A label of true or 1 means good.

    The model uses the full texts of at most ``max_examples`` labelled ids, sampled by hash. This bounds the broadcast
    size, at 7 MB by default. Texts are deduplicated so that many copies of one cannot dominate the vote.

    Null labels, ids and texts are ignored, as are texts without words. Conflicting labels are averaged, and only one
    text is used per id. Empty input produces a model with no examples. Other columns are ignored.
    """
    binary_label = column(label_col).cast("boolean").cast("int")
    valid_labels = labels.select(
        column(id_col).alias("id"), binary_label.alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    texts = (
        docs.select(column(id_col), column(text_col))
        .toDF("id", "text")
        .join(broadcast(sampled_labels), "id")
    )
    term_counts = texts.select(
        "id",
        "label",
        map_texts("text", _compute_packed_counts, "binary").alias("counts"),
    )
    counts_per_id = (
        term_counts.groupBy("id", "label")
        .agg(F.max("counts").alias("counts"))
        .where("length(counts) > 0")
    )
    deduplicated = counts_per_id.groupBy("counts").agg(avg("label").alias("label"))
    # Coalesce because every fitting task emits a multi-megabyte matrix, however few examples it has.
    examples = materialize(deduplicated.coalesce(max_examples // EXAMPLES_PER_TASK + 1))
    space = fit_latent_space(examples.select("counts"), dimensions)
    n_axes = space.axes.shape[1]

    def embed(packed_counts: pa.Array) -> pa.Array:
        vectors = np.concatenate(
            [
                space.embed(unpack_counts(block))
                for block in iter_row_blocks(packed_counts)
            ]
        )
        return lists(vectors.ravel(), n_axes * np.arange(len(packed_counts) + 1))

    embeddings = examples.select(
        arrow_udf(embed, "array<double>")("counts").alias("vector"), "label"
    ).toArrow()
    vectors = (
        embeddings["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(embeddings), n_axes)
    )
    return QualityModel(space, vectors, embeddings["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``score`` and ``nearest_similarity`` columns, without a shuffle.

    ``score`` is the mean label of the ``neighbours`` most similar examples, weighted by cosine similarity. Ties with
    the last neighbour are included; examples with non-positive similarity never are. A text with no neighbours gets
    the mean label of all examples, or 0.5 if there are none. Null texts and texts without words score 0.

    Texts are never truncated, and duplicate rows are each scored. Empty input produces empty output.
    """
    return with_struct_fields(
        docs, _knn_score_column(docs.sparkSession, model, neighbours, text_col)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    neighbours: int = 15,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns and duplicates."""
    return docs.where(
        _knn_score_column(docs.sparkSession, model, neighbours, text_col)["score"]
        >= threshold
    )


def _compute_packed_counts(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [pack_counts(count_terms(block)) for block in iter_row_blocks(texts)]
    )


def _knn_score_column(
    spark: SparkSession, model: QualityModel, neighbours: int, text_col: str
) -> Column:
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote")
    model_arrays = (tuple(model.space), model.vectors, model.labels)
    get_model = broadcast_with_worker_cache(
        spark,
        model_arrays,
        lambda payload: QualityModel(LatentSpace(*payload[0]), *payload[1:]),
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_knn_scores(get_model(), neighbours, count_terms(block))
                for block in iter_row_blocks(texts)
            ]
        )

    return map_texts(text_col, score_batch, VOTE_SCHEMA)


def _compute_knn_scores(
    model: QualityModel, neighbours: int, term_counts: np.ndarray
) -> pa.Array:
    similarities = model.space.embed(term_counts) @ model.vectors.T
    cutoffs = np.full((len(term_counts), 1), TIE_TOLERANCE)
    if neighbours < len(model.labels):
        cutoffs = np.maximum(
            cutoffs,
            np.partition(similarities, -neighbours, axis=1)[:, [-neighbours]]
            - TIE_TOLERANCE,
        )
    text_idx, example_idx = np.nonzero(similarities >= cutoffs)
    weights = similarities[text_idx, example_idx]
    total_weight, positive_weight = (
        np.bincount(text_idx, votes, len(term_counts))
        for votes in (weights, weights * model.labels[example_idx])
    )
    fallback_scores = term_counts.any(axis=1) * (
        model.labels.mean() if len(model.labels) else 0.5
    )
    return to_struct_array(
        score=np.divide(
            positive_weight, total_weight, out=fallback_scores, where=total_weight > 0
        ),
        nearest_similarity=np.minimum(similarities.max(axis=1, initial=0), 1),
    )
