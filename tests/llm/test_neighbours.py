"""Tests for the vector index against brute-force nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyloom.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from tallyloom.llm.jobs import embedding_neighbours
from tallyloom.llm.neighbours import measure_recall, find_nearest_neighbours
from tallyloom.llm.vector_index import IndexSettings, build_index
from tests.llm.support import load_sample_rows
from tests.support import create_df, collect_sorted_rows, get_sample_dir


def embeddings(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<double>", rows)


def brute_force_neighbours(vectors, query_ids, k=10):
    result = []
    for query_id in query_ids:
        distances = [
            (np.linalg.norm(np.subtract(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        result += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(sorted(distances)[:k], 1)
        ]
    return result


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(12_000, 8))
        + 30 * rng.normal(size=(6, 8))[rng.geometric(0.5, 12_000) % 6]
    )
    graph = CentroidGraph.of(fit_balanced_centroids(points, 300, rng))
    nearest = squared_distances(points, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 3 * 40
    assert (graph.search(points, 16)[0][:, 0] == nearest).mean() > 0.99


def test_clustered_search_probes_few_lists_and_keeps_recall_with_split_cells(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(4000, 12))
        + 8 * rng.normal(size=(25, 12))[rng.integers(25, size=4000)]
    )
    df = embeddings(spark, list(enumerate(points.tolist())))
    index = build_index(df, IndexSettings(list_size=40))
    queries = df.where("vec_id % 50 = 0")
    assert index.postings.where("is_home").count() == 4000 < index.postings.count()
    assert index.visits(queries.toDF("id", "vector")).count() < 15 * queries.count()

    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(dict(enumerate(points)), range(0, 4000, 50))
    }
    actual = {
        (row[0], row[2])
        for row in find_nearest_neighbours(index, queries, cell_rows=16).collect()
    }
    assert len(actual) == len(expected)
    assert measure_recall(index, queries) == pytest.approx(
        len(actual & expected) / len(expected)
    )
    assert len(actual & expected) >= 0.9 * len(expected)


def test_small_sample_keeps_lists_bounded_and_mixed_dimensions_searchable(spark):
    rng = np.random.default_rng(2)
    expected = set()
    rows = []
    for first_id, size, dim in [(0, 6000, 8), (6000, 1500, 5), (7500, 3, 2)]:
        points = (
            rng.normal(size=(size, dim))
            + 8 * rng.normal(size=(25, dim))[np.arange(size) // 7 % 25]
        )
        vectors = dict(enumerate(points.tolist(), first_id))
        expected |= {
            (row[0], row[2])
            for row in brute_force_neighbours(
                vectors, range(first_id, first_id + size, 100)
            )
        }
        rows += vectors.items()
    df = embeddings(spark, rows)
    index = build_index(df, IndexSettings(list_size=20, max_sample_values=800))
    list_sizes = index.postings.groupBy("list").count().toPandas()["count"]
    assert (
        len(index.root.graph.centroids) == 12
        and list_sizes.max() <= 5 * 20
        and list_sizes.mean() < 3 * 20
    )
    actual = {
        (row[0], row[2])
        for row in find_nearest_neighbours(
            index, df.where("vec_id % 100 = 0")
        ).collect()
    }
    assert (
        len(actual) == len(expected)
        and len(actual & expected) >= 0.9 * len(expected)
        and (7500, 7502) in actual
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [-1.0, 0.0],
        4: [0.0, -1.0],
        5: [1e30, 1.0],
    }
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = embeddings(
        spark,
        [*valid.items(), *valid.items(), *enumerate(edge_cases, 6), (None, [1.0, 1.0])],
    )
    df = df.withColumns({"id": lit(0), "vector": lit(0), "list": lit(0)})
    assert collect_sorted_rows(
        find_nearest_neighbours(build_index(df), df, cell_rows=2)
    ) == brute_force_neighbours(valid, valid)


def test_returns_smallest_ids_among_many_duplicate_vectors(spark):
    vectors = {vec_id: [1.0, float(vec_id % 3 == 0)] for vec_id in range(900)}
    df = embeddings(spark, list(vectors.items()))
    neighbours_df = find_nearest_neighbours(
        build_index(df, IndexSettings(list_size=4)), df.where("vec_id IN (0, 4, 899)")
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        vectors, [0, 4, 899]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert find_nearest_neighbours(build_index(df), df).count() == 0


def test_job_meets_recall_target_with_exact_distances(spark):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in load_sample_rows("embeddings", "sf0.1")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in sorted(vectors) if vec_id % 100 == 0]
    )
    actual = collect_sorted_rows(embedding_neighbours(spark, get_sample_dir("sf0.1")))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}
    ) >= 0.9 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [np.linalg.norm(vectors[r[0]] - vectors[r[2]]) for r in actual]
    )
