"""Nearest neighbour search over a ``VectorIndex``, and recall measurement against brute force.

Queries are cogrouped with the posting lists they probe in cells of bounded size: a large list is salted into shards
and its queries into blocks, with one cell per shard and block. Each cell emits only its top k results per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    dense_rank,
    expr,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tallyloom.llm.centroid_graph import CELLS_PER_STEP, squared_distances
from tallyloom.llm.vector_index import VectorIndex, as_matrix, select_valid_vectors
from tallyloom.operators.joins import LookupTable, attach

# Target average number of rows per cell on each side (indexed vectors and queries).
CELL_ROWS = 8192
CELL_KEYS = ("list", "shard", "block")


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exhaustive: bool = False,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``neighbour_id`` and the exact double-precision Euclidean ``distance``.

    Each query gets the number of neighbours configured on the index, or all candidates if there are fewer. Ties are
    broken by the smaller id. Candidates are index entries with the same dimension as the query and a different id.
    Queries rejected by ``select_valid_vectors`` produce no rows. Queries that share an id are treated as one query,
    neighbours are deduplicated, and other columns are ignored. ``exhaustive`` runs a blocked brute-force search that
    compares each query with all candidates.
    """
    valid_queries, postings = (
        select_valid_vectors(queries, id_col, vector_col).distinct(),
        index.postings,
    )
    if exhaustive:
        probes, postings = (
            df.withColumn("list", size("vector"))
            for df in (valid_queries, postings.where("is_home"))
        )
    else:
        probes = index.visits(valid_queries)

    def count_salt_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("list").agg(ceil(count("*") / cell_rows).alias(output_col))

    bucket_counts = LookupTable.of(
        attach(
            count_salt_buckets(postings, "n_shard"),
            count_salt_buckets(probes, "n_block"),
            ["list"],
            "inner",
        )
    )
    query_groups = _salt_and_replicate(probes, bucket_counts, "block", "shard")
    posting_groups = _salt_and_replicate(postings, bucket_counts, "shard", "block")
    schema = f"query_id {valid_queries.dtypes[0][1]}, neighbour_id {postings.dtypes[0][1]}, distance double"
    candidates_df = query_groups.cogroup(posting_groups).applyInArrow(
        _make_cell_search_fn(index.settings.neighbours), schema
    )

    distance_window = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    # Each task applies this filter before the shuffle. Replicas share a dense rank, so enough distinct neighbours remain.
    top_k_df = candidates_df.withColumn(
        "rank", dense_rank().over(distance_window)
    ).where(f"rank <= {index.settings.neighbours}")
    deduplicated_df = top_k_df.groupBy("query_id", "neighbour_id").agg(
        F.min("distance").alias("distance")
    )
    return deduplicated_df.select(
        "query_id",
        row_number().over(distance_window).alias("rank"),
        "neighbour_id",
        "distance",
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the fraction of the queries' true neighbours that the index finds, or 1 if there are none."""
    exact_df, approximate_df = (
        find_nearest_neighbours(index, queries, id_col, vector_col, exhaustive)
        for exhaustive in (True, False)
    )
    join_keys = ["query_id", "neighbour_id"]
    joined_df = attach(
        exact_df.select(*join_keys),
        approximate_df.select(*join_keys, "rank"),
        join_keys,
    )
    return joined_df.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1D)").first()[0]


def _salt_and_replicate(
    df: DataFrame, bucket_counts: LookupTable, salt_col: str, replica_col: str
) -> GroupedData:
    """Hash each row into one ``salt_col`` bucket, replicate it to every ``replica_col`` bucket, and group by cell."""
    salted_df = bucket_counts.join(df, ["list"], "inner").withColumn(
        salt_col, pmod(xxhash64("id", "vector"), f"n_{salt_col}")
    )
    replicated_df = salted_df.withColumn(
        replica_col, expr(f"explode(sequence(0, n_{replica_col} - 1))")
    )
    return (
        replicated_df.select(*CELL_KEYS, "id", "vector")
        .toDF(*CELL_KEYS, "id", "vector")
        .groupBy(*CELL_KEYS)
    )


def _make_cell_search_fn(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_cell(query_table: pa.Table, posting_table: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        posting_table = posting_table.sort_by("id")
        if len(query_table) and len(posting_table):
            queries = as_matrix(query_table["vector"])
            vectors = as_matrix(posting_table["vector"])
            query_ids = query_table["id"].to_numpy()
            vector_ids = posting_table["id"].to_numpy()
            for chunk in np.array_split(
                np.arange(len(query_table)),
                len(query_table) * len(posting_table) // CELLS_PER_STEP + 1,
            ):
                query_idx, vector_idx, distances = _find_top_k(
                    queries[chunk], vectors, query_ids[chunk, None] != vector_ids, k
                )
                results.append((chunk[query_idx], vector_idx, distances))
        query_idx, vector_idx, distances = map(np.concatenate, zip(*results))
        id_columns = {
            "query_id": query_table["id"].take(query_idx),
            "neighbour_id": posting_table["id"].take(vector_idx),
        }
        return pa.table({**id_columns, "distance": distances})

    return search_cell


def _find_top_k(
    queries: np.ndarray, vectors: np.ndarray, is_allowed: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's ``k`` nearest allowed vectors as query indices, vector indices and exact distances.

    A matrix product shortlists candidates, with a tolerance for rounding error. Exact distances are then computed for
    the shortlist only.
    """
    centroid = vectors.mean(axis=0)
    approx_sq_distances = np.where(
        is_allowed, squared_distances(queries - centroid, vectors - centroid), np.inf
    )
    tolerance = 1e-11 * (
        ((queries - centroid) ** 2).sum(axis=1)
        + ((vectors - centroid) ** 2).sum(axis=1).max()
    )
    kth = min(k, len(vectors)) - 1
    query_idx, vector_idx = np.nonzero(
        is_allowed
        & (
            approx_sq_distances
            <= (np.partition(approx_sq_distances, kth)[:, kth] + tolerance)[:, None]
        )
    )
    chunks = np.array_split(
        np.arange(len(query_idx)),
        len(query_idx) * vectors.shape[1] // CELLS_PER_STEP + 1,
    )
    distances = np.concatenate(
        [
            np.linalg.norm(
                queries[query_idx[chunk]] - vectors[vector_idx[chunk]], axis=1
            )
            for chunk in chunks
        ]
    )
    order = np.lexsort((vector_idx, distances, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], vector_idx[top_k], distances[top_k]
