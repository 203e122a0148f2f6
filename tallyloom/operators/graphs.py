"""Graph algorithms over linked rows, for paths of any length.

Both algorithms need a number of iterations that is logarithmic in the longest path, and checkpoint each
iteration to shared storage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyloom.operators.joins import LookupTable, salted_join
from tallyloom.runtime import materialize

# Number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 500_000


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each id in the ``(id, partner_id)`` edges with its ``component`` (smallest id) and component ``size``.

    Each iteration contracts every node into the lowest-hash node reachable within a bounded chunk of
    edges, which always covers its direct neighbours. The hash is reseeded each iteration, so the graph
    shrinks by a constant factor per iteration regardless of id order. Ids that only have a self-loop
    are omitted.
    """
    edges_df = _deduplicate_edges(links_df.selectExpr("id AS a", "partner_id AS b"))
    contractions: list[DataFrame] = []
    while True:
        # Nearly empty chunks contract few nodes, so scale the chunk count to the remaining edges.
        n_chunks = max(1, math.ceil(edges_df.count() / EDGES_PER_CHUNK))
        representatives_df = materialize(
            _select_representatives(edges_df.coalesce(n_chunks), seed=len(contractions))
        )
        contractions.append(representatives_df)
        if n_chunks == 1:
            break
        contracted_df = edges_df
        for endpoint, other in ("ab", "ba"):
            joined_df = salted_join(
                contracted_df,
                representatives_df.withColumnRenamed("id", endpoint),
                [endpoint],
                "inner",
                sizes_from=edges_df,
            )
            contracted_df = joined_df.selectExpr(f"leader AS {endpoint}", other)
        edges_df = _deduplicate_edges(contracted_df)

    roots_df = contractions.pop()
    while contractions:
        root_lookup_df = roots_df.selectExpr("id AS leader", "leader AS root")
        resolved_df = salted_join(contractions.pop(), root_lookup_df, ["leader"])
        roots_df = materialize(
            resolved_df.selectExpr("id", "coalesce(root, leader) AS leader")
        )
    components_df = roots_df.groupBy("leader").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return LookupTable.of(components_df).join(roots_df, ["leader"]).drop("leader")


def find_chain_ends(successors_df: DataFrame) -> DataFrame:
    """Follow ``(id, next_id, steps)`` edges, one row per id, to the terminal id that has no successor.

    Returns ``id``, ``end_id``, ``n_hops`` and ``n_steps``; the last three are null if the path enters a cycle.
    Uses pointer jumping: each iteration doubles the distance covered by every open (unresolved) path. At least one
    path resolves per iteration while any acyclic path is open, so if none resolves, only cycles remain.
    """
    has_next_df = successors_df.selectExpr("id AS next_id", "true AS open")
    paths_df = salted_join(successors_df, has_next_df, ["next_id"]).selectExpr(
        "id",
        "next_id AS end_id",
        "1L AS n_hops",
        "bigint(steps) AS n_steps",
        "open <=> true AS open",
    )
    prev_n_open = None
    while True:
        paths_df = materialize(paths_df)
        n_open = paths_df.where("open").count()
        if n_open in (0, prev_n_open):
            return paths_df.selectExpr(
                "id",
                *[
                    f"IF(open, NULL, {c}) AS {c}"
                    for c in ("end_id", "n_hops", "n_steps")
                ],
            )
        prev_n_open = n_open
        next_paths_df = paths_df.selectExpr(
            "id AS end_id", "struct(end_id, n_hops, n_steps, open) AS rest"
        )
        extended_df = salted_join(
            paths_df.where("open"), next_paths_df, ["end_id"], "inner"
        ).selectExpr(
            "id",
            "rest.end_id",
            "n_hops + rest.n_hops AS n_hops",
            "n_steps + rest.n_steps AS n_steps",
            "rest.open",
        )
        paths_df = paths_df.where("NOT open").unionByName(extended_df)


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0, 1, ... of an in-memory graph with the smallest node connected via the ``src``-``dst`` edges."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    ranked_df = edges_df.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    id_type = dict(edges_df.dtypes)["a"]
    candidates_df = ranked_df.mapInArrow(
        _find_chunk_representatives, f"id {id_type}, leader {id_type}"
    )
    return candidates_df.groupBy("id").agg(
        expr(f"min(struct(xxhash64({seed}, leader), leader)).leader AS leader")
    )


def _find_chunk_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in each chunk of edges to the lowest-hash node connected to it within that chunk."""
    for edges in _iter_chunks(batches):
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[node_indices] = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        roots = local_connected_components(
            len(ranks), *np.split(np.argsort(rank_order)[node_indices], 2)
        )
        ids = endpoints.dictionary.take(rank_order)
        yield pa.record_batch([ids, ids.take(roots)], ["id", "leader"])


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= EDGES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
