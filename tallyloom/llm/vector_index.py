"""An index of balanced posting lists for Euclidean nearest-neighbour search, based on SPANN (Chen et al., 2021).

Centroids are fitted on a bounded sample and searched through an in-memory graph. Each vector is assigned to its nearest
centroid, and vectors near a boundary are replicated to a few more. A query probes the lists whose centroid distance is
within a given ratio of the smallest. That ratio is calibrated against brute-force search on the sample.

The sample size limits the number of lists. Oversized lists are split recursively, each in a single task and from its
own sample, so list sizes stay bounded as the table grows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    dense_rank,
    desc,
    exists,
    expr,
    forall,
    greatest,
    lag,
    lit,
    size,
)
from pyspark.sql.types import StructType

from tallyloom.llm.batches import lists, sizes_to_offsets
from tallyloom.llm.centroid_graph import (
    CELLS_PER_STEP,
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from tallyloom.llm.expressions import column
from tallyloom.operators.joins import LookupTable
from tallyloom.runtime import materialize

ASSIGNMENT_SEARCH_WIDTH = 16
MIN_SAMPLE_PER_LIST = 8
CALIBRATION_QUERIES = 300
# Lists over OVERFULL times the target size are split. Any still oversized after MAX_SPLITS are searched in shards.
OVERFULL, MAX_SPLITS = 5, 4
ROUTING_BATCH_ROWS = 1 << 15
SAMPLE_KEY_SQL = f"shiftrightunsigned(xxhash64(id, vector), 11) / {2**53}D"


class IndexSettings(NamedTuple):
    """Index build settings. Samples are capped at ``max_sample_values`` scalars, or a few dozen vectors if larger."""

    neighbours: int = 10
    list_size: int = 256
    max_replicas: int = 4
    boundary_margin: float = 0.1
    target_recall: float = 0.97
    max_sample_values: int = 1 << 23

    def sample_size(self, dimension: int) -> int:
        """Return the maximum number of vectors in a sample."""
        return max(
            self.max_sample_values // dimension,
            2 * MIN_SAMPLE_PER_LIST + self.neighbours,
        )


class Router(NamedTuple):
    """Routes vectors and queries to posting lists. ``home_sizes`` counts sample vectors by their nearest list."""

    graph: CentroidGraph
    home_sizes: np.ndarray
    probe_width: int
    probe_ratio: float

    @classmethod
    def fit(cls, sample: np.ndarray, n_vectors: int, settings: IndexSettings) -> Router:
        """Fit a router with enough lists for ``n_vectors``, capped at the number that the sample supports."""
        n_lists = max(
            1,
            min(
                ceil(n_vectors / settings.list_size), len(sample) // MIN_SAMPLE_PER_LIST
            ),
        )
        graph = CentroidGraph.of(
            fit_balanced_centroids(sample, n_lists, np.random.default_rng(0))
        )
        assignments = graph.search(
            sample[: n_lists * 2 * (settings.neighbours + 1)], ASSIGNMENT_SEARCH_WIDTH
        )[0][:, 0]
        return cls(
            graph,
            np.bincount(assignments, minlength=n_lists),
            *_calibrate_search(graph, sample, settings),
        )

    def file(
        self, vectors: np.ndarray, settings: IndexSettings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest list ids and a mask of the lists it is assigned to."""
        return _assign_vectors(self.graph, vectors, settings)

    def probe(
        self, queries: np.ndarray, settings: IndexSettings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate list ids and a mask of those to probe: all within the ratio, plus enough to fill the top k."""
        list_sizes = self.home_sizes
        min_results = settings.neighbours + 1
        list_ids, distances = self.graph.search(queries, self.probe_width)
        cum_sizes = np.cumsum(list_sizes[list_ids], axis=1)
        largest_lists = np.argsort(-list_sizes, kind="stable")[:min_results]
        mask = (distances <= self.probe_ratio * distances[:, :1]) | (
            cum_sizes - list_sizes[list_ids] < min_results
        )
        fallback_mask = np.repeat(
            cum_sizes[:, -1:] < min_results, len(largest_lists), axis=1
        )
        return np.hstack(
            [list_ids, np.broadcast_to(largest_lists, fallback_mask.shape)]
        ), np.hstack([mask, fallback_mask])


# Either ``Router.file`` or ``Router.probe``.
ListSelector = Callable[
    [Router, np.ndarray, IndexSettings], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class VectorIndex:
    """Posting lists and the routers that select them.

    ``postings`` has one row per vector (``id``, ``vector``) and ``list`` containing it; ``is_home`` marks the primary.
    ``root`` routes vectors of the most common dimension, and every other dimension starts as a single list. ``splits``
    has one DataFrame per level, holding the ``router`` of every ``list`` that was split at that level.
    """

    postings: DataFrame
    root: Router
    splits: Sequence[DataFrame]
    settings: IndexSettings

    def visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query (``id``, ``vector``) and ``list`` that it probes."""
        probes = _route_to_root_lists(queries, self.root, Router.probe, self.settings)
        for routers in self.splits:
            probes = _route_to_child_lists(probes, routers, Router.probe, self.settings)
        return probes.drop("is_home")


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite, non-zero vector without null elements."""
    vectors = df.select(column(id_col).alias("id"), column(vector_col).alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def build_index(
    df: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index the rows that pass ``select_valid_vectors``, keeping vectors of different dimensions separate.

    Empty input gives an empty index, other columns are ignored and duplicate rows count once. Identical vectors are
    stored only under their ``neighbours + 1`` smallest ids. Ties go to smaller ids, so no search could return the
    rest, and this bounds the cost of a heavily duplicated vector.
    """
    vector_window = Window.partitionBy("vector").orderBy("id")
    ranked = select_valid_vectors(df, id_col, vector_col).withColumn(
        "copy", dense_rank().over(vector_window)
    )
    capped = ranked.where(col("copy") <= settings.neighbours + 1).withColumn(
        "previous", lag("id").over(vector_window)
    )
    vectors = materialize(
        capped.where(~col("id").eqNullSafe(col("previous"))).select("id", "vector")
    )

    dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimension, n_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    presampled = vectors.where(
        (size("vector") == dimension) & _presample_filter(lit(n_vectors), settings)
    )
    sample = (
        presampled.orderBy(expr(SAMPLE_KEY_SQL))
        .limit(settings.sample_size(dimension))
        .toArrow()["vector"]
    )
    root = Router.fit(
        as_matrix(sample) if len(sample) else np.zeros((1, dimension)),
        n_vectors,
        settings,
    )

    postings = _route_to_root_lists(vectors, root, Router.file, settings)
    splits = []
    # Recall loss compounds across levels, so levels below the root use a stricter target.
    split_settings = settings._replace(target_recall=(2 + settings.target_recall) / 3)
    while len(splits) < MAX_SPLITS:
        oversized = (
            postings.groupBy("list")
            .count()
            .where(col("count") > OVERFULL * settings.list_size)
        )
        if oversized.isEmpty():
            break
        splits.append(
            _fit_routers(
                LookupTable.of(oversized).join(postings, ["list"], "inner"),
                split_settings,
            )
        )
        postings = _route_to_child_lists(postings, splits[-1], Router.file, settings)
    return VectorIndex(postings, root, splits, settings)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)


def _presample_filter(n_vectors: Column, settings: IndexSettings) -> Column:
    """Build a predicate that keeps slightly more rows than the sample size, so tasks do not each send a full sample."""
    sample_size = greatest(
        settings.max_sample_values / size("vector"), lit(settings.sample_size(2**63))
    )
    return expr(SAMPLE_KEY_SQL) * n_vectors <= 1.1 * sample_size + 30


def _route_to_root_lists(
    vectors: DataFrame, root: Router, selector: ListSelector, settings: IndexSettings
) -> DataFrame:
    """Materialize the root-level routing and return one row per vector and selected list."""

    def route_batch(batch: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(batch).to_numpy()
        is_routable = dimensions == root.graph.centroids.shape[1]
        routed = _select_lists(root, selector, batch.filter(is_routable), settings)
        fallback_lists = lists(
            -dimensions[~is_routable], np.arange(np.count_nonzero(~is_routable) + 1)
        )
        return pa.concat_arrays([routed, fallback_lists]).take(
            np.argsort(np.argsort(~is_routable, kind="stable"))
        )

    with_lists = materialize(
        vectors.withColumn("lists", arrow_udf(route_batch, "array<int>")("vector"))
    )
    exploded = with_lists.selectExpr(
        "id", "vector", "posexplode(array_distinct(lists)) AS (place, list)"
    )
    return exploded.selectExpr("id", "vector", "bigint(list)", "place = 0 AS is_home")


def _fit_routers(postings: DataFrame, settings: IndexSettings) -> DataFrame:
    """Fit and materialize a pickled ``router`` for each ``list``, from its postings and their ``count``."""

    def fit_router(group: pa.Table) -> pa.Table:
        sample = as_matrix(group.sort_by("draw")["vector"])
        graph, *params = Router.fit(
            sample[: settings.sample_size(sample.shape[1])],
            group["count"][0].as_py(),
            settings,
        )
        return pa.table(
            {
                "list": group["list"][:1],
                "router": [pickle.dumps((tuple(graph), params))],
            }
        )

    presampled = postings.where(_presample_filter(col("count"), settings)).withColumn(
        "draw", expr(SAMPLE_KEY_SQL)
    )
    return materialize(
        presampled.groupBy("list").applyInArrow(
            fit_router, "list bigint, router binary"
        )
    )


def _route_to_child_lists(
    df: DataFrame, routers: DataFrame, selector: ListSelector, settings: IndexSettings
) -> DataFrame:
    """Route the rows of split lists to their child lists. Each list is salted, and its router replicated per salt."""

    def route_group(group: pa.Table, router_table: pa.Table) -> pa.Table:
        graph, params = pickle.loads(router_table["router"][0].as_py())
        child_lists = _select_lists(
            Router(CentroidGraph(*graph), *params), selector, group["vector"], settings
        )
        return group.drop_columns("part").append_column("lists", child_lists)

    salt_counts = df.groupBy("list").agg(
        F.ceil(count("*") / ROUTING_BATCH_ROWS).alias("n_parts")
    )
    salt_lookup = LookupTable.of(salt_counts.join(routers.select("list"), "list"))
    joined = salt_lookup.join(df, ["list"])
    salted = joined.dropna(subset="n_parts").selectExpr(
        *df.columns, "pmod(xxhash64(id), n_parts) AS part"
    )
    salted_routers = salt_lookup.join(routers, ["list"], "inner").selectExpr(
        "list", "explode(sequence(0, n_parts - 1))", "router"
    )
    cogrouped = salted.groupBy("list", "part").cogroup(
        salted_routers.toDF("owner", "copy", "router").groupBy("owner", "copy")
    )
    with_lists = materialize(
        cogrouped.applyInArrow(
            route_group,
            StructType([*df.schema, *StructType.fromDDL("lists array<int>")]),
        )
    )
    rerouted = with_lists.selectExpr(
        "*", "posexplode(array_distinct(lists)) AS (place, child)"
    )
    if selector is Router.file:
        # Replicas are not replicated again.
        rerouted = rerouted.where("is_home OR place = 0")
    rerouted = rerouted.selectExpr(
        "id",
        "vector",
        "xxhash64(list, child) AS list",
        "is_home AND place = 0 AS is_home",
    )
    return joined.where("n_parts IS NULL").select(*df.columns).union(rerouted)


def _select_lists(
    router: Router, selector: ListSelector, vectors: pa.Array, settings: IndexSettings
) -> pa.Array:
    """Return the list ids that ``selector`` picks for each vector."""
    cells_per_vector = max(
        router.probe_width, settings.max_replicas * router.graph.centroids.shape[1]
    )
    chunk_size = max(1, CELLS_PER_STEP // cells_per_vector)
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(vectors), chunk_size):
        list_ids, mask = selector(
            router, as_matrix(vectors[start : start + chunk_size]), settings
        )
        chunks.append(
            lists(list_ids[mask].astype(np.int32), sizes_to_offsets(mask.sum(axis=1)))
        )
    return pa.concat_arrays(chunks)


def _assign_vectors(
    graph: CentroidGraph, vectors: np.ndarray, settings: IndexSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each vector to its nearest list, with replicas in other lists whose boundary with that list is close.

    Close means within ``boundary_margin`` times the distance from the boundary to the nearest centroid. Unlike a
    distance ratio, this criterion is independent of the dimension.
    """
    list_ids, distances = (
        result[:, : settings.max_replicas]
        for result in graph.search(vectors, ASSIGNMENT_SEARCH_WIDTH)
    )
    centroids = graph.centroids[list_ids]
    centroid_sq_distances = ((centroids - centroids[:, :1]) ** 2).sum(axis=2)
    return (
        list_ids,
        distances**2 - distances[:, :1] ** 2
        <= settings.boundary_margin * centroid_sq_distances,
    )


def _calibrate_search(
    graph: CentroidGraph, sample: np.ndarray, settings: IndexSettings
) -> tuple[int, float]:
    """Find the search width and distance ratio at which sample queries reach their true neighbours in the sample.

    Each of the two limits gets half of the recall loss that the target allows. Neighbours in the full dataset are
    closer than those in the sample, so they are no harder to reach.
    """
    queries = sample[:CALIBRATION_QUERIES]
    k = min(settings.neighbours, len(sample) - 1)
    if len(graph.centroids) == 1:
        return 1, 1.0
    chunks = np.array_split(queries, len(queries) * len(sample) // CELLS_PER_STEP + 1)
    ground_truth = np.vstack(
        [
            np.argsort(squared_distances(chunk, sample))[:, 1 : k + 1].copy()
            for chunk in chunks
        ]
    )
    list_ids, mask = _assign_vectors(graph, sample[ground_truth.ravel()], settings)
    neighbour_lists = np.where(mask, list_ids, list_ids[:, :1]).reshape(
        len(queries), k, -1
    )

    width = ASSIGNMENT_SEARCH_WIDTH
    query_idx = np.arange(len(queries))[:, None]
    while True:
        probed_lists, distances = graph.search(queries, width)
        ratios = np.full((len(queries), len(graph.centroids)), np.inf)
        ratios[query_idx, probed_lists] = distances / np.maximum(
            distances[:, :1], 1e-100
        )
        required_ratios = ratios[query_idx[:, :, None], neighbour_lists].min(axis=2)
        if np.isfinite(required_ratios).mean() >= (1 + settings.target_recall) / 2:
            return width, max(
                1.0,
                float(
                    np.quantile(
                        required_ratios, settings.target_recall, method="higher"
                    )
                ),
            )
        width *= 2
