"""The in-memory part of the vector index: a nearest-neighbor graph over the centroids of balanced clusters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SPLIT_ITERATIONS = 8
NUM_NEAREST_LINKS = 16
# Limits the size of the visited mask and distance arrays allocated for each batch of vectors.
CELLS_PER_STEP = 1 << 21


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of ``n_clusters`` equal-sized clusters, using recursive proportional 2-means splits."""
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(points.shape[1])
    for _ in range(SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = [(left, n_clusters // 2), (right, n_clusters - n_clusters // 2)]
    return np.vstack([fit_balanced_centroids(*half, rng) for half in halves])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows via a matrix product. Rounding error grows with the norms."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


class CentroidGraph(NamedTuple):
    """Fixed-degree graph over ``centroids``, where ``links`` holds each centroid's neighbor indices."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        """Link each centroid to its nearest neighbors, with skip links at offsets 1, 2, 4, ... for connectivity."""
        n_centroids = len(centroids)
        skip_offsets = 1 << np.arange((n_centroids - 1).bit_length())
        degree = min(NUM_NEAREST_LINKS + len(skip_offsets) + 1, n_centroids)
        links = []
        for rows in np.array_split(
            np.arange(n_centroids), n_centroids * n_centroids // CELLS_PER_STEP + 1
        ):
            distances = squared_distances(centroids[rows], centroids)
            np.put_along_axis(
                distances, (rows[:, None] + skip_offsets) % n_centroids, -1, axis=1
            )
            links.append(
                np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy()
            )
        return cls(centroids, np.vstack(links))

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and distances of the top ``beam_width`` centroids from a best-first search, nearest first."""
        cells_per_vector = max(
            len(self.centroids), self.links.shape[1] * vectors.shape[1]
        )
        batches = np.array_split(
            vectors, len(vectors) * cells_per_vector // CELLS_PER_STEP + 1
        )
        indices, sq_dists = zip(
            *(
                self._search(batch, min(beam_width, len(self.centroids)))
                for batch in batches
            )
        )
        return np.vstack(indices), np.sqrt(np.vstack(sq_dists))

    def _search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        entry_points = np.arange(beam_width) * len(self.centroids) // beam_width
        sq_dists = squared_distances(vectors, self.centroids[entry_points])
        beam = entry_points[np.argsort(sq_dists, axis=1, kind="stable")]
        sq_dists = np.sort(sq_dists, axis=1)
        expanded = np.zeros(beam.shape, bool)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, entry_points] = True
        while beam_width < len(self.centroids) and len(
            active_rows := np.flatnonzero(~expanded.all(axis=1))
        ):
            best_unexpanded = expanded[active_rows].argmin(axis=1)
            expanded[active_rows, best_unexpanded] = True
            neighbors = self.links[beam[active_rows, best_unexpanded]]
            row_idx, link_idx = np.nonzero(~visited[active_rows[:, None], neighbors])
            visited[active_rows[:, None], neighbors] = True
            diffs = (
                vectors[active_rows[row_idx]]
                - self.centroids[neighbors[row_idx, link_idx]]
            )
            neighbor_sq_dists = np.full(neighbors.shape, np.inf)
            neighbor_sq_dists[row_idx, link_idx] = np.einsum("ij,ij->i", diffs, diffs)

            nearest = np.argsort(
                np.hstack([sq_dists[active_rows], neighbor_sq_dists]),
                axis=1,
                kind="stable",
            )[:, :beam_width]
            for current, candidates in (
                (beam, neighbors),
                (sq_dists, neighbor_sq_dists),
                (expanded, np.zeros(neighbors.shape, bool)),
            ):
                current[active_rows] = np.take_along_axis(
                    np.hstack([current[active_rows], candidates]), nearest, axis=1
                )
        return beam, sq_dists
