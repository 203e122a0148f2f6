"""Latent semantic analysis (LSA): TF-IDF vectors projected onto the top singular vectors of a sample.

Terms include word shape and repetition features as well as the words themselves, which separates all-caps text,
markup, menus and repetitive text from prose with the same vocabulary. Feature hashing avoids storing a vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.batches import (
    to_binary_array,
    expand_run_lengths,
    sizes_to_offsets,
    to_bytes_and_offsets,
)
from tallyloom.llm.tree_merge import tree_aggregate
from tallyloom.llm.words import TokenizedTexts, hash_shingles, splitmix64

# Words hash into the first three quarters of the term space so that they cannot collide with style features.
N_TERMS, WORD_TERMS = 4096, 3072
ROWS_PER_BLOCK = 128
POWER_STEPS, SPARE_AXES = 3, 8
PACKED_COUNT_DTYPE = np.dtype([("term", "<u2"), ("count", "<u4")])

LOWER, UPPER, DIGIT, STOP, SYMBOL = 1, 2, 4, 8, 16
BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
BYTE_CLASSES[list(b" \t\n\v\f\r")] = 0
BYTE_CLASSES[list(b".,;:")] = STOP
BYTE_CLASSES[ord("0") : ord("9") + 1] = DIGIT
BYTE_CLASSES[ord("A") : ord("Z") + 1] = UPPER
BYTE_CLASSES[ord("a") : ord("z") + 1] = BYTE_CLASSES[0x80:] = LOWER


class LatentSpace(NamedTuple):
    """A fitted LSA model: per-term inverse document frequency (``rarity``) and orthonormal ``axes`` as columns."""

    rarity: np.ndarray
    axes: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Embed each row of term counts as a unit vector, or the zero vector if it is orthogonal to the space."""
        return _l2_normalize(compute_tfidf(counts, self.rarity) @ self.axes)


def fit_latent_space(sample_df: DataFrame, dimensions: int) -> LatentSpace:
    """Fit a truncated SVD on a materialised ``pack_counts`` column by subspace iteration, one Spark pass per step."""

    def sum_over_blocks(
        block_fn: Callable[[np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        def iter_partial_sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            return (
                block_fn(unpack_counts(block)).ravel()
                for block in iter_row_blocks(batch[0])
            )

        return tree_aggregate(sample_df, iter_partial_sums, np.add, np.zeros(size))

    idf = 1 + np.log(
        (1 + sample_df.count())
        / (1 + sum_over_blocks(lambda counts: (counts > 0).sum(axis=0), N_TERMS))
    )

    def multiply_by_gram_matrix(basis: np.ndarray) -> np.ndarray:
        def multiply_block(counts: np.ndarray) -> np.ndarray:
            tfidf = compute_tfidf(counts, idf)
            return tfidf.T @ (tfidf @ basis)

        return sum_over_blocks(multiply_block, basis.size).reshape(basis.shape)

    sketch = np.random.default_rng(0).standard_normal(
        (N_TERMS, dimensions + SPARE_AXES)
    )
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_by_gram_matrix(basis)
    axes, singular_values, _ = np.linalg.svd(sketch, full_matrices=False)
    return LatentSpace(
        idf, axes[:, : min(dimensions, np.count_nonzero(singular_values > 1e-9))].copy()
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return ``N_TERMS`` counts per text. Each word contributes its hash and shape, ending and repetition features."""
    words = TokenizedTexts.between_blanks(texts)
    (doc_idx, position), hashes = (
        expand_run_lengths(np.diff(words.offsets)),
        words.hashes(),
    )
    char_classes = np.bitwise_or.reduceat(
        BYTE_CLASSES.take(to_bytes_and_offsets(texts)[0]), words.starts - doc_idx
    )
    word_shape = char_classes + 32 * np.frexp(words.ends - words.starts)[1]
    last_byte = words.data[words.ends - 1]
    ending = np.where(BYTE_CLASSES.take(last_byte) >= STOP, last_byte, 0) + 256 * (
        words.data[words.ends] == 0x0A
    )

    repeats_previous = (hashes == np.roll(hashes, 1)) & (position >= 1)
    trigram_ends = np.flatnonzero(position >= 2)
    trigram_keys = splitmix64(hash_shingles(hashes, 3)[trigram_ends - 2]) + doc_idx[
        trigram_ends
    ].astype(np.uint64)
    trigram_ids = pa.array(trigram_keys).dictionary_encode().indices.to_numpy()
    repetition = repeats_previous.astype(np.int64)
    repetition[trigram_ends] += 2 * (
        np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0
    )

    styles = [
        splitmix64((4 * code + i).astype(np.uint64))
        for i, code in enumerate([word_shape, ending, repetition])
    ]
    terms = np.stack(
        [
            hashes % WORD_TERMS,
            *[WORD_TERMS + style % (N_TERMS - WORD_TERMS) for style in styles],
        ]
    )
    flat_idx = terms.view(np.int64) + doc_idx * N_TERMS
    return np.bincount(flat_idx.ravel(), minlength=len(texts) * N_TERMS).reshape(
        -1, N_TERMS
    )


def compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequency, L2-normalising each row to remove the effect of text length."""
    return _l2_normalize(np.sqrt(counts) * idf)


def pack_counts(counts: np.ndarray) -> pa.Array:
    """Serialise the non-zero counts of each row into one binary value."""
    rows, terms = np.nonzero(counts)
    entries = np.rec.fromarrays([terms, counts[rows, terms]], dtype=PACKED_COUNT_DTYPE)
    return to_binary_array(
        entries.view(np.uint8),
        sizes_to_offsets(np.count_nonzero(counts, axis=1))
        * PACKED_COUNT_DTYPE.itemsize,
    )


def unpack_counts(packed: pa.Array) -> np.ndarray:
    """Deserialise the output of ``pack_counts`` into a dense count matrix."""
    data, offsets = to_bytes_and_offsets(packed)
    entries = data.view(PACKED_COUNT_DTYPE)
    counts = np.zeros((len(packed), N_TERMS), np.int64)
    counts[
        expand_run_lengths(np.diff(offsets) // PACKED_COUNT_DTYPE.itemsize)[0],
        entries["term"],
    ] = entries["count"]
    return counts


def iter_row_blocks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield blocks of rows small enough that their dense count matrix takes only a few megabytes."""
    return (
        values[start : start + ROWS_PER_BLOCK]
        for start in range(0, len(values), ROWS_PER_BLOCK)
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.where(norms > 1e-9, norms, np.inf)[:, None]
