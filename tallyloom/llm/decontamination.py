"""Detect benchmark items in documents, tolerating changes in case and punctuation as well as minor edits.

A sliding window of each indexed size is applied to every document. Its SimHash, computed over word bigrams, is looked
up in a multi-index that returns all item fingerprints within a Hamming radius. Item-length passages around each
candidate are then verified by the exact weighted Jaccard similarity between their shingles and the item's.

An item's window size is its length minus one ninth, which a similar passage may lose at one end, rounded down to four
significant bits to limit the number of distinct sizes. Both the first and the last window of the item are indexed, so
an exact copy is always found. Edits to a long item could exceed any useful radius, so long items are indexed by
shorter overlapping windows instead, at least one of which is nearly unchanged in a similar passage.

The benchmark is broadcast to avoid shuffling the document text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    sha2,
    sort_array,
)

from tallyloom.llm.batches import (
    expand_run_lengths,
    lists,
    map_texts,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    to_struct_array,
)
from tallyloom.llm.expressions import (
    column,
    text_of,
    temp_column_name,
    with_struct_fields,
)
from tallyloom.llm.hamming import HammingIndex, SimHashPrefixSums
from tallyloom.llm.words import (
    TokenizedTexts,
    hash_shingles,
    find_segment_indices,
    splitmix64,
)
from tallyloom.operators.joins import LookupTable, attach
from tallyloom.operators.ordering import with_running_total
from tallyloom.operators.reshape import union_all
from tallyloom.runtime import materialize

WINDOWS_PER_TILE = 1 << 14
PASSAGE_CACHE_SIZE = 4096
# Items of at least LONG_ITEM_WORDS words are indexed by windows of PARTIAL_WINDOW_WORDS words with 50% overlap.
LONG_ITEM_WORDS, PARTIAL_WINDOW_WORDS = 64, 32
# Weights are fixed-point integers scaled to this maximum, so that sliding-window sums stay exact.
MAX_SHINGLE_WEIGHT = 1 << 40
# Benchmark words per broadcast, exceeded by at most one item. Each part's index takes about 100 MB per worker.
WORDS_PER_PART = 1_000_000


class MatchSettings(NamedTuple):
    """Matching thresholds. A passage is a candidate if one of its windows is within ``radius`` bits of the item's."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11


class BenchmarkPart(NamedTuple):
    """Benchmark items as concatenated word hashes. Shingles missing from ``weights`` get ``MAX_SHINGLE_WEIGHT``."""

    ids: list
    words: np.ndarray
    offsets: np.ndarray
    weights: dict[int, int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_col: str = "text",
    matches_col: str = "matches",
    part_words: int = WORDS_PER_PART,
) -> DataFrame:
    """Add or replace ``matches_col`` with the ``benchmark`` items (item_id, text) found in each text.

    Each match holds the ``item_id`` and the ``similarity``, ``start`` and ``end`` of the most similar passage, with
    ties going to the earliest. Offsets are zero-based character positions, and ``end`` is exclusive. Words are
    lowercased alphanumeric sequences. Shingles shared by many items, such as a common prompt, are down-weighted.

    An item shorter than a shingle is treated as a single shingle, so it matches wherever its words appear in sequence.
    Null or empty texts and items never match, and an empty benchmark produces no matches. Benchmark items are
    deduplicated, and a null ``item_id`` is reported as null. Texts of any length are searched in full, and duplicate
    rows are preserved. Empty input produces empty output. A benchmark with more than ``part_words`` words is split
    into parts, which gives the same result but takes one pass over the texts per part.
    """
    match_type = f"array<struct<item_id:{dict(benchmark.dtypes)['item_id']},similarity:double,start:int,end:int>>"
    empty_matches = array().cast(match_type)

    def build_match_expr(part: BenchmarkPart) -> Column:
        get_matcher = broadcast_with_worker_cache(
            docs.sparkSession,
            tuple(part),
            lambda fields: BenchmarkMatcher(BenchmarkPart(*fields), settings),
        )
        return map_texts(
            text_col, lambda texts: get_matcher().matches(texts), match_type
        )

    match_exprs = map(
        build_match_expr,
        _split_benchmark(benchmark, settings.shingle_words, part_words),
    )
    first_pass_df = docs.withColumn(
        matches_col, sort_array(next(match_exprs, empty_matches))
    )
    join_key = temp_column_name()
    extra_col = temp_column_name()
    text_hash = sha2(text_of(text_col), 256)
    extra_dfs = [
        materialize(
            docs.select(text_hash.alias(join_key), expr.alias(extra_col)).where(
                F.size(extra_col) > 0
            )
        )
        for expr in match_exprs
    ]
    if not extra_dfs:
        return first_pass_df
    matches_by_hash = LookupTable.of(
        union_all(extra_dfs)
        .groupBy(join_key)
        .agg(flatten(collect_set(extra_col)).alias(extra_col))
    )
    joined_df = matches_by_hash.join(
        first_pass_df.withColumn(join_key, text_hash),
        [join_key],
        sizes_from=docs.select(text_hash.alias(join_key)),
    )
    all_matches = sort_array(
        concat(column(matches_col), coalesce(extra_col, empty_matches))
    )
    return joined_df.withColumn(matches_col, all_matches).drop(join_key, extra_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that match no benchmark item, with all columns unchanged.

    Rows with null or empty text are kept. Long texts are searched in full, and rows are not deduplicated. Empty input
    produces empty output.
    """
    matches_col = temp_column_name()
    return (
        find_contamination(docs, benchmark, settings, text_col, matches_col)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def get_window_size(n_words: int) -> int:
    """Return the window size, in words, for an item of ``n_words`` words."""
    trimmed_size = n_words - n_words // 9
    dropped_bits = max(0, trimmed_size.bit_length() - 4)
    return (
        trimmed_size >> dropped_bits << dropped_bits
        if n_words < LONG_ITEM_WORDS
        else PARTIAL_WINDOW_WORDS
    )


class BenchmarkMatcher:
    """Matches texts against one benchmark part, using a Hamming index per window size."""

    def __init__(self, part: BenchmarkPart, settings: MatchSettings):
        self.part, self.settings = part, settings
        # Cache verification results, since duplicated text produces the same passages repeatedly.
        self.best_passage = lru_cache(PASSAGE_CACHE_SIZE)(self._best_passage)
        windows_by_size = defaultdict(list)
        for item_idx, words in enumerate(np.split(part.words, part.offsets[1:-1])):
            size = get_window_size(len(words))
            window_offsets = np.append(
                np.arange(0, len(words) - size, (size + 1) // 2), len(words) - size
            )
            windows_by_size[size].append(
                (
                    _SlidingWindows(words, size).fingerprints(size)[window_offsets],
                    np.full(len(window_offsets), item_idx),
                    window_offsets,
                )
            )
        self.indexes = {}
        for size, windows in sorted(windows_by_size.items()):
            fingerprints, item_indices, window_offsets = map(
                np.concatenate, zip(*windows)
            )
            self.indexes[size] = (
                HammingIndex(fingerprints, settings.radius),
                item_indices,
                window_offsets,
            )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return ``(item id, similarity, start, end)`` for every item found in each text."""
        words = TokenizedTexts.alphanumeric(texts)
        hashes, best_matches = words.hashes(), {}
        for text_idx, item_idx, span_start, span_end in self._surroundings(
            hashes, words.offsets
        ):
            similarity, start, end = self.best_passage(
                item_idx, hashes[span_start:span_end].tobytes()
            )
            candidate = (similarity, -(span_start + start), span_start + end)
            if candidate > best_matches.get(
                (text_idx, item_idx), (self.settings.min_similarity, -len(hashes))
            ):
                best_matches[text_idx, item_idx] = candidate

        byte_spans = [
            (words.starts[-neg_start], words.ends[end - 1])
            for _, neg_start, end in best_matches.values()
        ]
        char_spans = words.code_points(
            np.array(byte_spans, np.int64).reshape(-1, 2)
        ).tolist()
        result = [[] for _ in range(len(texts))]
        for ((text_idx, item_idx), (similarity, *_)), span in zip(
            best_matches.items(), char_spans
        ):
            result[text_idx].append((self.part.ids[item_idx], similarity, *span))
        return result

    def _surroundings(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text index, item index, start, end)`` word spans covering the passages near each candidate.

        Insertions and deletions shift the best passage away from the position a window suggests, so the spans cover
        every passage within half an item length of it. Spans are aligned to a grid of the item's length, which keeps
        verification linear even for repetitive text with a candidate at every word.
        """
        item_lengths = np.diff(self.part.offsets)
        grid_cells = set()
        for text_indices, item_indices, starts in self._candidates(hashes, offsets):
            max_start = np.maximum(
                offsets[text_indices + 1]
                - offsets[text_indices]
                - item_lengths[item_indices],
                0,
            )
            for direction in (-1, 1):
                cell = (
                    np.clip(
                        starts
                        - offsets[text_indices]
                        + direction * (item_lengths[item_indices] // 2),
                        0,
                        max_start,
                    )
                    // item_lengths[item_indices]
                )
                grid_cells.update(
                    zip(text_indices.tolist(), item_indices.tolist(), cell.tolist())
                )
        for text_idx, item_idx, cell in grid_cells:
            span_start = offsets[text_idx] + cell * item_lengths[item_idx]
            yield text_idx, item_idx, span_start, min(
                span_start + 2 * item_lengths[item_idx] - 1, offsets[text_idx + 1]
            )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, item indices and implied item start positions for all windows within the radius."""
        max_size = max(self.indexes)
        for tile_start in range(0, len(hashes), WINDOWS_PER_TILE):
            windows = _SlidingWindows(
                hashes[tile_start : tile_start + WINDOWS_PER_TILE + max_size], max_size
            )
            for size, (index, item_indices, window_offsets) in self.indexes.items():
                for query_indices, hit_indices in index.search(
                    windows.fingerprints(size)[:WINDOWS_PER_TILE]
                ):
                    text_indices = find_segment_indices(
                        offsets, tile_start + query_indices
                    )
                    in_bounds = (
                        tile_start + query_indices + size <= offsets[text_indices + 1]
                    )
                    yield text_indices[in_bounds], item_indices[hit_indices][
                        in_bounds
                    ], (tile_start + query_indices - window_offsets[hit_indices])[
                        in_bounds
                    ]

        # A text shorter than the window size is treated as a single window.
        text_lengths = np.diff(offsets)
        short_indices = np.flatnonzero(
            (text_lengths >= self.settings.shingle_words) & (text_lengths < max_size)
        )
        short_texts = [
            hashes[offsets[text_idx] : offsets[text_idx + 1]]
            for text_idx in short_indices
        ]
        fingerprints = np.array(
            [
                _SlidingWindows(words, max_size).fingerprints(len(words))[0]
                for words in short_texts
            ],
            np.uint64,
        )
        for size, (index, item_indices, _) in self.indexes.items():
            text_indices = short_indices[text_lengths[short_indices] < size]
            for query_indices, hit_indices in index.search(
                fingerprints[text_lengths[short_indices] < size]
            ):
                yield text_indices[query_indices], item_indices[hit_indices], offsets[
                    text_indices[query_indices]
                ]

    def _best_passage(self, item_idx: int, span_bytes: bytes) -> tuple[float, int, int]:
        """Return the similarity, start and end of the most similar item-length passage in the span.

        Ties go to the earliest passage. A span shorter than the item is scored as a whole.
        """
        item_words = self.part.words[
            self.part.offsets[item_idx] : self.part.offsets[item_idx + 1]
        ]
        span_words = np.frombuffer(span_bytes, "u8")
        shingle_size = min(self.settings.shingle_words, len(item_words))
        passage_len = min(len(item_words), len(span_words))
        unmatched = Counter(hash_shingles(item_words, shingle_size).tolist())
        shingles = hash_shingles(span_words, shingle_size).tolist()
        weights = [
            self.part.weights.get(shingle, MAX_SHINGLE_WEIGHT) for shingle in shingles
        ]
        intersection = 0
        union = sum(
            self.part.weights.get(shingle, MAX_SHINGLE_WEIGHT) * n
            for shingle, n in unmatched.items()
        )
        best = (0.0, 0, passage_len)
        for start, (shingle, weight) in enumerate(
            zip(shingles, weights), shingle_size - passage_len
        ):
            unmatched[shingle] -= 1
            intersection, union = (
                (intersection + weight, union)
                if unmatched[shingle] >= 0
                else (intersection, union + weight)
            )
            if start >= 0:
                best = (
                    (intersection / union, start, start + passage_len)
                    if intersection / union > best[0]
                    else best
                )
                shingle, weight = shingles[start], weights[start]
                intersection, union = (
                    (intersection - weight, union)
                    if unmatched[shingle] >= 0
                    else (intersection, union - weight)
                )
                unmatched[shingle] += 1
        return best


class _SlidingWindows:
    """Sliding-window SimHash over words. Features are bigrams, since an edit changes fewer bigrams than shingles."""

    def __init__(self, words: np.ndarray, max_size: int):
        self.words = words
        self.votes = SimHashPrefixSums(splitmix64(hash_shingles(words, 2)), max_size)

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the SimHash of every window of ``size`` words. Single-word windows use the word's hash."""
        return self.votes.sliding(size - 1) if size > 1 else self.words


def _split_benchmark(
    benchmark: DataFrame, shingle_words: int, part_words: int
) -> Iterator[BenchmarkPart]:
    """Split the benchmark into parts by word count, weighting shingles by inverse item frequency across all parts."""
    if shingle_words < 2:
        raise ValueError("A shingle needs at least two words")

    def hash_items(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.alphanumeric(texts)
        hashes = words.hashes()
        n_shingles = np.maximum(np.diff(words.offsets) - shingle_words + 1, 0)
        text_indices, positions = expand_run_lengths(n_shingles)
        shingles = hash_shingles(hashes, shingle_words)[
            words.offsets[text_indices] + positions
        ]
        return to_struct_array(
            words=lists(hashes.view(np.int64), words.offsets),
            shingles=lists(shingles.view(np.int64), sizes_to_offsets(n_shingles)),
        )

    deduped_df = benchmark.select(column("item_id"), column("text")).distinct()
    hashed_df = with_struct_fields(
        deduped_df,
        map_texts(
            "text", hash_items, "struct<words:array<bigint>,shingles:array<bigint>>"
        ),
    )
    non_empty_df = hashed_df.where("size(words) > 0").selectExpr(
        "item_id", "words", "shingles", "size(words) AS n_words"
    )
    running_total_df = with_running_total(
        non_empty_df, "n_words", ["n_words", "item_id"]
    )
    items_df = running_total_df.withColumn("part", F.expr(f"before DIV {part_words}"))
    n_items, last_part = items_df.agg(F.count("*"), F.max("part")).first()

    shingles_df = items_df.select(
        "part", explode(array_distinct("shingles")).alias("shingle")
    )
    shared_shingles_df = shingles_df.groupBy("shingle").count().where("count > 1")
    for part_id in range(last_part + 1 if n_items else 0):
        part_items = (
            items_df.where(col("part") == part_id).select("item_id", "words").toArrow()
        )
        if len(part_items):
            item_counts = attach(
                shared_shingles_df,
                shingles_df.where(col("part") == part_id).distinct(),
                ["shingle"],
                "left_semi",
            ).collect()
            idf_by_shingle = {
                shingle % 2**64: log(1 + n_items / count) / log(1 + n_items)
                for shingle, count in item_counts
            }
            weights = {
                shingle: round(MAX_SHINGLE_WEIGHT * idf)
                for shingle, idf in idf_by_shingle.items()
            }
            words = part_items["words"].combine_chunks()
            hashes, offsets = words.flatten().to_numpy().view(
                np.uint64
            ), sizes_to_offsets(words.value_lengths().to_numpy())
            yield BenchmarkPart(
                part_items["item_id"].to_pylist(), hashes, offsets, weights
            )
