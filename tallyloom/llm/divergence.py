"""Measure term distribution divergence between sources of the same language, using exact integer arithmetic.

Each language's terms are hash-partitioned into segments of bounded size, and its sources are grouped into tiles. A task
handles one segment for a pair of tiles, storing their counts as hash-consed segment trees and comparing the trees
pairwise. Spark then sums the results across segments. Task size is therefore independent of the corpus size, the
vocabulary size, the number of sources and the size of any one source.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, row_number

from tallyloom.llm.batches import (
    to_binary_array,
    expand_run_lengths,
    sizes_to_offsets,
    slice_by_bytes,
)
from tallyloom.llm.count_trees import CountForest
from tallyloom.llm.expressions import text_of
from tallyloom.llm.words import TokenizedTexts
from tallyloom.operators.joins import LookupTable, attach
from tallyloom.operators.ordering import with_row_numbers
from tallyloom.runtime import releasing_shuffles
from tallyloom.sources.outputs import Outputs

# Fixed-point scale: smoothed term frequencies are expressed in parts per billion.
PARTS = 10**9
SEGMENT_TERMS = 1 << 14
TILE_SOURCES = 32
SLICE_BYTES = 2 << 20
# Number of partial count rows a task buffers and pre-aggregates before the shuffle.
PENDING_TALLIES = 1 << 20
TALLY_KEYS = ["lang", "source", "term"]
TASK_KEYS = ["lang", "segment", "low_tile", "high_tile"]
PAIR_SUMS = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "item": pa.string(),
        "value": pa.int64(),
    }
)


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    segment_terms: int = SEGMENT_TERMS,
    tile_sources: int = TILE_SOURCES,
) -> DataFrame:
    """Compute chi-square distances between the sources of each language, and each source's most distinctive terms.

    Terms are sequences of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is the V terms
    that occur in at least ``min_documents`` of its documents. Given N occurrences of vocabulary terms in a source or
    language, a term's smoothed frequency there is ``1 + floor(10^9 (count + 1) / (N + V))``. A source frequency p
    contributes ``floor((p - q)^2 / q)`` to the distance from a reference frequency q.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is 'pair', the item is
    another source and the value is the distance from it, summed over the vocabulary. Where ``part`` is 'term', the
    items are the ``top_terms`` highest-contributing terms that are overrepresented in the source relative to its
    language. Ranks start at 1 in descending order of value, with ties broken by the item's byte order.

    Null texts, languages and sources are treated as empty strings. Sources with no vocabulary terms are still
    compared, and a language with an empty vocabulary has distances of 0. Texts of any length are counted in full, and
    duplicate rows are counted each time. Empty input produces empty output. Other columns are ignored, and segment and
    tile sizes do not affect the result.
    """
    texts = docs.select(*map(text_of, [lang_col, source_col, text_col])).toDF(
        "lang", "source", "text"
    )
    counts = _kept_counts(texts, min_documents)
    source_totals = LookupTable.of(_compute_source_totals(texts, counts))
    counts_with_totals = source_totals.join(counts, ["lang", "source"], "inner")

    rank = (
        row_number()
        .over(Window.partitionBy("lang", "source").orderBy(desc("value"), "item"))
        .alias("rank")
    )

    def rank_items(part: str, df: DataFrame) -> DataFrame:
        return df.select(
            "lang", "source", lit(part).alias("part"), "item", "value", rank
        )

    pairs_df = rank_items(
        "pair",
        _compute_pairwise_distances(
            source_totals.frame, counts_with_totals, segment_terms, tile_sources
        ),
    )
    return pairs_df.union(
        rank_items("term", _find_overrepresented_terms(counts_with_totals)).where(
            col("rank") <= top_terms
        )
    )


def _kept_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Materialize vocabulary term counts by source: ``n`` within the source and ``lang_n`` across the language."""
    partial_counts = texts.mapInArrow(
        _count_terms_in_batches,
        "lang string, source string, term string, n bigint, n_docs bigint",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_docs")]
    counts = (
        partial_counts.repartition("lang", "term").groupBy(*TALLY_KEYS).agg(*sum_exprs)
    )
    term_window = Window.partitionBy("term", "lang")
    totals = counts.withColumns(
        {
            "lang_n": F.sum("n").over(term_window),
            "n_docs": F.sum("n_docs").over(term_window),
        }
    )
    with releasing_shuffles(texts.sparkSession):
        return Outputs(texts.sparkSession).store(
            "counts", totals.where(f"n_docs >= {min_documents}").drop("n_docs")
        )


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(partial_counts).group_by(
            TALLY_KEYS, use_threads=False
        )
        sums = grouped.aggregate([("n", "sum"), ("n_docs", "sum")]).select(
            [*TALLY_KEYS, "n_sum", "n_docs_sum"]
        )
        return sums.rename_columns(partial_counts[0].column_names).to_batches(1 << 16)

    pending = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            pending.append(_count_terms(batch[row_slice]))
            if sum(map(len, pending)) >= PENDING_TALLIES:
                yield from merge_counts(pending)
                pending = []
    if pending:
        yield from merge_counts(pending)


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Compute each term's occurrence count and document frequency, grouped by language and source."""
    words = TokenizedTexts.letters(docs["text"])
    spans = to_binary_array(
        words.data,
        np.append(np.column_stack([words.starts, words.ends]), len(words.data)),
    )
    terms = spans.take(2 * np.arange(len(words.starts))).dictionary_encode()
    lang_ids, source_ids = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in TALLY_KEYS[:2]
    )
    group_ids = lang_ids * len(docs) + source_ids
    doc_order = np.argsort(group_ids)

    # Sort by term, group and document, so each run of equal keys represents one term in one document.
    doc_ranks = np.argsort(doc_order)[expand_run_lengths(np.diff(words.offsets))[0]]
    keys = np.sort(terms.indices.to_numpy().astype(np.int64) * len(docs) + doc_ranks)
    term_ids = keys // len(docs)
    doc_ids = doc_order[keys % len(docs)]
    run_starts = np.flatnonzero(
        (np.diff(term_ids, prepend=-1) != 0)
        | (np.diff(group_ids[doc_ids], prepend=-1) != 0)
    )
    run_offsets = np.append(run_starts, len(keys))
    return pa.table(
        {
            "lang": docs["lang"].take(doc_ids[run_starts]),
            "source": docs["source"].take(doc_ids[run_starts]),
            "term": terms.dictionary.cast(pa.string()).take(term_ids[run_starts]),
            "n": np.diff(run_offsets),
            "n_docs": np.diff(
                sizes_to_offsets(np.diff(keys, prepend=-1) != 0)[run_offsets]
            ),
        }
    )


def _compute_source_totals(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each source's index within its language, with the N + V denominators for the source and the language."""
    source_totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    lang_totals = counts.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), count_distinct("term").alias("n_terms")
    )
    sources = attach(
        texts.select("lang", "source").distinct(), source_totals, ["lang", "source"]
    )
    joined_df = (
        LookupTable.of(lang_totals)
        .join(with_row_numbers(sources, ["source"], ["lang"]), ["lang"])
        .fillna(0)
    )
    return joined_df.selectExpr(
        "lang",
        "source",
        "row_no AS source_no",
        "n_rows AS n_sources",
        "n_terms",
        "total + n_terms AS scale",
        "lang_total + n_terms AS lang_scale",
    )


def _find_overrepresented_terms(counts: DataFrame) -> DataFrame:
    def build_freq_expr(count_col: str, scale_col: str) -> str:
        decimal_fallback = (
            f"CAST({count_col} + 1 AS DECIMAL(20)) * {PARTS} DIV {scale_col}"
        )
        return f"1 + coalesce(try_multiply({count_col} + 1, {PARTS}L) DIV {scale_col}, {decimal_fallback})"

    freqs_df = counts.selectExpr(
        "*",
        f"{build_freq_expr('n', 'scale')} AS p",
        f"{build_freq_expr('lang_n', 'lang_scale')} AS q",
    )
    return freqs_df.where("p > q").selectExpr(
        "lang", "source", "term AS item", "(p - q) * (p - q) DIV q AS value"
    )


def _compute_pairwise_distances(
    groups: DataFrame, counts: DataFrame, segment_terms: int, tile_sources: int
) -> DataFrame:
    def replicate_to_tasks(
        df: DataFrame, segment_expr: str, *columns: str
    ) -> DataFrame:
        tile_expr = f"source_no DIV {tile_sources}"
        all_tiles_expr = f"sequence(0L, (n_sources - 1) DIV {tile_sources})"
        replicated_df = df.selectExpr("*", f"{segment_expr} AS segment").selectExpr(
            "*", f"explode({all_tiles_expr}) AS partner"
        )
        keys = [
            "lang",
            "segment",
            f"least({tile_expr}, partner)",
            f"greatest({tile_expr}, partner)",
        ]
        return replicated_df.selectExpr(*keys, "source_no", *columns).toDF(
            *TASK_KEYS, "source_no", *columns
        )

    def compare_sources(sources: pa.Table, leaves: pa.Table) -> pa.Table:
        return _compute_segment_distances(
            sources.sort_by("source_no"), leaves, tile_sources
        )

    last_segment_expr = f"n_terms DIV {segment_terms}"
    sources = replicate_to_tasks(
        groups,
        f"explode(sequence(0L, {last_segment_expr}))",
        "source",
        "scale",
        "n_terms",
    )
    leaves = replicate_to_tasks(
        counts, f"pmod(xxhash64(term), {last_segment_expr} + 1)", "term", "n", "lang_n"
    )
    cogrouped = sources.groupBy(*TASK_KEYS).cogroup(leaves.groupBy(*TASK_KEYS))
    partial_sums = cogrouped.applyInArrow(
        compare_sources, "lang string, source string, item string, value bigint"
    )
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _compute_segment_distances(
    sources: pa.Table, leaves: pa.Table, tile_sources: int
) -> pa.Table:
    """Compute one segment's partial distances, in both directions, for source pairs across two tiles or within one."""
    terms = leaves["term"].combine_chunks().dictionary_encode()
    term_codes = terms.indices.to_numpy()
    lang_counts = np.zeros(len(terms.dictionary), np.int64)
    lang_counts[term_codes] = leaves["lang_n"].to_numpy()
    # Assign ids by frequency so rare terms are adjacent and their repeated count patterns share subtrees.
    term_ids = np.argsort(np.argsort(lang_counts, kind="stable"))
    counts = np.zeros((len(sources), len(term_ids)), np.int64)
    counts[
        pc.index_in(leaves["source_no"], sources["source_no"]).to_numpy(),
        term_ids[term_codes],
    ] = leaves["n"].to_numpy()
    forest = CountForest(counts)
    source_rows = sources.to_pylist()

    # Use Python integers to avoid overflow. Padding leaves have frequency 1 in every source, so they contribute 0.
    smoothed = (np.append(forest.leaves, 0) + 1).astype(object)
    absent_leaf = np.array([len(forest.leaves)])
    freqs = [
        (1 + PARTS * np.minimum(smoothed, row["scale"]) // max(row["scale"], 1)).astype(
            np.int64
        )
        for row in source_rows
    ]
    # Terms absent from both tiles never reach a task. To account for them, segment 0 counts the whole vocabulary as
    # absent, and every segment subtracts the terms it received.
    n_absent = (
        source_rows[0]["n_terms"] if source_rows[0]["segment"] == 0 else 0
    ) - len(term_ids)

    def compute_distances(idx_a: int, idx_b: int) -> np.ndarray:
        def compute_chi_square(
            leaves_a: np.ndarray, leaves_b: np.ndarray
        ) -> np.ndarray:
            p = freqs[idx_a][leaves_a]
            q = freqs[idx_b][leaves_b]
            return np.square(p - q)[:, None] // np.column_stack([q, p])

        return (
            forest.total(idx_a, idx_b, compute_chi_square)
            + n_absent * compute_chi_square(absent_leaf, absent_leaf)[0]
        )

    rows = []
    for (idx_a, a), (idx_b, b) in combinations(enumerate(source_rows), 2):
        if (a["source_no"] // tile_sources, b["source_no"] // tile_sources) == (
            a["low_tile"],
            a["high_tile"],
        ):
            a_to_b, b_to_a = compute_distances(idx_a, idx_b)
            rows += [
                {**a, "item": b["source"], "value": a_to_b},
                {**b, "item": a["source"], "value": b_to_a},
            ]
    return pa.Table.from_pylist(rows, PAIR_SUMS)
