"""Test source divergence against Python and SQL reference implementations."""

import re
from collections import Counter, defaultdict
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyloom.llm import divergence
from tallyloom.llm.count_trees import CountForest
from tallyloom.llm.divergence import compute_source_divergence
from tallyloom.llm.divergence_sql import SOURCE_DIVERGENCE_SQL
from tallyloom.llm.jobs import source_divergence
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import (
    assert_tables_equal,
    create_df,
    collect_sorted_rows,
    get_sample_dir,
)

SCHEMA = "lang string, source string, text string"


def reference_divergence(rows, top_terms=200, factor=1):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    result = []
    for lang, source, text in rows:
        terms = [
            t.encode().lower().decode()
            for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        counts[lang or ""][source or ""].update(
            {term: n * factor for term, n in Counter(terms).items()}
        )
        doc_freq[lang or ""].update(set(terms))

    def smoothed_distribution(term_counts, vocabulary):
        total = sum(term_counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocabulary
        }

    for lang, source_counts in counts.items():
        vocabulary = [term for term, n in doc_freq[lang].items() if n >= 3]
        overall = smoothed_distribution(
            sum(source_counts.values(), Counter()), vocabulary
        )
        by_source = {
            source: smoothed_distribution(term_counts, vocabulary)
            for source, term_counts in source_counts.items()
        }
        for source, p in by_source.items():
            pairs = {
                s: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for s, q in by_source.items()
                if s != source
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in overall.items()
                if source_counts[source][t] and p[t] > q
            }
            for part, scores, limit in [
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ]:
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(result)


def generate_rows():
    rng = Random(3)
    sources = [None, "", "é", "z", "😀", "￿", "hot", "hot", "hot"]
    words = ["".join(rng.choices("abcDé", k=rng.randint(1, 4))) for _ in range(150)]
    rows = [
        ("en", rng.choice(sources), " ".join(rng.choices(words, k=40)))
        for _ in range(60)
    ]
    rows += [
        (lang, rng.choice(sources), text)
        for text in EDGE_CASE_TEXTS
        for lang in (None, "", None)
    ]
    rows += [
        ("en", "silent", "123"),
        ("xx", "a", "rare"),
        ("xx", "b", None),
        *[("alone", "a", "one two two")] * 3,
    ]
    return [*rows, ("en", "z", "a_b-c " * 500_000 + words[0])]


def test_divergence_matches_reference_on_edge_cases(spark):
    docs_df = create_df(spark, SCHEMA, generate_rows()).withColumns(
        dict.fromkeys(["term", "n", "rank"], lit("mine"))
    )
    assert collect_sorted_rows(
        compute_source_divergence(docs_df)
    ) == reference_divergence(generate_rows())


def test_small_segment_and_tile_sizes_do_not_change_results(
    spark, large_scale, monkeypatch
):
    monkeypatch.setattr(divergence, "PENDING_TALLIES", 50)
    docs_df = create_df(spark, SCHEMA, generate_rows()).toDF("a.b", "term", "lang")
    column_kwargs = {"lang_col": "a.b", "source_col": "term", "text_col": "lang"}
    result_df = compute_source_divergence(
        docs_df, top_terms=4, segment_terms=7, tile_sources=3, **column_kwargs
    )
    assert collect_sorted_rows(result_df) == reference_divergence(
        generate_rows(), top_terms=4
    )


def test_distributions_stay_exact_with_counts_in_the_trillions(spark, monkeypatch):
    original_fn = divergence._kept_counts
    factor = 10**12 + 1
    rows = generate_rows()[:60]
    scaled_columns = {name: col(name) * factor for name in ("n", "lang_n")}
    monkeypatch.setattr(
        divergence,
        "_kept_counts",
        lambda *args: original_fn(*args).withColumns(scaled_columns),
    )
    assert collect_sorted_rows(
        compute_source_divergence(create_df(spark, SCHEMA, rows))
    ) == reference_divergence(rows, factor=factor)


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergence(create_df(spark, SCHEMA, [])).count() == 0


@pytest.mark.parametrize("n_terms", [1, 2, 1000, 4096])
def test_count_forest_deduplicates_subtrees_and_evaluates_each_pair_once(n_terms):
    counts = np.stack(
        [
            np.resize(pattern, n_terms)
            for pattern in ([0, 1, 0, 5], [2, 0], [0, 1, 0, 5])
        ]
    )
    forest, evaluated_pairs = CountForest(counts), []

    def leaf_distance(left, right):
        evaluated_pairs.extend(zip(left, right))
        return np.abs(forest.leaves[left] - forest.leaves[right])

    assert forest.total(0, 1, leaf_distance) == np.abs(counts[0] - counts[1]).sum()
    assert (
        len(evaluated_pairs) == len(set(evaluated_pairs)) <= 4
        and forest.roots[0] == forest.roots[2] != forest.roots[1]
    )
    assert all(children.shape[1] <= 5 for children in forest.levels)


def test_report_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{get_sample_dir('sf0.01')}/documents.parquet'"
        )
        expected = connection.sql(SOURCE_DIVERGENCE_SQL).to_arrow_table()
    assert_tables_equal(source_divergence(spark, get_sample_dir("sf0.01")), expected)
