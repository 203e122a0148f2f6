"""Tests for SimHash near-duplicate grouping against reference fingerprints and an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tallyloom.llm.golay import explode_lsh_keys, build_correction_table
from tallyloom.llm.jobs import simhash_groups
from tallyloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    blank_separated,
    collect_by_doc_id,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import create_df, collect_sorted_rows, get_sample_dir


def reference_simhash(text, shingle_size=3):
    words = blank_separated(text)
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = (
            component_ids
            if low == high
            else [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
        )
    return component_ids


def find_near_duplicate_pairs(simhashes, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(range(len(simhashes)), 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance
    ]


def fingerprints(spark, simhashes):
    return create_df(
        spark,
        "fingerprint bigint",
        [(simhash - (simhash >> 63 << 64),) for simhash in simhashes],
    )


def test_golay_decoding_yields_one_or_six_codewords():
    sizes = [len(corrections) for corrections in build_correction_table()]
    assert (sizes.count(1), sizes.count(6)) == (277, 1771)


@pytest.mark.parametrize("base", [0, Random(4).getrandbits(64)])
def test_fingerprints_within_hamming_distance_three_share_lsh_key(spark, base):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(4)
        for bits in combinations(range(64), n_bits)
    ]
    base_keys = [
        row.key for row in explode_lsh_keys(fingerprints(spark, [base])).collect()
    ]
    keys_df = explode_lsh_keys(
        fingerprints(spark, [base ^ mask for mask in flip_masks])
    )
    assert keys_df.where(col("key").isin(base_keys)).select(
        "fingerprint"
    ).distinct().count() == len(flip_masks)


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 2048), (3, 24), (1, 2048)])
def test_edges_yield_same_components_as_all_pairs_even_with_split_buckets(
    spark, configure, distance, max_bucket
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng = Random(5)
    centre = rng.getrandbits(64)
    flippable_bits = rng.sample(range(64), 30)
    simhashes = list(
        {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(7)))
            for _ in range(500)
        }
    )
    edges = (
        build_fingerprint_edges(fingerprints(spark, simhashes), distance, max_bucket)
        .distinct()
        .collect()
    )
    expected = reference_connected_components(
        len(simhashes), find_near_duplicate_pairs(simhashes, distance)
    )
    assert (
        reference_connected_components(
            len(simhashes),
            [[simhashes.index(node % 2**64) for node in edge] for edge in edges],
        )
        == expected
    )
    assert 1 < len(set(expected)) < len(simhashes)


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, length):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(6), 200_000)]
    actual = collect_by_doc_id(
        documents(spark, texts).withColumn("bits", fingerprint("text", length)), "bits"
    )
    assert [simhash % 2**64 for simhash in actual] == [
        reference_simhash(text, length) for text in texts
    ]


def test_groups_near_duplicates_transitively(spark):
    rng = Random(7)
    words = generate_text(rng, 900).split()
    texts = [generate_text(rng, 900)]
    for _ in range(150):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.insert(rng.randrange(len(texts) + 1), " ".join(words))
    simhashes = [reference_simhash(text) for text in texts]
    component_ids = reference_connected_components(
        len(simhashes), find_near_duplicate_pairs(simhashes)
    )
    assert (
        collect_by_doc_id(
            find_near_duplicate_groups(documents(spark, texts)), "component_id"
        )
        == component_ids
    )
    assert 1 < len(set(component_ids)) < len(set(simhashes))


def test_deduplication_keeps_one_row_per_group(spark, any_scale):
    rows = [
        (5, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (None, "a b c"),
        (8, None),
        (9, " "),
        (7, "other words here"),
    ]
    rows += [(doc_id, "a b c") for doc_id in range(10, 30)]
    docs = create_df(spark, "doc_id bigint, text string", rows).withColumn(
        "fingerprint", lit("mine")
    )
    expected = [(None, "a b c"), (2, "A  b c"), (7, "other words here"), (8, None)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, "mine") for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark):
    simhashes = [reference_simhash(text) for text in load_sample_texts("sf0.01")]
    component_ids = reference_connected_components(
        len(simhashes), find_near_duplicate_pairs(simhashes)
    )
    expected = [
        (doc_id, f"{simhash:016x}", component_ids[doc_id])
        for doc_id, simhash in enumerate(simhashes)
    ]
    assert (
        collect_sorted_rows(simhash_groups(spark, get_sample_dir("sf0.01"))) == expected
    )
