"""Test benchmark matching against a brute-force sliding-window reference, using synthetic benchmark items."""

import re
from collections import Counter
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyloom.llm.decontamination import (
    LONG_ITEM_WORDS,
    BenchmarkPart,
    BenchmarkMatcher,
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from tallyloom.llm.hamming import HammingIndex, SimHashPrefixSums
from tallyloom.llm.jobs import contamination_report
from tallyloom.llm.words import TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_sample_rows,
    load_sample_texts,
)
from tests.support import create_df, get_physical_plan, get_sample_dir


def benchmark(spark, rows):
    return create_df(spark, "item_id bigint, text string", list(rows))


def shingles(words):
    return Counter(zip(*[words[shift:] for shift in range(5)]))


def reference_similarities(text, items):
    items, words = [item.split() for item in items], re.findall(r"\w+", text.lower())
    doc_freq = Counter(shingle for item in items for shingle in shingles(item))

    def idf_weight(counts):
        return sum(
            n * log(1 + len(items) / max(doc_freq[shingle], 1))
            for shingle, n in counts.items()
        )

    def max_similarity(item):
        windows = [
            shingles(words[start : start + len(item)])
            for start in range(max(len(words) - len(item), 0) + 1)
        ]
        return max(
            idf_weight(window & shingles(item)) / idf_weight(window | shingles(item))
            for window in windows
        )

    return {
        item_id: max_similarity(item)
        for item_id, item in enumerate(items)
        if shingles(item) & shingles(words)
    }


@pytest.mark.parametrize("size", [1, 14, 255, 256, 700])
def test_sliding_simhash_matches_bitwise_majority(size):
    features = np.random.default_rng(0).integers(
        2**64, size=1000, dtype=np.uint64
    ) | np.uint64(0xFF)
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majority_bits = (
        2 * np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        > size
    )
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(row)) for row in majority_bits
    ]
    assert SimHashPrefixSums(features, size).sliding(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = Random(1)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(200)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(14)))
        for _ in range(4000)
    ]
    probes = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    actual = {
        tuple(pair)
        for pairs in HammingIndex(fingerprints, radius).search(probes)
        for pair in zip(*pairs)
    }
    assert actual == set(
        map(
            tuple,
            np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius),
        )
    )


def test_exact_and_near_duplicates_match_reference_regardless_of_benchmark_partitioning(
    spark,
):
    rng, texts = Random(2), []
    items = [
        "answer the following question in one word " + generate_text(rng, size)
        for size in range(3, 100, 4)
    ]
    for item in items:
        words = item.split()
        words[rng.randrange(len(words))] = "edited"
        for passage in (
            item.upper().replace(" ", ",\n"),
            " ".join(words),
            " ".join(words[: len(words) // 2]),
        ):
            texts.append(
                f"{generate_text(rng, rng.randrange(20))} {passage} {generate_text(rng, rng.randrange(20))}"
            )
        texts.append(item.rsplit(" ", 2)[0])
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, enumerate(items))
    matches = collect_by_doc_id(find_contamination(docs_df, benchmark_df), "matches")
    actual = {
        (doc_id, match["item_id"]): match["similarity"]
        for doc_id, doc_matches in enumerate(matches)
        for match in doc_matches
    }
    reference = {
        (doc_id, item): s
        for doc_id, text in enumerate(texts)
        for item, s in reference_similarities(text, items).items()
    }
    expected = {
        pair: similarity for pair, similarity in reference.items() if similarity >= 0.8
    }
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})
    assert {
        pair for pair, similarity in expected.items() if similarity == 1
    } <= actual.keys()
    assert actual.keys() == expected.keys() and 0.95 * len(expected) > 2 * len(items)
    assert (
        collect_by_doc_id(
            find_contamination(docs_df, benchmark_df, part_words=600), "matches"
        )
        == matches
    )


def compute_similarities(spark, texts, items, settings=MatchSettings()):
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, enumerate(items)), settings
    )
    return [
        {match["item_id"]: match["similarity"] for match in doc_matches}
        for doc_matches in collect_by_doc_id(result_df, "matches")
    ]


@pytest.mark.parametrize("edit", ["end", "middle", "scattered", "inserted"])
def test_near_duplicate_recall_at_threshold_across_item_lengths(spark, edit):
    rng = Random(5)
    texts = []
    sizes = (22, 40, 59, 63, 64, 96, 128, 256, 512)
    items = [generate_text(rng, size) for size in sizes for _ in range(100)]
    # Edit each item as much as the 0.8 similarity threshold allows.
    for words in map(str.split, items):
        edit_budget = (len(words) - 4) // 9
        if edit == "end" or edit_budget < 6:
            words[-edit_budget:] = (
                generate_text(rng, edit_budget).replace("w", "x").split()
            )
        elif edit == "middle":
            words[20 : 16 + edit_budget] = (
                generate_text(rng, edit_budget - 4).replace("w", "x").split()
            )
        else:
            for position in range(20, 45 * (edit_budget // 5), 45):
                words[position : position + (edit == "scattered")] = ["edited"]
        texts.append(
            " ".join(
                rng.choice(
                    [words, [generate_text(rng, 30), *words, generate_text(rng, 30)]]
                )
            )
        )
    hits = [
        list(similarities) == [item_id]
        for item_id, similarities in enumerate(
            compute_similarities(spark, texts, items)
        )
    ]
    recalls = dict(zip(sizes, np.reshape(hits, (len(sizes), -1)).mean(axis=1)))
    assert all(
        recall >= (1 if size >= LONG_ITEM_WORDS else 0.9)
        for size, recall in recalls.items()
    ), recalls


def test_matches_come_only_from_hamming_search(monkeypatch):
    item = pa.array([generate_text(Random(7), 40)])
    part = BenchmarkPart(
        [0], TokenizedTexts.alphanumeric(item).hashes(), np.array([0, 40]), {}
    )
    assert BenchmarkMatcher(part, MatchSettings()).matches(item) != [[]]
    monkeypatch.setattr(HammingIndex, "search", lambda index, probes: [])
    assert BenchmarkMatcher(part, MatchSettings()).matches(item) == [[]]


def test_item_shorter_than_shingle_requires_full_match(spark):
    items = ["Zugzwang", "blue moon", "one two three four"]
    texts = [
        "zugzwang!",
        "once in a BLUE, moon",
        "blue",
        "moon blue",
        "one two three",
        "0 one two three four zugzwang",
    ]
    assert compute_similarities(spark, texts, items) == [
        {0: 1},
        {1: 1},
        {},
        {},
        {},
        {0: 1, 2: 1},
    ]


@pytest.mark.parametrize("min_similarity", [0.31, 0.79, 1.0])
def test_repetitive_texts_match_reference_at_max_radius(spark, min_similarity):
    rng, texts = Random(6), []
    items = [
        generate_text(rng, rng.randrange(5, 60), rng.choice([1, 2, 3, 50]))
        for _ in range(12)
    ]
    # Build near-duplicates of the items with random edits, padding and repetition.
    for words in map(str.split, items * 5):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = generate_text(
            rng, rng.randrange(3), 2
        ).split()
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.choice([0, 20]), 2),
                    *words * rng.choice([1, 2]),
                ]
            )
        )
    reference = [reference_similarities(text, items) for text in texts]
    expected = [
        {
            item: value
            for item, value in similarities.items()
            if value >= min_similarity - 1e-12
        }
        for similarities in reference
    ]
    actual = compute_similarities(
        spark, texts, items, MatchSettings(min_similarity=min_similarity, radius=64)
    )
    assert actual == list(map(pytest.approx, expected)) and any(expected)


def test_handles_edge_case_texts_and_items(spark):
    item = "één twee drie vier vijf zes"
    long_item = generate_text(Random(3), 600)
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (2, None), (3, ""), (4, "?!"), (None, long_item)]
    )
    filler = generate_text(Random(4), 250_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "één twee drie",
        "vier vijf zes",
        f"É: {item}. {item}",
        f"{filler} {long_item}",
    ]
    docs_df = documents(spark, texts).withColumn("matches", lit("mine"))
    *clean_matches, repeated_matches, long_matches = collect_by_doc_id(
        find_contamination(docs_df, benchmark_df), "matches"
    )
    assert not any(clean_matches) and repeated_matches == [
        {"item_id": 1, "similarity": 1, "start": 3, "end": 3 + len(item)}
    ]
    assert long_matches == [
        {
            "item_id": None,
            "similarity": 1,
            "start": len(filler) + 1,
            "end": len(texts[-1]),
        }
    ]
    assert collect_by_doc_id(drop_contaminated(docs_df, benchmark_df), "matches") == [
        "mine"
    ] * len(clean_matches)


def test_empty_inputs_produce_no_matches(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    benchmark_df = benchmark(spark, [(1, "a b c d e f")])
    for texts in ([], [None], ["one"]):
        assert collect_by_doc_id(
            find_contamination(documents(spark, texts), benchmark_df), "matches"
        ) == [[]] * len(texts)


def test_report_flags_contaminated_documents_without_shuffle(spark):
    report_df = contamination_report(spark, get_sample_dir("sf0.01"))
    items = load_sample_rows("benchmark", "sf0.01")
    expected = [
        any(item["text"] in text for item in items)
        for text in load_sample_texts("sf0.01")
    ]
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and collect_by_doc_id(report_df, "contaminated") == expected
        and any(expected)
    )
