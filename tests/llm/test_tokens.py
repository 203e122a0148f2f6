"""Tests for BPE encoding, decoding and token counting against the reference tokenizer libraries."""

import json
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyloom.llm import bpe, token_counts
from tallyloom.llm.jobs import bpe_round_trip, token_count_report
from tallyloom.llm.merge_tree import MergeTable
from tallyloom.llm.pre_tokens import WordCache, tokenizer_file
from tallyloom.llm.token_counts import (
    SLOTS_PER_ENTRY,
    TokenCounter,
    WordTokenizer,
    build_table,
    count_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_sample_texts,
)
from tests.support import (
    create_df,
    measure_job_metrics,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_dir,
)

WORD_BPE, BYTE_BPE, PIECES = map(
    tokenizer_file, ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
)
MERGES = [(0, 0, 2), (0, 1, 3), (2, 2, 4), (1, 2, 5), (3, 3, 6), (1, 1, 7), (4, 3, 8)]
# Synthetic text fragments, deliberately jumbled.
FRAGMENTS = [
    *"    \n\t\xa0\u2003\u3000\x85▁'.1éÉΣİ\u0301字😀ā",
    "the",
    "ing",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<s>",
    "\r",
]
RANDOM_TEXTS = [
    "".join(Random(seed).choices(FRAGMENTS, k=seed % 30)) for seed in range(3000)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *RANDOM_TEXTS,
    "Some words, over and over again. " * 20_000,
    "a" * 50_000,
]


def merge_by_scanning(word):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(MERGES)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], MERGES[rank][2], *word[pos + 2 :]]
    return word


def reference_token_ids(path, texts):
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=70), min_size=1, max_size=10),
    st.sampled_from([1, 3, 12]),
)
def test_merge_applies_leftmost_lowest_rank_pair_for_any_batch_size(words, copies):
    words = words * copies
    tokens, offsets = MergeTable(MERGES, 9).merge(
        np.array(sum(words, []), int), np.array(list(map(len, words)))
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(merge_by_scanning, words)
    )


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_tokenizer(spark, path):
    docs = documents(spark, TEXTS).withColumns({"token_ids": lit(0), "decoded": lit(0)})
    result = bpe.decode(bpe.encode(docs, path), path).toArrow().sort_by("doc_id")
    ids = reference_token_ids(path, TEXTS)
    assert result["token_ids"].to_pylist() == ids
    assert result["decoded"].to_pylist() == Tokenizer.from_file(path).decode_batch(
        ids, skip_special_tokens=False
    )
    assert path == WORD_BPE or result["decoded"].to_pylist() == [
        text or "" for text in TEXTS
    ]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    ids_df = create_df(
        spark,
        "doc_id int, token_ids array<int>",
        [(0, None), (1, [64, None, -5, 10**6, 65]), (2, [127])],
    )
    assert collect_by_doc_id(bpe.decode(ids_df, BYTE_BPE), "decoded") == [
        "",
        "ab",
        "\ufffd",
    ]


def test_encode_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(BYTE_BPE).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), str(tmp_path / "random.json"))


@pytest.mark.parametrize(
    ("path", "table_slots"),
    [(PIECES, 1 << 18), (PIECES, 3), (WORD_BPE, 999), (BYTE_BPE, 999)],
)
def test_token_counts_match_reference_for_any_lookup_table_size(
    spark, path, table_slots
):
    counts_df = count_tokens(
        documents(spark, TEXTS).withColumn("n_tokens", lit("")),
        path,
        table_slots=table_slots,
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == list(
        map(len, reference_token_ids(path, TEXTS))
    )


@pytest.mark.parametrize("table_slots", [8, 99])
def test_lookup_table_is_built_from_all_documents(spark, monkeypatch, table_slots):
    captured_pre_tokens = []

    def spy_build_table(pre_tokens, lengths, n_slots):
        captured_pre_tokens.extend(pre_tokens)
        return build_table(pre_tokens, lengths, n_slots)

    monkeypatch.setattr(token_counts, "build_table", spy_build_table)
    text = when(col("id") < 4, "early early spread").otherwise("late late spread")
    count_tokens(
        spark.range(10, numPartitions=10).select(text.alias("text")),
        PIECES,
        table_slots=table_slots,
    )
    assert (
        captured_pre_tokens
        == [" late", " spread", " early"][: table_slots // SLOTS_PER_ENTRY]
    )


def test_each_task_shuffles_one_small_summary_regardless_of_pre_token_count(spark):
    docs = spark.range(100_000, numPartitions=4).selectExpr(
        "concat('often w', id) AS text"
    )
    _, metrics = measure_job_metrics(
        spark, lambda: count_tokens(docs, PIECES, table_slots=400).toArrow()
    )
    assert metrics.shuffled_rows == 4 and metrics.shuffled_bytes < 4 * 3000


def test_round_trip_handles_edge_case_texts_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    docs = documents(spark, texts).withColumns(
        {"packed_ids": lit(0), "decoded": lit(0)}
    )
    result = bpe.round_trip(docs, BYTE_BPE)
    assert collect_by_doc_id(result, "packed_ids") == [
        np.array(ids, "<u4").tobytes() for ids in reference_token_ids(BYTE_BPE, texts)
    ]
    assert collect_by_doc_id(result, "decoded") == [text or "" for text in texts]
    assert bpe.round_trip(docs.limit(0), BYTE_BPE).count() == 0


def test_only_lookup_table_misses_are_cached():
    table = build_table([" fourteenletter", " the"], [100, 10], 1024)
    counter = TokenCounter(WordTokenizer(False, Path(PIECES).read_bytes()), table)
    assert (
        counter.count(pa.array(["the a fourteenletter", "fourteenletters"]))[0].as_py()
        == 111
    )
    assert counter.cache.entries.keys() == {" a", " fourteenletters"}


def test_cache_respects_size_limit():
    cache = WordCache(lambda missing: list(map(len, missing)), pa.int64(), size=3)
    words = ["a" * n for n in range(9)]
    assert (
        cache.lookup(pa.array(words * 2)).to_pylist() == list(range(9)) * 2
        and len(cache.entries) <= 3
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_yields_no_tokens(spark, texts):
    docs = documents(spark, texts)
    assert collect_by_doc_id(count_tokens(docs, PIECES), "n_tokens") == [0] * len(texts)
    assert collect_by_doc_id(
        bpe.decode(bpe.encode(docs, WORD_BPE), WORD_BPE), "decoded"
    ) == [""] * len(texts)


def test_round_trip_job_matches_reference_digests(spark):
    report = bpe_round_trip(spark, get_sample_dir("sf0.001"))
    tokenizer = Tokenizer.from_file(WORD_BPE)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, ids in enumerate(reference_token_ids(WORD_BPE, load_sample_texts()))
        for decoded in [tokenizer.decode(ids, skip_special_tokens=False)]
    ]
    assert (
        "Exchange" not in get_physical_plan(report)
        and collect_sorted_rows(report) == expected
    )


def test_token_count_job_matches_reference_counts(spark):
    report = token_count_report(spark, get_sample_dir("sf0.01"))
    texts = load_sample_texts("sf0.01")
    counts = list(map(len, reference_token_ids(PIECES, texts)))
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in enumerate(counts)
    ]
    assert (
        "Exchange" not in get_physical_plan(report)
        and collect_sorted_rows(report) == expected
        and max(counts) > 4096
    )
