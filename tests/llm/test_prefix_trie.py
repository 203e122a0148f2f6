"""Tests for the conversation trie and its priority queue against reference implementations. All chat turns are synthetic."""

import heapq
from contextlib import closing
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyloom.llm import prefix_trie
from tallyloom.llm.jobs import conversation_prefixes, prefix_report
from tallyloom.llm.prefix_trie import ShardLimits, build_trie
from tallyloom.llm.spilling_queue import MAX_RUNS, SpillingPriorityQueue
from tests.llm.support import load_sample_rows, reference_prefix_report
from tests.support import create_df, collect_sorted_rows, get_sample_dir

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def generate_branching_conversations():
    rng = Random(5)
    messages = [("user", "hi"), ("user", "héllo"), ("bot", "hi")]
    conversations = {
        997 * i - 9000: rng.choices(messages, [5, 2, 1], k=rng.randrange(9))
        for i in range(90)
    }
    long_conv = [("user", f"turn {i % 7}") for i in range(40)]
    return conversations | {
        1: long_conv,
        2: long_conv[:25] + messages,
        3: long_conv,
        4: long_conv[::-1],
    }


def build_prefix_report(spark, conversations, limits=ShardLimits()):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = create_df(
        spark, "conv_id bigint", [(conv_id,) for conv_id in conversations]
    )
    return prefix_report(
        build_trie(
            create_df(spark, SCHEMA, Random(1).sample(rows, len(rows))),
            ids_df,
            limits=limits,
        )
    )


def test_trie_matches_reference(spark):
    report = build_prefix_report(spark, generate_branching_conversations())
    assert collect_sorted_rows(report) == reference_prefix_report(
        generate_branching_conversations()
    )
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 7 + ["string"]


def test_trie_matches_reference_with_small_shards_spilling_and_skew(spark, large_scale):
    report = build_prefix_report(
        spark,
        generate_branching_conversations(),
        ShardLimits(conversations=6, levels=3, queue_entries=4),
    )
    assert collect_sorted_rows(report) == reference_prefix_report(
        generate_branching_conversations()
    )


def test_sweep_shard_sizes_stay_bounded_for_wide_trie(spark, monkeypatch):
    original_sweep = prefix_trie._sweep
    max_shard_sizes = []

    def spy_sweep(nodes, shard_key, *args):
        max_shard_sizes.append(
            nodes.groupBy(shard_key).count().agg(F.max("count")).first()[0]
        )
        return original_sweep(nodes, shard_key, *args)

    monkeypatch.setattr(prefix_trie, "_sweep", spy_sweep)
    conversations = {
        conv_id: [("user", digit) for digit in f"{conv_id:08b}"]
        for conv_id in range(256)
    }
    report = build_prefix_report(
        spark, conversations, ShardLimits(conversations=8, levels=4)
    )
    assert collect_sorted_rows(report) == reference_prefix_report(conversations)
    assert len(max_shard_sizes) == 2 + 3 and max(max_shard_sizes) <= 8


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "ü" * 1_000_000
    rows = [
        (1, 5, None, "b"),
        (1, None, "a", None),
        (2, -1, "a", ""),
        (2, 0, "", "b"),
        (2, 0, "", "b"),
    ]
    rows += [(3, 0, "a:b", "c"), (4, 0, "a", "b:c"), (None, 0, "a", "lost")]
    rows += [
        (5, 0, "a", long_text),
        (6, 0, "a", long_text),
        (7, 0, "a", long_text + "."),
    ]
    turns = create_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["node", "depth", "digest", "row_no"], lit(1))
    )
    expected = {1: [("a", ""), ("", "b")], 2: [("a", ""), ("", "b"), ("", "b")]}
    expected |= {
        conv_id: [(role, text)] for conv_id, _, role, text in rows[5:] if conv_id
    }
    assert collect_sorted_rows(
        prefix_report(build_trie(turns))
    ) == reference_prefix_report(expected)


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [(1, 0, "u", "x"), (1, 0, "u", "y"), (2, 7, "u", "y"), (2, 7, "u", "x")]
    trie = build_trie(create_df(spark, SCHEMA, rows))
    assert collect_sorted_rows(
        trie.nodes.select("depth", "n_convs", "saved_bytes")
    ) == [(0, 2, 2), (1, 2, 2), (2, 2, 1)]
    assert trie.ends.count() == 2 and trie.ends.select("node").distinct().count() == 1


def test_empty_input_returns_no_nodes(spark):
    assert prefix_report(build_trie(create_df(spark, SCHEMA, []))).count() == 0


def test_job_matches_reference_on_sample_conversations(spark):
    conversations = {}
    for row in sorted(load_sample_rows("conversations"), key=lambda row: row["turn"]):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert collect_sorted_rows(
        conversation_prefixes(spark, get_sample_dir("sf0.001"))
    ) == reference_prefix_report(conversations)


def test_queue_matches_heapq_in_bounded_memory_and_deletes_spill_files(tmp_path):
    rng, heap, peak_file_count = Random(2), [], 0
    with closing(SpillingPriorityQueue(f"file:{tmp_path}", capacity=5)) as queue:
        for _ in range(3000):
            if heap and rng.random() < 0.35:
                assert queue.peek() == queue.pop() == heapq.heappop(heap)
            else:
                entry = (rng.randrange(200), "message")
                queue.push(entry)
                heapq.heappush(heap, entry)
            peak_file_count = max(peak_file_count, len(list(tmp_path.iterdir())))
            assert len(queue.memory) < 5
    assert peak_file_count == MAX_RUNS and not list(tmp_path.iterdir())
