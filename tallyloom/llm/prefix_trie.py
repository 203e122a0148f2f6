"""Build a prefix trie over conversation turns and compute the bytes saved by caching each shared prefix.

Subtree totals are computed with time-forward processing (Chiang et al., 1995). Spark sorts the nodes by descending
depth, and each node pushes its totals onto a priority queue, where they stay until its parent is processed. This runs
first within shards, which are subtrees of bounded size, and then across the shard roots.

The number of shard roots grows with the data, so they are partitioned too. A node's tier is the order of magnitude of
its conversation count, and a region is a connected component of one tier. A region can branch only a bounded number of
times before its counts drop below the tier. Each region's roots are swept independently, and the few tiers in sequence.

Texts are hashed on read, so no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import closing
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    octet_length,
    row_number,
    sha2,
    shiftright,
    sort_array,
    unhex,
)

from tallyloom.llm.expressions import column, text_of
from tallyloom.llm.spilling_queue import SpillingPriorityQueue
from tallyloom.operators.joins import LookupTable, attach, salted_join
from tallyloom.operators.ordering import (
    with_row_numbers,
    with_running_total,
    preceding_sum,
)
from tallyloom.operators.skew import apply_skew_aware
from tallyloom.runtime import (
    collect_metadata,
    materialize,
    new_checkpoint_path,
    releasing_shuffles,
)

TOTALS = ["n_leaves", "saved_bytes"]
# Ids are concatenated in chunks of at most 2**ID_RUN_BITS before hashing.
ID_RUN_BITS = 10
DIGESTS_PER_BATCH = 10_000
MAX_TIERS = 64


class ShardLimits(NamedTuple):
    """Shard size limits. Tier 0 nodes have at most ``conversations`` members; each tier multiplies the cap by that.

    A shard is a connected component of one tier within a depth band of ``levels`` levels. Each priority queue holds up
    to ``queue_entries`` entries in memory.
    """

    conversations: int = 200
    levels: int = 256
    queue_entries: int = 500_000


class PrefixTrie(NamedTuple):
    """A trie with one row per node in ``nodes``; ``ends`` maps each ``conv_id`` to its terminal ``node``.

    Each node has a key (``node``), ``depth``, conversation count (``n_convs``), minimum ``conv_id``, ``n_children``,
    and ``parent`` and ``parent_conv_id``, which are null at the root. ``n_leaves`` and ``saved_bytes`` are totals over
    its subtree, including itself. A node saves the UTF-8 byte length of its text times ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    limits: ShardLimits = ShardLimits(),
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix of (role, text) pairs, rooted at the empty prefix.

    Turns are ordered by ``turn_col``, nulls first, with ties broken by content digest, so input order does not matter.
    ``conversations`` may supply additional ids; those without turns end at the root. Prefixes are identified by 96 bits
    of SHA-256. ``limits`` does not affect the result; queues spill to the shared directory.

    Null roles and texts are treated as empty, and rows with a null id are dropped. A duplicate row counts as another
    turn. Texts and conversations are never truncated. If there are no conversations, the trie has no nodes, not even
    a root. Other columns are ignored.
    """
    role, text = text_of(role_col), text_of(text_col)
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    steps = turns.select(
        column(id_col), column(turn_col), digest, octet_length(text).cast("bigint")
    )
    with releasing_shuffles(turns.sparkSession):
        steps = materialize(steps.toDF("conv_id", "turn", "digest", "n_bytes"))
        conv_ids = steps.select("conv_id")
        start_rows = (
            conv_ids
            if conversations is None
            else conv_ids.union(conversations.select(column(id_col)))
        ).distinct()
        visits = materialize(
            _build_node_visits(
                steps.unionByName(start_rows, allowMissingColumns=True).dropna(
                    subset="conv_id"
                )
            )
        )
        tiered_visits = _with_tiers(visits, limits.conversations)
        nodes = materialize(_aggregate_nodes(tiered_visits, limits.levels))
        parents = nodes.where("n_leaves = 0").select("node", "conv_id", "shard")
        nodes_with_parents = salted_join(
            nodes, parents.toDF("parent", "parent_conv_id", "parent_shard"), ["parent"]
        )
        nodes_with_totals = _with_subtree_totals(
            nodes_with_parents,
            _find_multi_band_regions(tiered_visits, limits.levels),
            limits.queue_entries,
        )

    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    trie_nodes = attach(nodes_with_totals, child_counts, ["node"]).fillna(
        0, "n_children"
    )
    return PrefixTrie(
        trie_nodes.select(
            "node",
            "depth",
            "conv_id",
            "n_convs",
            "parent",
            "parent_conv_id",
            "n_children",
            *TOTALS,
        ),
        visits.where("depth = last_depth").select("conv_id", "node"),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated integer ids ending at each.

    Chunks of nearby ids are concatenated in parallel. Only hashing is sequential, and it holds one chunk at a time.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(node_rows)[1].encode())
            for _, ids in node_rows:
                hasher.update(f",{ids}".encode())
            yield {"node": node, "ends_sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    id_chunks = trie.ends.groupBy(
        "node", shiftright("conv_id", ID_RUN_BITS).alias("run")
    ).agg(joined_ids)
    sorted_chunks = id_chunks.repartition("node").sortWithinPartitions("node", "run")
    node_digests = sorted_chunks.mapInArrow(
        hash_partition, "node binary, ends_sha256 string"
    )
    return attach(trie.nodes, node_digests, ["node"]).fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _build_node_visits(steps: DataFrame) -> DataFrame:
    """Return each conversation's ``node`` and ``parent`` at each ``depth``. The step with a null digest is its start.

    A prefix is identified by the sum of its turn hashes, each salted with its depth. Unlike a chained hash, a sum can
    be computed in slices, so even a very large conversation stays distributed across the cluster.
    """
    order_cols = ["is_turn", "turn", "digest"]
    salted_hash = "sha2(concat_ws(':', row_no, hex(digest)), 256)"
    high, low = (
        f"CAST(conv(substr({salted_hash}, {start}, 12), 16, 10) AS DECIMAL(15))"
        for start in (1, 13)
    )
    weight = expr(f"{high} * {2**48}BD + {low}")

    def windowed_prefix_sums(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("conv_id").orderBy(*order_cols)
        row_count = count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        numbered = df.withColumns(
            {
                "row_no": row_number().over(window).cast("bigint") - 1,
                "n_rows": row_count,
            }
        )
        return numbered.withColumn("weight", weight).withColumn(
            "before", preceding_sum("weight", ["conv_id"], ["row_no"])
        )

    def distributed_prefix_sums(df: DataFrame) -> DataFrame:
        numbered = with_row_numbers(df, order_cols, ["conv_id"]).withColumn(
            "weight", weight
        )
        return with_running_total(numbered, "weight", ["row_no"], ["conv_id"]).drop(
            "total"
        )

    def node_key_sql(depth: str, hash_sum: str) -> str:
        """Return the SQL expression for a 16-byte node key that sorts by descending depth."""
        return f"unhex(lpad(hex({2**32 - 1} - ({depth})), 8, '0') || left(sha2(string({hash_sum}), 256), 24))"

    prefix_sums = apply_skew_aware(
        steps.withColumn("is_turn", col("digest").isNotNull()),
        ["conv_id"],
        windowed_prefix_sums,
        distributed_prefix_sums,
    )
    return prefix_sums.selectExpr(
        "conv_id",
        "row_no AS depth",
        "n_rows - 1 AS last_depth",
        f"{node_key_sql('row_no', 'before + weight')} AS node",
        f"IF(is_turn, {node_key_sql('row_no - 1', 'before')}, NULL) AS parent",
        "coalesce(n_bytes, 0) AS n_bytes",
    )


def _with_tiers(visits: DataFrame, base: int) -> DataFrame:
    """Add ``tier``, the number of powers of ``base`` a node's member count exceeds. It never increases with depth."""
    tier_sql = " + ".join(
        f"int(count > {base**power}L)"
        for power in range(1, MAX_TIERS)
        if base**power < 2**63
    )
    hot_nodes = (
        visits.groupBy("node")
        .count()
        .where(f"count > {base}")
        .selectExpr("node", f"{tier_sql} AS tier")
    )
    return LookupTable.of(hot_nodes).join(visits, ["node"]).fillna(0, "tier")


def _aggregate_nodes(visits: DataFrame, levels: int) -> DataFrame:
    """Aggregate visits into nodes, each with its own contribution to the totals and the root of its ``shard``.

    ``leaves_shard`` flags subtrees that extend beyond their shard. Above tier 0, every subtree is assumed to.
    """
    shard_window = Window.partitionBy("conv_id", "tier", expr(f"depth DIV {levels}"))
    agg_exprs = [
        "min(conv_id) AS conv_id",
        "count(*) AS n_convs",
        "bigint(max(last_depth) = depth) AS n_leaves",
        "(count(*) - 1) * n_bytes AS saved_bytes",
        f"tier > 0 OR max(last_depth) DIV {levels} > depth DIV {levels} AS leaves_shard",
    ]
    sharded_visits = visits.withColumn("shard", F.max("node").over(shard_window))
    grouped = sharded_visits.groupBy(
        "node", "depth", "parent", "shard", "tier", "n_bytes"
    )
    return grouped.agg(*map(expr, agg_exprs)).drop("n_bytes")


def _find_multi_band_regions(visits: DataFrame, levels: int) -> DataFrame:
    """Return the root of each ``region`` visited by a multi-band conversation. Any other region is a single shard."""
    return (
        visits.where(f"last_depth >= {levels}")
        .groupBy("conv_id", "tier")
        .agg(F.max("node").alias("region"))
    )


def _with_subtree_totals(
    nodes: DataFrame, multi_band_regions: DataFrame, queue_entries: int
) -> DataFrame:
    """Replace each node's own totals with its subtree totals.

    After the sweep within shards, only subtrees that extend beyond their shard are incomplete. Completed roots are
    aggregated into their parent shard, so the sweep across a tier's roots only has to process the incomplete ones.
    Finally, each root's totals are propagated from its parent through the incomplete nodes up to the next root.
    """

    def sweep_within_shards(df: DataFrame) -> DataFrame:
        return _sweep(df, "shard", "parent", queue_entries)

    def with_incoming_totals(
        targets: DataFrame, sources: DataFrame, target_col: str
    ) -> DataFrame:
        """Join the summed ``sources`` totals onto ``targets``, keeping the previous totals as ``former_*`` columns."""
        incoming_totals = sources.groupBy(col(target_col).alias("node")).agg(
            *[F.sum(name).alias(name) for name in TOTALS]
        )
        renamed_targets = targets.withColumnsRenamed(
            {name: f"former_{name}" for name in TOTALS}
        )
        return attach(renamed_targets, incoming_totals, ["node"]).fillna(0, TOTALS)

    def add_former_totals(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(f"{name} + former_{name}") for name in TOTALS}
        ).select(*nodes.columns)

    local_totals = materialize(sweep_within_shards(nodes))
    complete = local_totals.where("NOT leaves_shard")
    incomplete = local_totals.where("leaves_shard")
    roots = complete.where("node = shard")
    for (tier,) in sorted(
        collect_metadata(incomplete.select("tier").distinct(), MAX_TIERS, "tiers")
    ):
        tier_roots = add_former_totals(
            with_incoming_totals(
                incomplete.where(f"node = shard AND tier = {tier}"),
                roots,
                "parent_shard",
            )
        )
        roots_with_region = attach(
            tier_roots, multi_band_regions, ["conv_id", "tier"]
        ).withColumn("region", coalesce("region", "node"))
        swept_roots = _sweep(roots_with_region, "region", "parent_shard", queue_entries)
        roots = roots.unionByName(materialize(swept_roots.drop("region")))
    child_shard_totals = with_incoming_totals(incomplete, roots, "parent")
    return complete.unionByName(
        add_former_totals(sweep_within_shards(child_shard_totals))
    )


def _sweep(nodes: DataFrame, top: str, above: str, queue_entries: int) -> DataFrame:
    """Accumulate totals bottom-up along the parent column ``above``, stopping at the root in column ``top``."""
    spill_dir = new_checkpoint_path(nodes.sparkSession, "queues")

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(SpillingPriorityQueue(spill_dir, queue_entries)) as queue:
            for batch in batches:
                totals, columns = [], [
                    batch[name].to_pylist() for name in ["node", "receiver", *TOTALS]
                ]
                for node, receiver, n_leaves, saved_bytes in zip(*columns):
                    while (next_entry := queue.peek()) and next_entry[0] == node:
                        _, child_leaves, child_saved_bytes = queue.pop()
                        n_leaves, saved_bytes = (
                            n_leaves + child_leaves,
                            saved_bytes + child_saved_bytes,
                        )
                    if receiver is not None:
                        queue.push((receiver, n_leaves, saved_bytes))
                    totals.append((n_leaves, saved_bytes))
                for name, values in zip(TOTALS, zip(*totals)):
                    batch = batch.set_column(
                        batch.schema.get_field_index(name),
                        name,
                        pa.array(values, pa.int64()),
                    )
                yield batch

    partitioned = nodes.repartition(top).withColumn(
        "receiver", expr(f"IF(node = {top}, NULL, {above})")
    )
    return (
        partitioned.sortWithinPartitions("node")
        .mapInArrow(sweep_partition, partitioned.schema)
        .drop("receiver")
    )
