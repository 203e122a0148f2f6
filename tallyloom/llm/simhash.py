"""SimHash near-duplicate detection: texts are linked when their 64-bit fingerprints have a small Hamming distance.

Fingerprints are deduplicated first, so exact copies add no cost. Distinct ones are bucketed by Golay LSH keys and
verified by exact Hamming distance. Each bucket emits a spanning forest of its edges rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
)
from xxhash import xxh64_intdigest

from tallyloom.llm.batches import expand_run_lengths, map_texts, sizes_to_offsets
from tallyloom.llm.expressions import column
from tallyloom.llm.golay import MAX_DISTANCE, explode_lsh_keys
from tallyloom.llm.words import TokenizedTexts
from tallyloom.operators.graphs import connected_components, local_connected_components
from tallyloom.operators.joins import LookupTable, attach
from tallyloom.operators.reshape import union_all
from tallyloom.runtime import materialize

SEED = 42
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
# At 100 TB of text, about 700 unrelated fingerprints collide on each key.
MAX_BUCKET_SIZE = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, bigint ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and blank texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved. Rows with a
    null id are linked too but never supply the component id, which is null if all ids in the component are. Other
    columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    fingerprinted = docs.select(
        column(id_col).alias("doc"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    doc_fingerprints = materialize(fingerprinted)
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc").alias("least"), count("*").alias("n_rows")
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("id", "fingerprint")
    members = materialize(
        attach(components, distinct_fingerprints, ["fingerprint"], "inner")
    )
    component_ids = LookupTable.of(
        members.groupBy("component").agg(F.min("least").alias("least"))
    )

    # Only fingerprints with an edge or an exact duplicate need a lookup; every other row is its own component.
    matched_fingerprints = union_all(
        [
            component_ids.join(members.drop("least"), ["component"]),
            distinct_fingerprints.where("n_rows > 1"),
        ]
    )
    labelled_docs = LookupTable.of(
        matched_fingerprints.groupBy("fingerprint").agg(F.min("least").alias("least"))
    ).join(doc_fingerprints, ["fingerprint"])
    return labelled_docs.select(
        col("doc").alias(id_col),
        "fingerprint",
        coalesce("least", "doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, with all columns unchanged.

    Null and blank texts form one group. Exact duplicate rows are reduced to one. Rows with a null id cannot be
    identified as duplicates and are kept, as are all distinct texts under a group's representative id. Texts are never
    truncated, and empty input produces empty output.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    ).toDF("doc", "bits", "leader")
    id_stats = groups.groupBy("doc").agg(
        bool_or(col("doc") == col("leader")).alias("leads"), count("*").alias("n")
    )
    duplicate_ids = materialize(id_stats.where("NOT leads OR n > 1"))

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        joined = LookupTable.of(ids.select(col("doc").alias(id_col))).join(
            docs, [id_col], how
        )
        return joined.select(*map(column, docs.columns))

    unique_docs = filter_docs(duplicate_ids, "left_anti")
    repeated_leader_ids = duplicate_ids.where("leads")
    return (
        unique_docs
        if repeated_leader_ids.isEmpty()
        else unique_docs.union(
            filter_docs(repeated_leader_ids, "left_semi").dropDuplicates(
                [id_col, text_col]
            )
        )
    )


def fingerprint(text_col: str, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a bigint: the bits that are set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces, or all the words of a shorter text. Every occurrence of a shingle is counted.
    """
    return map_texts(text_col, partial(_compute_fingerprints, shingle_words), "bigint")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``(id, partner_id)`` edges giving the same components as all fingerprint pairs within ``max_distance``.

    Fingerprints must be distinct. No task compares more than ``max_bucket`` of them pairwise; larger buckets are split
    without losing matches.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket < 1 << MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and max_bucket at least {1 << MAX_DISTANCE}"
        )
    keyed = explode_lsh_keys(fingerprints).withColumn("free", lit(-1).cast("bigint"))
    bounded_buckets = []
    while True:
        oversized_keys = LookupTable.of(
            keyed.groupBy("key").count().where(col("count") > max_bucket).select("key")
        )
        if oversized_keys.frame.isEmpty():
            break
        bounded_buckets.append(oversized_keys.join(keyed, ["key"], "left_anti"))
        keyed = _split_oversized_buckets(
            materialize(
                oversized_keys.join(keyed, ["key"], "left_semi")
                .select("fingerprint", "free")
                .distinct()
            )
        )
    buckets = (
        union_all([*bounded_buckets, keyed])
        .select("key", "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return buckets.mapInArrow(
        partial(_build_bucket_edges, max_distance), "id bigint, partner_id bigint"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.between_blanks(texts)
    lengths = words.ends - words.starts + 1
    byte_offsets = sizes_to_offsets(lengths)
    normalized = words.data[
        np.arange(byte_offsets[-1])
        + np.repeat(words.starts - byte_offsets[:-1], lengths)
    ]
    normalized[byte_offsets[1:] - 1] = 0x20

    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx, shingle_idx = expand_run_lengths(n_shingles)
    first_word = words.offsets[text_idx] + shingle_idx
    spans = zip(
        memoryview(byte_offsets[first_word]),
        memoryview(
            byte_offsets[first_word + np.minimum(n_words, shingle_words)[text_idx]] - 1
        ),
    )
    buffer = normalized.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], SEED) for start, end in spans),
        "<u8",
        len(first_word),
    )

    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        bit_counts = (
            np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ BYTE_TO_BITS
        )
        majority_bits.append(2 * bit_counts > n_shingles[:, None])
    return pa.array(
        np.packbits(np.hstack(majority_bits), bitorder="little").view("<i8")
    )


def _split_oversized_buckets(oversized_buckets: DataFrame) -> DataFrame:
    """Assign finer-grained keys to fingerprints that match outside their ``free`` bits.

    The free bits are split round-robin into four bands. Near duplicates match on at least one whole band, which becomes
    part of their key. Each split fixes more bits, so after a few splits too few are free to overflow a bucket.
    """
    n_bands = MAX_DISTANCE + 1
    free_bits = expr(
        "filter(transform(sequence(0, 63), place -> free & shiftleft(1L, place)), bit -> bit != 0)"
    )

    def clear_band(band: int) -> Column:
        band_bits = F.filter("bits", lambda _, idx: idx % n_bands == band)
        return aggregate(band_bits, "free", lambda mask, bit: mask.bitwiseXOR(bit))

    free_masks = explode(array(*map(clear_band, range(n_bands))))
    sub_buckets = oversized_buckets.withColumn("bits", free_bits).select(
        "fingerprint", free_masks.alias("free")
    )
    return sub_buckets.selectExpr(
        "xxhash64(free, fingerprint & ~free) AS key", "fingerprint", "free"
    )


def _build_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by key. A batch's last bucket is buffered, since the next batch may continue it."""
    keys = np.zeros(0, np.int64)
    fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.append(keys, batch["key"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_bucket_start = np.searchsorted(keys, keys[-1])
        yield _build_spanning_edges(
            keys[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        keys = keys[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _build_spanning_edges(keys, fingerprints, max_distance)


def _build_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    bits = fingerprints.view(np.uint64)
    row_idx = np.arange(len(keys))
    offset = 1
    bucket_ends = np.searchsorted(keys, keys, "right")
    pairs = [np.zeros((2, 0), np.int64)]
    while len(row_idx := row_idx[row_idx + offset < bucket_ends[row_idx]]):
        match_idx = row_idx[
            np.bitwise_count(bits[row_idx] ^ bits[row_idx + offset]) <= max_distance
        ]
        pairs.append(np.stack([match_idx, match_idx + offset]))
        offset += 1
    roots = local_connected_components(len(keys), *np.hstack(pairs))
    is_non_root = roots != np.arange(len(keys))
    return pa.record_batch(
        {
            "id": fingerprints[is_non_root],
            "partner_id": fingerprints[roots[is_non_root]],
        }
    )
