"""Key-based upserts on plain Parquet directories."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyloom.operators.joins import LookupTable
from tallyloom.operators.reshape import union_all
from tallyloom.runtime import collect_metadata
from tallyloom.sources import files

_VERSION = "_version"
_DELETED = "_deleted"
_HASH = "_hash"
_BUCKET = "_bucket"
_CHANGE_ID_PATTERN = r"[\w.-]+"
_COMMIT_MARKER_RE = re.compile(
    rf"((\d+)-(full|merged|changes)-(\d+)-[0-9a-f]+-({_CHANGE_ID_PATTERN}))\.done"
)

BUCKETS_SETTING = "spark.tallyloom.keyBuckets"
DEFAULT_BUCKETS = 32
PAGE_ROWS = 500
# A lookup pushes its keys down to the scan only within these limits on key count and table bytes per key. Otherwise
# too few pages would be skipped to justify the larger query plan.
MAX_NAMED_KEYS = 1000
MIN_BYTES_PER_KEY = 32 * 1024


class _Commit(NamedTuple):
    folder: str
    version: int
    kind: str
    buckets: int
    change_id: str


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each upsert writes only its changed rows to a new directory, followed by a commit marker. Readers only see
    committed directories, so an interrupted write leaves the previous version intact. After ``compact_after``
    upserts, the delta directories are compacted into one; the full table is rewritten only once they reach half
    its size. Superseded directories are kept for in-flight readers. A retention policy may delete them, but must
    keep the commit markers, which record the changes already applied.

    Each directory is range-partitioned into ``buckets`` and sorted by key hash, so that ``lookup`` can skip files
    and pages. The first upsert fixes the bucket count, which defaults to ``spark.tallyloom.keyBuckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        compact_after: int = 16,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = table_dir.rstrip("/")
        self.keys = list(keys)
        self.compact_after = compact_after
        self.buckets = buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._commits())

    def has_applied(self, change_id: str) -> bool:
        """Return whether the upsert with this ``change_id`` has been committed."""
        return any(commit.change_id == change_id for commit in self._commits())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        active_commits = self._require_live()
        return self._current(self._scan(active_commits), active_commits)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, reading only the matching buckets or Parquet pages."""
        active_commits = self._require_live()
        df = self._scan(active_commits)
        lookup_keys = LookupTable.of(
            keys_df.select(
                *[col(key).cast(df.schema[key].dataType) for key in self.keys]
            ).distinct()
        )
        hashes_df = lookup_keys.frame.select(self._hash().alias(_HASH))
        n_buckets = active_commits[0].buckets
        keys_per_bucket = dict(
            collect_metadata(
                hashes_df.groupBy(_bucket(n_buckets)).count(), n_buckets, "buckets"
            )
        )
        if (
            0
            < sum(keys_per_bucket.values())
            <= min(
                MAX_NAMED_KEYS,
                files.size(self.spark, active_commits[0].folder) / MIN_BYTES_PER_KEY,
            )
        ):
            df = df.where(
                _build_hash_filter(
                    [
                        row[_HASH]
                        for row in collect_metadata(hashes_df, MAX_NAMED_KEYS, "keys")
                    ]
                )
            )
        return self._current(
            lookup_keys.join(
                df.where(col(_BUCKET).isin(list(keys_per_bucket))),
                self.keys,
                "left_semi",
            ),
            active_commits,
        )

    def upsert(
        self, changes_df: DataFrame, change_id: str, deleted: Column | None = None
    ) -> bool:
        """Insert or replace one row per key, or delete the key where ``deleted`` is true.

        Idempotent: returns False without writing if ``change_id`` has already been applied.
        """
        if not re.fullmatch(_CHANGE_ID_PATTERN, change_id):
            raise ValueError(
                f"A change id may hold letters, digits, '_', '.' and '-' only: {change_id!r}"
            )
        commits = self._commits()
        if any(commit.change_id == change_id for commit in commits):
            return False
        version, buckets = (
            (commits[-1].version + 1, commits[-1].buckets)
            if commits
            else (0, self.buckets)
        )
        is_deleted = lit(False) if deleted is None else deleted.eqNullSafe(True)
        df = changes_df.withColumns(
            {_VERSION: lit(version), _DELETED: is_deleted, _HASH: self._hash()}
        )
        kind, df = self._compact(
            _get_active_commits(commits), df.withColumn(_BUCKET, _bucket(buckets))
        )
        commit_dir = f"{self.folder}/{version:010d}-{kind}-{buckets}-{uuid.uuid4().hex[:8]}-{change_id}"
        sorted_df = (
            df.hint("rebalance", _BUCKET) if buckets > 1 else df
        ).sortWithinPartitions(_BUCKET, _HASH)
        sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(
            _BUCKET
        ).parquet(commit_dir)
        files.write_json(
            self.spark, f"{commit_dir}/_schema.json", df.schema.jsonValue()
        )
        files.write_json(self.spark, f"{commit_dir}.done", True)
        return True

    def _compact(
        self, active_commits: Sequence[_Commit], changes_df: DataFrame
    ) -> tuple[str, DataFrame]:
        """Return the kind and rows of the next commit, compacting earlier commits into it when due."""
        if len(active_commits) <= self.compact_after:
            return "changes" if active_commits else "full", changes_df
        base_size, *delta_sizes = (
            files.size(self.spark, commit.folder) for commit in active_commits
        )
        if 0 < 2 * sum(delta_sizes) < base_size:
            return "merged", self._newest(
                self._scan(active_commits[1:]).unionByName(changes_df)
            )
        return "full", self._newest(
            self._scan(active_commits).unionByName(changes_df)
        ).where(~col(_DELETED))

    def _commits(self) -> list[_Commit]:
        markers = filter(
            None,
            map(_COMMIT_MARKER_RE.fullmatch, files.list_names(self.spark, self.folder)),
        )
        return [
            _Commit(f"{self.folder}/{m[1]}", int(m[2]), m[3], int(m[4]), m[5])
            for m in markers
        ]

    def _require_live(self) -> list[_Commit]:
        active_commits = _get_active_commits(self._commits())
        if not active_commits:
            raise FileNotFoundError(f"No table has been stored in {self.folder}")
        return active_commits

    def _hash(self) -> Column:
        return shiftrightunsigned(xxhash64(*self.keys), 32)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{commits[-1].folder}/_schema.json")
        )
        return union_all(
            self.spark.read.schema(schema).parquet(commit.folder) for commit in commits
        )

    def _current(self, df: DataFrame, active_commits: Sequence[_Commit]) -> DataFrame:
        latest_df = self._newest(df) if len(active_commits) > 1 else df
        return latest_df.where(~col(_DELETED)).drop(_VERSION, _DELETED, _HASH, _BUCKET)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
        )
        return df.withColumn("_age", version_rank).where("_age = 1").drop("_age")


def _bucket(buckets: int) -> Column:
    return shiftright(col(_HASH) * buckets, 32)


def _build_hash_filter(hashes: Sequence[int]) -> str:
    """Build a balanced OR tree of equality predicates on the key hash.

    Parquet can skip pages for each equality, whereas an IN list is pushed down only as a min/max range.
    """
    mid = len(hashes) // 2
    return (
        f"({_build_hash_filter(hashes[:mid])} OR {_build_hash_filter(hashes[mid:])})"
        if mid
        else f"{_HASH} = {hashes[0]}L"
    )


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits to merge on read: the last full commit, the last merged one after it, and later changes."""
    active_commits: list[_Commit] = []
    for commit in commits:
        active_commits = [
            *{"full": [], "merged": active_commits[:1], "changes": active_commits}[
                commit.kind
            ],
            commit,
        ]
    return active_commits
