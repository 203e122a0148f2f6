"""Parquet directories bucketed and sorted by a key, so that downstream joins on that key avoid a shuffle.

Spark only reads bucketing metadata from a catalog, so each directory is registered as an external table in the session
catalog whenever it is written or read. The catalog entry does not need to outlive the session.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.functions.names import quote, quote_all
from tallyloom.sources import files


class BucketSpec(NamedTuple):
    """Table layout with ``number`` buckets on ``key`` within each ``partition_by`` partition."""

    key: str
    number: int
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, path: str, mode: str) -> None:
        """Write ``df`` as a bucketed table. Partition it by the key first, or each task writes a file per bucket."""
        spark = df.sparkSession
        table_name = self._table_name(df.sparkSession, path, df.schema)
        # A stale catalog entry may point to a deleted directory. Dropping an external table does not delete files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        writer = (
            df.write.partitionBy(*self.partition_by)
            .bucketBy(self.number, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(
            table_name, "parquet", mode, path=files.absolute(spark, path)
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory written by any session."""
        table_name = self._table_name(spark, path, schema)
        if not spark.catalog.tableExists(table_name):
            column_defs = ", ".join(
                f"{quote(field.name)} {field.dataType.simpleString()}"
                for field in schema
            )
            partition_clause = (
                f"PARTITIONED BY ({', '.join(quote_all(self.partition_by))})"
                if self.partition_by
                else ""
            )
            bucket_clause = f"CLUSTERED BY ({quote(self.key)}) SORTED BY ({quote(self.key)}) INTO {self.number} BUCKETS"
            ddl = f"CREATE TABLE IF NOT EXISTS {table_name} ({column_defs}) USING parquet {partition_clause} {bucket_clause} LOCATION :path"
            spark.sql(ddl, {"path": files.absolute(spark, path)})
        if self.partition_by:
            spark.catalog.recoverPartitions(table_name)
        spark.catalog.refreshTable(table_name)
        return spark.table(table_name)

    def _table_name(self, spark: SparkSession, path: str, schema: StructType) -> str:
        layout = [
            files.qualify_path(spark, path).rstrip("/"),
            self.key,
            self.number,
            *self.partition_by,
            schema.json(),
        ]
        return f"tallyloom_{hashlib.sha256(repr(layout).encode()).hexdigest()[:24]}"
