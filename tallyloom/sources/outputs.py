"""Manage the output directory that holds a job's tables and report."""

from __future__ import annotations

import hashlib
import json
import logging
import threading
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.runtime import (
    run_concurrently,
    new_checkpoint_path,
    get_shuffle_partitions,
)
from tallyloom.sources import files
from tallyloom.sources.buckets import BucketSpec
from tallyloom.sources.csv_files import CsvLines, read_csv, write_csv, write_csv_lines

log = logging.getLogger("tallyloom")
_REPORT_LOCK = threading.Lock()


class Outputs:
    """A job's output directory. Defaults to a new directory under the shared checkpoint directory.

    Tables follow the input naming convention, so one job's output directory can be another's input directory.
    Each table's schema is recorded under ``_schemas``. An existing table is overwritten only if it has a recorded
    schema; any other data at its path causes the write to fail.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            output_dir.rstrip("/")
            if output_dir
            else new_checkpoint_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.folder}/{name}"

    def path_for(self, name: str, cache_key: Any) -> str:
        """Return a path under ``name`` derived from a hash of ``cache_key``, which must be JSON-serializable."""
        digest = hashlib.sha256(
            json.dumps(cache_key, sort_keys=True).encode()
        ).hexdigest()
        return self.path(f"{name}/{digest[:16]}")

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Write ``NAME.parquet`` and return the saved table. ``bucket_by`` creates one bucket per shuffle partition."""
        filename, spark = f"{name}.parquet", self.spark
        mode = self._claim(filename, df)
        bucket_spec = bucket_by and BucketSpec(
            bucket_by, get_shuffle_partitions(spark), partition_by
        )
        files.write_json(spark, self._record(f"{filename}.buckets"), bucket_spec)
        if bucket_spec:
            bucket_spec.write(df, self.path(filename), mode)
        else:
            df.write.mode(mode).partitionBy(*partition_by).parquet(self.path(filename))
        return self.load(name)

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently with ``store``."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(self.store, *item) for item in tables.items()]
                ),
            )
        )

    def load(self, name: str) -> DataFrame:
        """Read a table written by ``store`` in this run or an earlier one."""
        filename = f"{name}.parquet"
        if bucket_spec := files.read_json(
            self.spark, self._record(f"{filename}.buckets")
        ):
            return BucketSpec(*bucket_spec).read(
                self.spark, self.path(filename), self._schema(filename)
            )
        return self.spark.read.schema(self._schema(filename)).parquet(
            self.path(filename)
        )

    def export(self, name: str, df: DataFrame) -> None:
        """Write ``NAME.csv`` with a header."""
        write_csv(df, self.path(f"{name}.csv"), self._claim(f"{name}.csv", df))

    def export_lines(self, name: str, table: CsvLines) -> None:
        """Write ``NAME.csv`` with a header from a table too wide for a Spark schema. Read it back with ``read_csv``."""
        write_csv_lines(
            table,
            self.path(f"{name}.csv"),
            self._claim(f"{name}.csv", table.rows.select()),
        )

    def load_export(self, name: str) -> DataFrame:
        """Read a table written by ``export`` in this run or an earlier one, using its original schema."""
        return read_csv(
            self.spark, self.path(f"{name}.csv"), self._schema(f"{name}.csv")
        )

    def deliver(self, name: str, df: DataFrame) -> DataFrame:
        """Export a table to CSV and return a DataFrame that reads the exported files."""
        self.export(name, df)
        return self.load_export(name)

    def report(self, **metrics: Any) -> None:
        """Log counts, scores or timings and merge them into ``report.json``, which may hold other jobs' metrics."""
        for name, value in metrics.items():
            log.info("%s: %s", name, value)
        with _REPORT_LOCK:
            existing_metrics = (
                files.read_json(self.spark, self.path("report.json")) or {}
            )
            files.write_json(
                self.spark, self.path("report.json"), existing_metrics | metrics
            )

    def _record(self, filename: str) -> str:
        return self.path(f"_schemas/{filename}.json")

    def _schema(self, filename: str) -> StructType:
        schema_json = files.read_json(self.spark, self._record(filename))
        if schema_json is None:
            raise FileNotFoundError(f"No job has written {self.path(filename)}")
        return StructType.fromJson(schema_json)

    def _claim(self, filename: str, df: DataFrame) -> str:
        """Check that ``filename`` is safe to write, record the schema of ``df``, and return the save mode."""
        path = self.path(filename)
        path_exists = files.exists(self.spark, path)
        if path_exists:
            if not files.exists(self.spark, self._record(filename)):
                raise FileExistsError(
                    f"{path} was not written by a job, so it is not replaced"
                )
            prefix = files.qualify_path(self.spark, path) + "/"
            if any(input_file.startswith(prefix) for input_file in df.inputFiles()):
                raise FileExistsError(
                    f"{path} is an input of the table that would replace it"
                )
        files.write_json(self.spark, self._record(filename), df.schema.jsonValue())
        return "overwrite" if path_exists else "errorifexists"
