"""Shared test helpers for loading sample tables, querying them with DuckDB and comparing results."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources.schemas import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a crashed or killed process."""


def stop(*args, **kwargs):
    """Raise ``SimulatedCrash``. Patch this over any function to abort the run at that call."""
    raise SimulatedCrash


def get_sample_dir(scale: str) -> str:
    """Return the directory of the sample tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow, which avoids starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table_of(
    spark: SparkSession, name: str, columns: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with the declared schema of table ``name``, filling unlisted columns with null."""
    records = [dict(zip(columns.split(), row)) for row in rows]
    schema = ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
    return create_df(
        spark,
        schema,
        [tuple(record.get(column) for column in SCHEMAS[name]) for record in records],
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            assert np.isfinite(
                left.drop_null().to_numpy()
            ).all(), f"{field.name} is not finite"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-6,
                err_msg=field.name,
            )
        else:
            assert left.equals(right), f"values differ in {field.name}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_downstream_operators(df: DataFrame, operator_prefix: str) -> list[str]:
    """Return the plan operators downstream of the first operator that starts with ``operator_prefix``."""
    ancestors: dict[int, str] = {}
    for line in get_physical_plan(df).splitlines():
        operator = line.lstrip(" :+-")
        ancestors = {
            depth: ancestor
            for depth, ancestor in ancestors.items()
            if depth < len(line) - len(operator)
        }
        if operator.startswith(operator_prefix):
            return list(ancestors.values())
        ancestors[len(line) - len(operator)] = operator
    raise AssertionError(f"The plan has no {operator_prefix}")


class JobMetrics(NamedTuple):
    """Metrics summed over all Spark jobs triggered by a call."""

    jobs: int
    rows_read: int
    shuffled_rows: int
    shuffled_bytes: int


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, JobMetrics]:
    """Run ``action`` and return its result and the metrics of all jobs it triggered, including checkpoint jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # A long-running session evicts skipped stages from the status store.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metric_names = ("inputRecords", "shuffleWriteRecords", "shuffleWriteBytes")
    return result, JobMetrics(
        len(job_ids),
        *(sum(getattr(stage, metric)() for stage in stages) for metric in metric_names),
    )


def read_report(output_dir: Path | str) -> dict:
    """Read ``report.json`` from an output directory."""
    return json.loads((Path(output_dir) / "report.json").read_text())


def read_csv_folder(csv_dir: Path | str) -> pd.DataFrame:
    """Read a directory of CSV part files with headers into pandas, without Spark."""
    files = sorted(Path(csv_dir).glob("part-*"))
    parts = [
        pd.read_csv(file, dtype={"id": str}, float_precision="round_trip")
        for file in files
    ]
    return pd.concat([part for part in parts if len(part)])


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    positives, negatives = (
        scores[(labels == label) & ~np.isnan(scores)] for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return float(np.mean((np.sign(positives[:, None] - negatives[None, :]) + 1) / 2))
