"""Shared fixtures for the Spark session and test input directories."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyloom.learning.validation import PARTITION_CELLS_SETTING
from tallyloom.operators.joins import MAX_BROADCAST_BYTES_SETTING
from tallyloom.operators.skew import MAX_GROUP_ROWS_SETTING
from tallyloom.runtime import build_session
from tallyloom.sources.schemas import SCHEMAS, WIDE_TABLES
from tests.support import get_sample_dir

NON_NULL_COLUMNS = (
    """sk_id_curr sk_id_prev sk_id_bureau id target line_id file_name raw_line
    group_no origin header_line row_id""".split()
)
# Rows that share one of these IDs are exact duplicates and must remain identical after nulls are injected.
RECORD_ID_COLUMNS = {"bureau": "sk_id_bureau", "previous_application": "sk_id_prev"}
HISTORY_TABLES = (
    "bureau",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark config values for the duration of one test."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def large_scale(configure: Callable[[str, object], None]) -> None:
    """Force large-data code paths on small inputs: skew handling, no broadcast joins and many partitions."""
    configure(MAX_GROUP_ROWS_SETTING, 5)
    configure(MAX_BROADCAST_BYTES_SETTING, -1)
    configure(PARTITION_CELLS_SETTING, 400)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(params=["small", "large"])
def any_scale(request: pytest.FixtureRequest) -> None:
    """Run a test twice, covering both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("large_scale")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of sample tables with injected nulls and duplicates, each shuffled across two files."""
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(Path(get_sample_dir("sf0.01")) / f"{name}.parquet")
        null_rate = 0.002 if name in WIDE_TABLES else 0.03
        columns_to_nullify = [
            c
            for i, c in enumerate(table.column_names)
            if c not in NON_NULL_COLUMNS and i % 4
        ]
        columns = dict(zip(table.column_names, table.columns))
        row_indices = np.arange(len(table))
        record_indices = (
            np.unique(table[RECORD_ID_COLUMNS[name]], return_inverse=True)[1]
            if name in RECORD_ID_COLUMNS
            else row_indices
        )
        columns |= {
            c: pc.if_else(
                rng.random(len(table))[record_indices] < null_rate, None, table[c]
            )
            for c in columns_to_nullify
        }
        if name in HISTORY_TABLES:
            row_indices = np.concatenate(
                [row_indices, rng.choice(row_indices, len(row_indices) // 20)]
            )
        (folder / f"{name}.parquet").mkdir()
        for part, part_indices in enumerate(
            np.array_split(rng.permutation(row_indices), 2)
        ):
            pq.write_table(
                pa.table(columns).take(part_indices),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)
