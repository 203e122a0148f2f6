"""Tests for the value jobs: outputs, reports, model quality and the resumable pipeline."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tallyloom.operators.matching import SeriesLayout
from tallyloom.plans.value import columns, recovery, rows, series
from tallyloom.plans.value.flow import value_flow
from tallyloom.plans.value.inputs import read_series_layout, read_split
from tallyloom.sources.outputs import Outputs
from tests.support import create_df, collect_sorted_rows, get_sample_dir, stop

SAMPLE_DIR = get_sample_dir("sf0.01")
SMALL_PARAM_GRID = {"leaves": (7, 15), "rate": (0.025,), "trees": (10, 20)}


def sample(split):
    return (
        pd.read_parquet(Path(SAMPLE_DIR) / f"value_{split}.parquet")
        .set_index("id")
        .sort_index()
    )


def index_by_id(pdf):
    return pdf.set_index("id").sort_index()


@pytest.fixture(scope="module")
def label():
    return np.log1p(sample("train").target)


def test_value_flow_rejects_mismatched_train_and_test_columns(spark, tmp_path):
    (tmp_path / "value_train.csv").write_text("id,target,v_a,v_b\n")
    (tmp_path / "value_test.csv").write_text("id,v_a,v_c\n")
    with pytest.raises(ValueError, match="differ in their value columns: v_b, v_c"):
        value_flow(spark, str(tmp_path), str(tmp_path / "output"))


def test_merge_recovered_is_idempotent(spark, tmp_path):
    windows = [("A", 5, 4, 3, 2), ("B", 7, 6, 5, 4), ("C", 9, 8, 7, 6)]
    df = create_df(spark, "id string, a double, b double, c double, d double", windows)
    store = recovery.PredictionStore(Outputs(spark, str(tmp_path)))
    store.put(
        create_df(spark, "id string, target double", [("A", 0.5), ("C", 0.5)]), "model"
    )
    for change_id in ("first", "second"):
        store.merge_recovered(df, SeriesLayout({0: list("abcd")}, primary=0), change_id)
        assert collect_sorted_rows(store.export()) == [
            ("A", 7.0, True),
            ("C", 0.5, False),
        ]


def test_store_cells_skips_zero_and_null_values(spark, tmp_path):
    (tmp_path / "value_test.csv").write_text("id,v_a,v_b\n007,0,0.1\n1e3,,0\n")
    assert collect_sorted_rows(rows.store_cells(spark, str(tmp_path))) == [
        ("007", "v_b", 1, 0.1)
    ]


def test_drop_duplicate_columns_preserves_remaining_columns_in_order(spark, tmp_path):
    column_report = columns.drop_duplicate_columns(
        spark, SAMPLE_DIR, str(tmp_path)
    ).toPandas()
    retained_columns = {"target", *column_report.column_name[~column_report.dropped]}
    assert column_report.dropped.any()
    for split in ("train", "test"):
        pdf = sample(split)
        assert index_by_id(pd.read_parquet(tmp_path / f"{split}.parquet")).equals(
            pdf[[c for c in pdf if c in retained_columns]]
        )


def test_approx_cardinalities_are_close_to_exact_counts(spark, rough_dir):
    for split, estimates in (
        columns.approx_column_cardinality(spark, rough_dir).toPandas().groupby("split")
    ):
        pdf = pd.read_parquet(Path(rough_dir) / f"value_{split}.parquet").filter(
            like="v_"
        )
        estimates = estimates.set_index("column_name").loc[pdf.columns]
        assert (estimates.n_null == pdf.isna().sum()).all() and (
            estimates.n_nonzero == (pdf > 0).sum()
        ).all()
        assert (
            (estimates.n_distinct - pdf.nunique()).abs() <= 0.03 * pdf.nunique()
        ).all()


def test_discovered_groups_extend_series_layout_for_downstream_jobs(spark, tmp_path):
    fields = series.column_group_discovery(spark, SAMPLE_DIR, str(tmp_path)).toPandas()
    discovered_fields = fields[fields.discovered]
    assert len(discovered_fields) > 0 and (discovered_fields.agreement > 0.95).all()
    assert not set(discovered_fields.column_name) & set(
        fields.column_name[~fields.discovered]
    )
    layout = read_series_layout(
        spark, [str(tmp_path), SAMPLE_DIR], read_split(spark, SAMPLE_DIR, "test")
    )
    fields = fields[fields.in_match_key]
    assert (
        layout.groups
        == fields.sort_values("step")
        .groupby("group_no")
        .column_name.agg(list)
        .to_dict()
    )


def test_ledger_group_discovery_takes_multiple_passes_and_finds_partial_series(spark):
    fields = series.ledger_group_discovery(spark, get_sample_dir("sf0.1")).toPandas()
    complete_series = fields[fields.discovered & fields.in_match_key]
    partial_series = fields[~fields.in_match_key]
    assert (
        complete_series.search_pass.max() > 1
        and complete_series.column_name.notna().all()
    )
    assert (
        partial_series.column_name.isna().any()
        and fields.column_name.dropna().is_unique
    )
