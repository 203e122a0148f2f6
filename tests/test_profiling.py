"""Tests for histograms, key counts, outlier detection and column pruning on wide tables."""

import pytest
from pyspark.sql.functions import lit

from tallyloom.operators.column_selection import (
    column_occupancy,
    profile_columns,
    mark_duplicate_columns,
)
from tallyloom.operators.outliers import fit_outlier_bounds, mark_outliers
from tests.support import create_df, collect_sorted_rows

COLUMNS = {
    "ones": (1.0, 1.0, 1.0),
    "one_or_null": (1.0, None, None),
    "zero_or_null": (0.0, None, -0.0),
    "nulls": (None, None, None),
    "731054e27": (0.0, 5.0, None),
    "copy": (-0.0, 5.0, None),
    "moved": (5.0, 0.0, None),
    "zero_for_null": (0.0, 5.0, 0.0),
    "moved_copy": (5.0, 0.0, None),
    "nulls_too": (None, None, None),
}
DUPLICATE_COLUMNS = {"copy": "731054e27", "moved_copy": "moved", "nulls_too": "nulls"}


@pytest.fixture
def wide(spark):
    schema = "id string, target double, " + ", ".join(
        f"`{name}` double" for name in COLUMNS
    )
    return create_df(spark, schema, list(zip("abc", [100.0] * 3, *COLUMNS.values())))


def found(profile_df, column):
    return dict(profile_df.select("column_name", column).dropna().collect())


def test_only_extreme_values_are_marked_as_outliers(spark, any_scale):
    rows = [(i, 1000.0 + 50 * i, 0) for i in range(40)] + [
        (40, 1e9, 0),
        (41, 0.0, 0),
        (42, None, 99),
    ]
    df = create_df(spark, "id int, income double, mostly_zero int", rows)
    marked_df = mark_outliers(
        df, fit_outlier_bounds(df, ["income", "mostly_zero"], reach=4)
    )
    outliers_df = marked_df.where("outlying_columns != ''").select(
        "id", "outlying_columns"
    )
    assert collect_sorted_rows(outliers_df) == [(40, "income"), (41, "income")]


def test_constant_columns_have_one_distinct_non_null_value(wide):
    profile_df = profile_columns(wide, list(COLUMNS), "id", "target")
    assert found(profile_df, "constant_value") == {
        "ones": 1.0,
        "one_or_null": 1.0,
        "zero_or_null": 0.0,
    }


@pytest.mark.parametrize("fingerprints_collide", [False, True])
def test_duplicate_columns_must_match_on_every_row(wide, fingerprints_collide):
    profile_df = profile_columns(wide, list(COLUMNS), "id", "target").where(
        "constant_value IS NULL"
    )
    if fingerprints_collide:
        profile_df = profile_df.withColumn("fingerprint", lit(0))
    assert (
        found(mark_duplicate_columns(wide, profile_df), "duplicate_of")
        == DUPLICATE_COLUMNS
    )


def test_values_below_target_count_as_near_matches(spark):
    rows = [
        (i, 100.0, value) for i, value in enumerate([0.0, 100.0, 104.0, 105.0, None])
    ]
    profile_df = profile_columns(
        create_df(spark, "id int, target double, x double", rows), ["x"], "id", "target"
    )
    assert collect_sorted_rows(profile_df.select("n_equal", "n_near")) == [(1, 3)]


def test_distinct_counts_are_within_tolerance_and_exact_for_low_cardinality(spark):
    columns = [
        "double(id) AS many",
        "double(id % 3) AS few",
        "0D AS zero",
        "double(NULL) AS gap",
    ]
    df = spark.range(100_000).selectExpr(*columns)
    high_cardinality, *low_cardinality = collect_sorted_rows(
        column_occupancy(df, df.columns)
    )
    assert high_cardinality == (0, "many", 0, 99_999, pytest.approx(100_000, rel=0.03))
    assert low_cardinality == [
        (1, "few", 0, 66_666, 3),
        (2, "zero", 0, 0, 1),
        (3, "gap", 100_000, 0, 0),
    ]


def test_duplicate_detection_scales_to_5000_columns(spark):
    names = [f"c{i}" for i in range(5000)]
    rows = [
        (row_id, 1.0, *[float(row_id * (i % 4000)) for i in range(5000)])
        for row_id in range(3)
    ]
    df = create_df(
        spark,
        "id int, target double, " + ", ".join(f"{name} double" for name in names),
        rows,
    )
    marked_df = mark_duplicate_columns(
        df, profile_columns(df, names, "id", "target").where("constant_value IS NULL")
    )
    assert found(marked_df, "duplicate_of") == {
        f"c{4000 + i}": f"c{i}" for i in range(1, 1000)
    }
