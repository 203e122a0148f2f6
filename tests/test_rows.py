"""Tests for scalar expressions, row-wise statistics and null handling."""

import pytest
from pyspark.sql.types import NumericType

from tallyloom.functions.scalar import flag, periodic_flags, safe_divide, weighted_sum
from tallyloom.operators.cleaning import (
    fill_null,
    update_column_where,
    nan_to_null,
    select_column_names,
    sentinel_to_null,
    zero_to_null,
)
from tallyloom.operators.reshape import unpivot_non_null_cells
from tallyloom.operators.rowwise import ROW_STATISTICS, compute_row_statistics
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return create_df(
        spark,
        "id int, a double, b int",
        [(1, 6.0, 3), (2, 1.0, 0), (3, None, 2), (4, 0.0, None)],
    )


def test_scalar_expressions_return_null_or_zero_for_null_input(pairs):
    result_df = pairs.selectExpr(
        "id", safe_divide("a", "b"), flag("a > 0"), weighted_sum({"a": 2, "b": -1})
    )
    assert collect_sorted_rows(result_df) == [
        (1, 2.0, 1, 9.0),
        (2, None, 1, 2.0),
        (3, None, 0, None),
        (4, None, 0, None),
    ]


def test_periodic_flags(spark):
    flags = periodic_flags("id", range(2, 8), offset=2)
    assert tuple(spark.range(4, 5).selectExpr(*flags.values()).first()) == (
        1,
        1,
        0,
        0,
        1,
        0,
    )


def test_sentinels_become_null_only_in_specified_columns(pairs):
    cleaned_df = zero_to_null(sentinel_to_null(pairs, {"b": 3}), ["a"])
    assert collect_sorted_rows(cleaned_df) == [
        (1, 6.0, None),
        (2, 1.0, 0),
        (3, None, 2),
        (4, None, None),
    ]


def test_nan_becomes_null(spark):
    assert collect_sorted_rows(
        nan_to_null(spark.sql("SELECT double('nan') AS x, 'NaN' AS text"))
    ) == [(None, "NaN")]


def test_fill_null_counts_filled_values_per_row(pairs):
    filled_df = fill_null(pairs, ["a", "b"], -1, count_as="n")
    assert collect_sorted_rows(filled_df) == [
        (1, 6.0, 3.0, 0),
        (2, 1.0, 0.0, 0),
        (3, -1.0, 2.0, 1),
        (4, 0.0, -1.0, 1),
    ]


def test_conditional_update_skips_rows_with_null_condition(pairs):
    assert collect_sorted_rows(
        update_column_where(pairs, "a", "b", "b > 0").drop("b")
    ) == [(1, 3.0), (2, 1.0), (3, 2.0), (4, 0.0)]


def test_select_column_names_filters_by_type_substring_and_exclusions(spark):
    df = create_df(
        spark, "id int, amt_a double, amt_note string, amt_b int, other double", []
    )
    assert select_column_names(
        df, NumericType, exclude=["amt_b"], containing="amt"
    ) == ["amt_a"]


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        (
            (0.0, 3.0, 0.0, 8.0),
            {
                "n_zeros": 2,
                "nonzero_mean": 5.5,
                "nonzero_min": 3,
                "positive_log_mean": 5,
                "min": 0,
            },
        ),
        (
            (1.0, None, 4.0, None),
            {
                "max": 4,
                "sum": 5,
                "mean": 2.5,
                "median": 2.5,
                "n_zeros": 0,
                "n_nonzero": 2,
            },
        ),
        (
            (-0.0, 0.0, 0.0, None),
            {"n_zeros": 3, "mean": 0, "nonzero_max": None, "positive_log_mean": None},
        ),
        (
            (None,) * 4,
            {"sum": 0, "mean": None, "median": None, "min": None, "n_zeros": 0},
        ),
    ],
)
def test_row_statistics_with_column_names_that_need_quoting(spark, cells, expected):
    df = create_df(
        spark, "`731054e27` double, `a.b` double, `c d` double, `e``f` double", [cells]
    )
    row = compute_row_statistics(
        df, [], df.columns, {stat: stat for stat in ROW_STATISTICS}
    ).first()
    assert {stat: row[stat] for stat in expected} == pytest.approx(expected)


def test_unpivot_non_null_cells_without_string_columns(pairs):
    assert collect_sorted_rows(
        unpivot_non_null_cells(pairs.where("id > 2"), ["id"])
    ) == [(3, "b", 2.0, None), (4, "a", 0.0, None)]
