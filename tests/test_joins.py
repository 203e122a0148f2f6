"""Tests for joins with key validation, skewed joins and peer statistics."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id
from tallyloom.operators.joins import (
    LookupTable,
    DuplicateKeyError,
    join_feature_tables,
    join_one_to_one,
    salted_join,
)
from tests.support import (
    assert_tables_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def create_keyed_df(spark, keys, value_column="x"):
    return create_df(
        spark, f"key int, {value_column} double", [(key, float(key)) for key in keys]
    )


def test_one_to_one_join_keeps_left_rows_and_suffixes_conflicting_columns(spark):
    joined_df = join_one_to_one(
        create_keyed_df(spark, [1, 2]), create_keyed_df(spark, [2, 3]), ["key"]
    )
    assert joined_df.columns == ["key", "x_x", "x_y"]
    assert collect_sorted_rows(joined_df) == [(1, 1.0, None), (2, 2.0, 2.0)]


@pytest.mark.parametrize(
    ("left", "right", "sides"),
    [
        ([1, 1], [1], ["left"]),
        ([1], [9, 9], ["right"]),
        ([1, 1], [2, 2], ["left", "right"]),
    ],
)
def test_one_to_one_join_reports_sides_with_duplicate_keys(spark, left, right, sides):
    with pytest.raises(DuplicateKeyError, match=" and ".join(sides)) as exc_info:
        join_one_to_one(
            create_keyed_df(spark, left), create_keyed_df(spark, right), ["key"]
        )
    assert exc_info.value.sides == sides


def test_feature_join_preserves_column_names_types_and_order(spark):
    entities_df = create_df(
        spark,
        "part string, key int, x double",
        [("a", 1, 0.5), ("b", 1, None), ("a", 2, 1.5)],
    )
    rows = [(2**60 + 1, 1, None, "t"), (3, 9, 1.0, "u")]
    counts_df = create_df(spark, "n bigint, key int, `y.z` double, tag string", rows)
    texts_df = create_df(spark, "key int, note string", [(2, "only text")])
    joined_df = join_feature_tables(
        entities_df, {"counts": counts_df, "texts": texts_df}, "key", within=["part"]
    )
    assert joined_df.columns == ["part", "key", "x", "n", "y.z", "tag", "note"]
    assert collect_sorted_rows(joined_df) == [
        ("a", 1, 0.5, 2**60 + 1, None, "t", None),
        ("a", 2, 1.5, None, None, None, "only text"),
        ("b", 1, None, 2**60 + 1, None, "t", None),
    ]


@pytest.mark.parametrize(
    ("left", "right", "side"),
    [
        ([1, 1], [1], "entity table"),
        ([1], [1, 1], "features of loans"),
        ([1], [1, 2, 3, 9, 9], "features of loans"),
    ],
)
def test_feature_join_fails_on_duplicate_keys(spark, left, right, side):
    with pytest.raises(PySparkException, match=side):
        join_feature_tables(
            create_keyed_df(spark, left),
            {"loans": create_keyed_df(spark, right, "y")},
            "key",
        ).collect()


def test_feature_join_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="repeat the columns x"):
        join_feature_tables(
            create_keyed_df(spark, [1]), {"loans": create_keyed_df(spark, [1])}, "key"
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, large_scale, how
):
    skewed_df = spark.range(4000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS found")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn("task", spark_partition_id()).collect()
                if row.key == 0
            }
        )
        > 2
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, configure):
    configure("spark.tallyloom.maxBroadcastBytes", 1000)
    small_lookup, large_lookup = (
        LookupTable.of(spark.range(3).selectExpr("id", f"repeat('x', {n}) AS text"))
        for n in (1, 1000)
    )
    assert "Broadcast" in get_physical_plan(small_lookup.join(spark.range(5), ["id"]))
    assert "Broadcast" not in get_physical_plan(
        large_lookup.join(spark.range(5), ["id"])
    )
