"""Tests for group statistics against hand-checked values and exact rational arithmetic."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tallyloom.functions.statistics import (
    MERGEABLE_STATISTICS,
    QUARTILE_STATISTICS,
    FeatureSpec,
    build_feature_specs,
)
from tallyloom.operators import skew
from tallyloom.operators.aggregates import (
    approximate_quartiles,
    compute_group_statistics,
    filter_unique_keys,
)
from tallyloom.operators.incremental import merge_summaries, summarize
from tests.support import (
    assert_tables_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

ALL_STATS = [*MERGEABLE_STATISTICS, *QUARTILE_STATISTICS]


def reference_statistics(raw_values):
    values = [value for value in raw_values if value is not None]
    n = len(values)
    result = dict.fromkeys(ALL_STATS)
    result |= {
        "size": len(raw_values),
        "count": n,
        "nunique": len(set(values)),
        "sum": sum(values),
    }
    if n:
        mean = sum(map(Fraction, values)) / n
        m2, m3, m4 = (
            float(sum((Fraction(value) - mean) ** power for value in values) / n)
            for power in (2, 3, 4)
        )
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        result |= {
            "mean": float(mean),
            "min": min(values),
            "max": max(values),
            "median": median,
            "iqr": q3 - q1,
        }
        if n > 1:
            result |= {"var": m2 * n / (n - 1), "std": math.sqrt(m2 * n / (n - 1))}
        if m2:
            result |= {"skew_pop": m3 / m2**1.5, "kurt": m4 / m2**2 - 3}
        if n > 2:
            result["skew"] = (
                (result["skew_pop"] or 0) * math.sqrt(n * (n - 1)) / (n - 2)
            )
    return result


def compute_statistics(spark, groups, stats=ALL_STATS):
    df = create_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    rows = compute_group_statistics(
        df, ["key"], build_feature_specs(stats, ["x"], "{stat}")
    ).collect()
    return {row.key: {stat: row[stat] for stat in stats} for row in rows}


def test_statistics_match_hand_checked_values(spark):
    result = compute_statistics(spark, {1: [1.0, 2.0, 4.0, 10.0]})[1]
    expected = {
        "var": 16.25,
        "median": 3,
        "iqr": 3.75,
        "skew": 1.469335,
        "skew_pop": 0.848321,
        "kurt": -0.929231,
    }
    assert {stat: result[stat] for stat in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_all_statistics_match_reference(spark, any_scale):
    rng = random.Random(1)
    groups = {
        key: [rng.choice([None, 0.0, rng.uniform(-9, 9)]) for _ in range(key)]
        for key in range(1, 30)
    }
    groups |= {
        100: [None] * 8,
        101: [0.1] * 9,
        102: [5.0],
        103: [None],
        104: [rng.random() for _ in range(400)],
    }
    result = compute_statistics(spark, groups | {None: [1.0]})
    assert result.keys() == groups.keys()
    for key, values in groups.items():
        assert result[key] == pytest.approx(reference_statistics(values), abs=1e-9), key


def test_statistics_are_numerically_stable_for_nearly_equal_values(spark):
    values = [1e9, 1e9, 1e9, math.nextafter(1e9, 2e9)]
    assert compute_statistics(spark, {1: values})[1] == pytest.approx(
        reference_statistics(values), abs=1e-6
    )


def test_strict_features_are_null_when_any_value_is_null(spark, any_scale):
    rows = [(key, float(x)) for key in (1, 2) for x in range(9)] + [(2, None)]
    features = [
        FeatureSpec("iqr", "iqr", "x", strict=True),
        FeatureSpec("mean", "mean", "x", strict=True),
    ]
    result = compute_group_statistics(
        create_df(spark, "key int, x double", rows), ["key"], features
    )
    assert collect_sorted_rows(result) == [(1, 4.0, 4.0), (2, None, None)]


def test_too_many_hot_keys_fall_back_to_distributed_path_for_all_groups(
    spark, large_scale, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    groups = {
        key: [float(x * x) for x in range(size)] for key, size in enumerate([2, 7, 8])
    }
    assert compute_statistics(spark, groups, ["median"]) == {
        0: {"median": 0.5},
        1: {"median": 9},
        2: {"median": 12.5},
    }


def test_mergeable_statistics_use_single_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "double(id) AS x")
    plan = get_physical_plan(
        compute_group_statistics(
            df, ["key"], build_feature_specs(["mean", "var", "kurt"], ["x"])
        )
    )
    assert plan.count("Exchange") == 1 and "collect_list" not in plan


@pytest.mark.parametrize("stat", ["mode", "trend"])
def test_rejects_unsupported_group_statistic(spark, stat):
    with pytest.raises(ValueError, match=stat):
        compute_group_statistics(
            spark.range(1), ["id"], build_feature_specs([stat], ["id"])
        )


def test_approximate_quartiles_stay_within_rank_error_bound(spark):
    sizes = {0: 200_000, 1: 1, 2: 2, 3: 7}
    dfs = [
        spark.range(size).selectExpr(f"{key} AS key", "double(id) AS x")
        for key, size in sizes.items()
    ]
    df = dfs[0].union(dfs[1]).union(dfs[2]).union(dfs[3])
    result = approximate_quartiles(
        df.union(create_df(spark, "key int, x double", [(4, None)])), ["key"], "x"
    )
    *groups, all_null_group = collect_sorted_rows(result)
    assert all_null_group == (4, 0, None, None, None, None)
    for key, n, *quartiles, iqr in groups:
        assert n == sizes[key] and iqr == quartiles[2] - quartiles[0]
        for probability, rank in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                rank <= (probability + 0.002) * n
                and rank + 1 >= (probability - 0.002) * n
            )


def test_filter_unique_keys_drops_all_duplicates_and_treats_null_as_a_key(spark):
    rows = [
        ("a", 1, 1.0),
        ("a", 1, 2.0),
        ("b", 1, None),
        (None, 1, 3.0),
        (None, 1, 3.0),
        (None, None, 4.0),
    ]
    result = filter_unique_keys(
        create_df(spark, "k string, j int, x double", rows), ["k", "j"]
    )
    assert collect_sorted_rows(result) == [(None, None, 4.0), ("b", 1, None)]


def test_merged_summaries_match_full_recompute(spark):
    schema = "key int, x double"
    old = [(1, 1e9 + 1), (1, 1e9 + 2), (2, None), (3, 4.0), (4, None), (6, 1.0)]
    new = [(1, 1e9 + 6), (2, 3.0), (2, 5.0), (3, None), (4, None), (5, 7.0), (6, 2.0)]
    summaries = [
        summarize(create_df(spark, schema, rows), ["key"], "x")
        for rows in (new, old, old + new)
    ]
    assert_tables_equal(
        merge_summaries(summaries[0], summaries[1], ["key"]), summaries[2]
    )
