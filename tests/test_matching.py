"""Tests for shifted-window matching, coverage and error curves, and column group discovery."""

import math
import random
from collections import Counter

import pytest

from tallyloom.operators import bands, matching
from tallyloom.operators.group_discovery import (
    ShiftVote,
    discover_groups,
    align_columns,
)
from tallyloom.operators.match_curves import (
    select_best_cutoff,
    compute_coverage_curve,
    compute_error_curve,
)
from tallyloom.operators.matching import (
    SeriesLayout,
    select_first_matches,
    compute_group_agreement,
    pivot_matches_by_lag,
    match_digests,
    find_shifted_matches,
    materialize_digests,
    compute_window_digests,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

WINDOWS = {
    "A": [[5, 4, 3, 2, 1]],
    "B": [[7, 6, 5, 4, 3]],
    "C": [[10, 9, 8, 7, 6]],
    "Y": [[0, 0, 0, 0, 0]],
    "Z": [[0, None, 0, 0, 0]],
}


def create_wide_table(spark, windows):
    """Build a wide DataFrame and its SeriesLayout from ``{id: [values of each group]}``."""
    first_row = next(iter(windows.values()))
    groups = {
        g: [f"g{g}_{step}" for step in range(len(values))]
        for g, values in enumerate(first_row)
    }
    schema = "id string, " + ", ".join(
        f"{column} double" for group in groups.values() for column in group
    )
    rows = [
        (row_id, *[value for values in row for value in values])
        for row_id, row in windows.items()
    ]
    return create_df(spark, schema, rows), SeriesLayout(groups, primary=0)


def brute_force_matches(windows):
    zero_filled = {
        row_id: [[value or 0 for value in values] for values in row]
        for row_id, row in windows.items()
    }
    matches = []
    for lag in range(len(next(iter(zero_filled.values()))[0]) - 2):
        heads = {
            row_id: tuple(tuple(values[: -lag - 2]) for values in row)
            for row_id, row in zero_filled.items()
        }
        tails = {
            row_id: tuple(tuple(values[lag + 2 :]) for values in row)
            for row_id, row in zero_filled.items()
        }
        head_counts, tail_counts = Counter(heads.values()), Counter(tails.values())
        matches += [
            (head_id, lag, tail_id, zero_filled[tail_id][0][lag])
            for head_id, head in heads.items()
            for tail_id, tail in tails.items()
            if head == tail and head_counts[head] == tail_counts[tail] == 1
        ]
    return sorted(matches)


def generate_random_windows(seed, sample_amount, n_accounts=12, n_groups=2, length=6):
    """Generate random windows over synthetic account series, drawing each amount with ``sample_amount(rng)``."""
    rng = random.Random(seed)
    windows = {}
    for account in range(n_accounts):
        series = [
            [sample_amount(rng) for _ in range(length + 12)] for _ in range(n_groups)
        ]
        for start in rng.sample(range(13), 7):
            windows[f"{account}-{start}"] = [
                values[start : start + length] for values in series
            ]
    return windows


def test_finds_shifted_matches_in_worked_example(spark):
    assert collect_sorted_rows(
        find_shifted_matches(*create_wide_table(spark, WINDOWS))
    ) == [("A", 0, "B", 7.0), ("B", 1, "C", 9.0)]


def test_drops_ambiguous_match_with_duplicate_tail(spark):
    df, layout = create_wide_table(spark, WINDOWS | {"D": [[0, 98, 5, 4, 3]]})
    assert collect_sorted_rows(find_shifted_matches(df, layout)) == [("B", 1, "C", 9.0)]


@pytest.mark.parametrize("seed", range(3))
def test_matches_equal_brute_force_with_many_duplicates(spark, seed):
    windows = generate_random_windows(
        seed, lambda rng: rng.choice([0.0, -0.0, None, 1.0, 2.0, 3.5])
    )
    windows["steady"] = [[4.0] * 6, [0.0] * 6]
    expected = brute_force_matches(windows)
    assert len(expected) > 30 and ("steady", 0, "steady", 4.0) in expected
    assert (
        collect_sorted_rows(find_shifted_matches(*create_wide_table(spark, windows)))
        == expected
    )


@pytest.mark.parametrize(
    ("layout_on_disk", "n_scans"), [("many files", 1), ("one file", 4), ("csv", 1)]
)
def test_only_parquet_with_few_splits_is_read_in_column_bands_and_matching_avoids_sort_aggregate(
    spark, tmp_path, monkeypatch, layout_on_disk, n_scans
):
    monkeypatch.setattr(bands, "BAND_COLUMNS", 1)
    windows = generate_random_windows(
        4,
        lambda rng: rng.choice([0.0, None, 1.0, 2.0]),
        spark.sparkContext.defaultParallelism,
    )
    df, layout = create_wide_table(spark, windows)
    path = str(tmp_path / "wide table")
    file_format = "csv" if layout_on_disk == "csv" else "parquet"
    df.coalesce(1).write.save(
        path, file_format, maxRecordsPerFile=5 if layout_on_disk == "many files" else 0
    )
    digests_df = compute_window_digests(
        spark.read.load(path, file_format, df.schema), layout, {"newest": "g0_0"}
    )
    assert get_physical_plan(digests_df).count("FileScan") == n_scans
    assert collect_sorted_rows(
        digests_df.select("id", "newest")
    ) == collect_sorted_rows(df.select("id", "g0_0"))

    matches_df = match_digests(materialize_digests(digests_df), layout.lags)
    assert "SortAggregate" not in get_physical_plan(
        matches_df
    ) and "FileScan" not in get_physical_plan(matches_df)
    assert collect_sorted_rows(matches_df) == brute_force_matches(windows)


def test_digest_plan_has_no_interpreted_lambda(spark, tmp_path):
    df, layout = create_wide_table(
        spark, generate_random_windows(5, lambda rng: rng.choice([0.0, None, 1.0]))
    )
    df.write.csv(str(tmp_path / "wide"))
    plan = get_physical_plan(
        compute_window_digests(
            spark.read.csv(str(tmp_path / "wide"), df.schema), layout
        )
    )
    assert "xxhash64" in plan and "lambdafunction" not in plan


def test_partition_count_scales_with_number_of_heads_and_tails(spark, monkeypatch):
    windows = generate_random_windows(
        6, lambda rng: rng.choice([0.0, -0.0, None, 1.0, 2.0])
    )
    df, layout = create_wide_table(spark, windows)
    monkeypatch.setattr(
        matching, "TASK_OVERLAPS", 2 * len(layout.lags) * len(windows) // 7
    )
    matches_df = find_shifted_matches(df.coalesce(1), layout)
    assert ", 7), REPARTITION_BY_NUM" in get_physical_plan(
        matches_df
    ) and collect_sorted_rows(matches_df) == brute_force_matches(windows)


def test_rejects_out_of_range_lags_and_unequal_group_lengths(spark):
    df, layout = create_wide_table(spark, WINDOWS)
    with pytest.raises(ValueError, match="between 0 and 2"):
        find_shifted_matches(df, layout, [3])
    with pytest.raises(ValueError, match="common length"):
        SeriesLayout({0: ["a", "b", "c"], 1: ["d"]}, primary=0)


def test_first_match_skips_zero_values_and_cutoff_is_exclusive(spark):
    rows = [
        ("A", 0, "B", 0.0),
        ("A", 1, "C", 4.0),
        ("A", 2, "D", 5.0),
        ("B", 2, "E", 6.0),
    ]
    matches_df = create_df(
        spark, "id string, lag int, partner_id string, value double", rows
    )
    assert collect_sorted_rows(select_first_matches(matches_df, cutoff=2)) == [
        ("A", 1, "C", 4.0)
    ]
    assert collect_sorted_rows(
        pivot_matches_by_lag(
            create_df(spark, "id string", [("A",), ("B",), ("C",)]),
            matches_df,
            range(3),
            2,
        )
    ) == [
        ("A", None, 4.0, 5.0, 4.0),
        ("B", None, None, 6.0, None),
        ("C", None, None, None, None),
    ]


def test_lag_bound_is_inclusive_for_coverage_and_exclusive_for_error(spark):
    target = math.e - 1
    rows = [
        ("A", target, 0.0, 1, target),
        ("B", target, 1.0, 2, math.exp(3) - 1),
        ("C", target, 1.0, None, None),
    ]
    scored_df = create_df(
        spark, "id string, target double, fallback double, lag int, value double", rows
    )
    coverage_df = compute_coverage_curve(
        scored_df.dropna().drop("target"), 4, scored_df.select("id", "target")
    )
    assert collect_sorted_rows(coverage_df) == [
        (0, 0, None),
        (1, 1, 1.0),
        (2, 2, 0.5),
        (3, 2, 0.5),
    ]
    errors_df = compute_error_curve(scored_df, 4)
    assert [score**2 for _, score in collect_sorted_rows(errors_df)] == pytest.approx(
        [1 / 3, 1 / 3, 0, 4 / 3], abs=1e-12
    )
    assert select_best_cutoff(errors_df, 4)[0] == 2
    assert select_best_cutoff(errors_df.where("cutoff < 2"), 4)[0] == 0


def test_agreement_counts_only_pairs_with_nonzero_overlap(spark):
    windows = {
        "A": [[3, 2, 1, 9], [8, None, 1, 1], [8, 0, 1, 1], [0, 0, 5, 5]],
        "B": [[5, 4, 3, 2], [1, 1, 8, 0], [0, 0, 0, 0], [5, 5, 0, None]],
    }
    df, layout = create_wide_table(spark, windows)
    agreement_df = compute_group_agreement(
        df, find_shifted_matches(df, layout.primary_only()), layout.groups
    )
    expected_at_lag_0 = [
        (0, 0, 1, 1, 1),
        (1, 0, 1, 1, 1),
        (2, 0, 1, 1, 0),
        (3, 0, 1, 0, 0),
    ]
    assert collect_sorted_rows(agreement_df) == sorted(
        [*expected_at_lag_0, *[(group, 1, 0, 0, 0) for group in range(4)]]
    )


def test_discovery_recovers_ordered_groups_and_ignores_noise(spark):
    windows = generate_random_windows(
        5, lambda rng: rng.choice([0.0, rng.random()]), n_accounts=25, n_groups=3
    )
    rng = random.Random(6)
    df, layout = create_wide_table(
        spark,
        {
            row_id: [*row, [float(rng.randrange(9)) for _ in range(6)]]
            for row_id, row in windows.items()
        },
    )
    shuffled_columns = rng.sample(df.columns[1:], 24)
    dfs = [df.where("id LIKE '%1'"), df.where("id NOT LIKE '%1'")]
    discovered_groups = discover_groups(dfs, shuffled_columns, layout.primary_only())
    assert sorted(group.columns for group in discovered_groups) == [
        layout.groups[1],
        layout.groups[2],
    ]
    assert sorted(group.group_no for group in discovered_groups) == [1, 2]


def test_later_passes_discover_more_groups_and_partial_group_keeps_gap(spark):
    # "a" accounts have nonzero values only in groups 0 and 1, and "b" accounts only in groups 1, 2 and 3.
    zeroed_groups = {"a": (2, 3), "b": (0,)}
    windows = {
        account_type
        + row_id: [
            [0.0] * 6 if group in zeroed_groups[account_type] else values
            for group, values in enumerate(row)
        ]
        for seed, account_type in enumerate(zeroed_groups)
        for row_id, row in generate_random_windows(
            seed, lambda rng: rng.random(), n_groups=4
        ).items()
    }
    df, layout = create_wide_table(spark, windows)
    discovered_groups = discover_groups(
        [df], df.drop("id", "g3_2").columns, layout.primary_only()
    )
    assert [
        (group.columns, group.search_pass, group.is_whole)
        for group in discovered_groups
    ] == [
        (layout.groups[1], 1, True),
        (layout.groups[2], 2, True),
        (["g3_0", "g3_1", None, "g3_3", "g3_4", "g3_5"], 3, False),
    ]


def test_align_columns_ignores_weak_votes_that_conflict_with_strong_votes():
    votes = [
        ShiftVote(9, 10, 12, 2),
        ShiftVote(9, 11, 13, 2),
        ShiftVote(8, 10, 13, 3),
        ShiftVote(1, 10, 99, 2),
        ShiftVote(1, 13, 98, 2),
    ]
    assert align_columns(votes, 4) == [[10, 11, 12, 13]]
    assert align_columns(votes[:2], 4) == []
