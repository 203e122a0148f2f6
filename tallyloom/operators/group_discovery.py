"""Discover column groups missing from the layout, using matched pairs of time-shifted rows.

If row B is row A shifted by some time steps, a value in A reappears in B in the column that many steps
further back in the same series. Counting these matches gives the relative positions of the columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import count
from statistics import median
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyloom.functions.names import quote_all
from tallyloom.operators.aggregates import filter_unique_keys
from tallyloom.operators.column_selection import unpivot_nonzero_cells
from tallyloom.operators.joins import attach
from tallyloom.operators.matching import (
    HORIZON,
    SeriesLayout,
    compute_group_agreement,
    match_digests,
    materialize_digests,
    compute_window_digests,
)
from tallyloom.operators.reshape import union_all
from tallyloom.runtime import collect_metadata, materialize

# A column with less than this fraction of its sequence's median votes is a spurious match for an empty step.
MIN_SUPPORT = 0.1


class DiscoveredGroup(NamedTuple):
    """A discovered column group, newest step first, with its counts of informative and agreeing matched pairs.

    A partial group has None at steps whose column is unknown, and numbers its steps from the newest known one.
    """

    group_no: int
    columns: Sequence[str | None]
    search_pass: int
    n_informative: int
    n_agree: int

    @property
    def is_whole(self) -> bool:
        """Whether every step has a column, so that the group can be added to the match key."""
        return None not in self.columns


class ShiftVote(NamedTuple):
    """The number of matched pairs (``votes``) that place column ``older`` ``shift`` steps behind column ``newer``."""

    votes: int
    newer: int
    older: int
    shift: int


def discover_groups(
    tables: Sequence[DataFrame],
    columns: Sequence[str],
    layout: SeriesLayout,
    min_agreement: float = 0.9,
) -> list[DiscoveredGroup]:
    """Search the ``columns`` not in ``layout`` for groups, across all tables, until a pass finds no complete group.

    A candidate is accepted if at least ``min_agreement`` of the matched pairs with non-zero values in it also match on
    its columns. Complete groups are added to the match key, which changes the pairs in the next pass. Groups that are
    still partial in the final pass are listed last.
    """
    discovered: list[DiscoveredGroup] = []
    for search_pass in count(1):
        assigned_cols = {column for group in layout.groups.values() for column in group}
        unassigned_cols = [column for column in columns if column not in assigned_cols]
        if 2 * len(unassigned_cols) <= layout.length:
            break
        digests_df = materialize_digests(
            union_all(compute_window_digests(table, layout) for table in tables)
        )
        pairs_df = materialize(match_digests(digests_df, layout.lags))
        sequences = align_columns(
            _count_shift_votes(tables, unassigned_cols, pairs_df, len(layout.lags)),
            layout.length,
        )
        candidates = [
            [
                None if column_no is None else unassigned_cols[column_no]
                for column_no in sequence
            ]
            for sequence in sequences
        ]
        validated = (
            _validate_candidates(tables, pairs_df, candidates, min_agreement)
            if candidates
            else []
        )
        complete = [row for row in validated if None not in candidates[row.group_no]]
        for group_no, (candidate_idx, n_informative, n_agree) in enumerate(
            complete or validated, max(layout.groups) + 1
        ):
            discovered.append(
                DiscoveredGroup(
                    group_no,
                    candidates[candidate_idx],
                    search_pass,
                    n_informative,
                    n_agree,
                )
            )
        if not complete:
            break
        layout = SeriesLayout(
            {**layout.groups, **{g.group_no: g.columns for g in discovered}},
            layout.primary,
        )
    return discovered


def align_columns(votes: Sequence[ShiftVote], length: int) -> list[list[int | None]]:
    """Greedily merge columns into sequences of ``length`` consecutive steps, highest vote count first.

    A vote is ignored if it would assign two columns to one step or extend a sequence beyond ``length``. Returns the
    sequences that have a column for more than half of their steps, with None for the remaining steps.
    """
    sequences: dict[int, dict[int, int]] = {}
    for _, newer, older, shift in sorted(votes, reverse=True):
        newer_seq, older_seq = sequences.setdefault(
            newer, {newer: 0}
        ), sequences.setdefault(older, {older: 0})
        if newer_seq is older_seq:
            continue
        offset = newer_seq[newer] + shift - older_seq[older]
        merged = newer_seq | {
            column: step + offset for column, step in older_seq.items()
        }
        steps = set(merged.values())
        if len(steps) == len(merged) and max(steps) - min(steps) < length:
            sequences.update(dict.fromkeys(merged, merged))

    support: Counter[int] = Counter()
    for n_votes, newer, older, shift in votes:
        if sequences[newer].get(older) == sequences[newer][newer] + shift:
            support.update({newer: n_votes, older: n_votes})
    result = []
    for _, sequence in sorted(
        {min(sequence): sequence for sequence in sequences.values()}.items()
    ):
        threshold = MIN_SUPPORT * median(support[column] for column in sequence)
        column_by_step = {
            step: column
            for column, step in sequence.items()
            if support[column] >= threshold
        }
        if 2 * len(column_by_step) > length:
            result.append(
                [
                    column_by_step.get(min(column_by_step) + step)
                    for step in range(length)
                ]
            )
    return result


def _count_shift_votes(
    tables: Sequence[DataFrame],
    columns: Sequence[str],
    pairs_df: DataFrame,
    n_lags: int,
) -> list[ShiftVote]:
    """For each column and shift, find the column in which its non-zero values reappear most often.

    Only values that are unique within their row are unambiguous, so each cell matches at most one other cell.
    """
    nonzero_df = union_all(
        unpivot_nonzero_cells(table, ["id"], columns).drop("column_name")
        for table in tables
    )
    unique_cells_df = materialize(filter_unique_keys(nonzero_df, ["id", "cell"]))
    source_cells_df = attach(
        pairs_df,
        unique_cells_df.withColumnRenamed("column_no", "newer"),
        ["id"],
        "inner",
    )
    partner_cells_df = unique_cells_df.selectExpr(
        "id AS partner_id", "cell", "column_no AS older"
    )
    top_votes_df = (
        attach(source_cells_df, partner_cells_df, ["partner_id", "cell"], "inner")
        .groupBy("newer", "lag", "older")
        .count()
        .groupBy("newer", "lag")
        .agg(F.max(struct("count", "older")).alias("best"))
        .selectExpr("best.count", "newer", "best.older", f"lag + {HORIZON}")
    )
    return [
        ShiftVote(*row)
        for row in collect_metadata(top_votes_df, len(columns) * n_lags, "column links")
    ]


def _validate_candidates(
    tables: Sequence[DataFrame],
    pairs_df: DataFrame,
    candidates: Sequence[Sequence[str | None]],
    min_agreement: float,
) -> list[Row]:
    """Return the index and the informative and agreeing pair counts of each candidate that meets ``min_agreement``."""
    columns = quote_all(
        column for candidate in candidates for column in candidate if column
    )
    combined_df = union_all(table.selectExpr("id", *columns) for table in tables)
    agreement_df = (
        compute_group_agreement(combined_df, pairs_df, dict(enumerate(candidates)))
        .groupBy("group_no")
        .agg(
            F.sum("n_informative").alias("n_informative"),
            F.sum("n_agree").alias("n_agree"),
        )
        .where(f"try_divide(n_agree, n_informative) >= {min_agreement}D")
    )
    return sorted(collect_metadata(agreement_df, len(candidates), "candidate groups"))
