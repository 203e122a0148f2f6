"""Profile and prune the columns of a wide, sparse table.

Only non-zero cells are processed, in long format; the contribution of the zeros is derived from the
row count. A profile has one row per column, so its size is bounded by the schema.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays, try_element_at

from tallyloom.functions.names import (
    double_array,
    quote,
    quote_all,
    string_array_literal,
)
from tallyloom.operators.bands import split_column_batches, is_parquet_scan
from tallyloom.operators.reshape import (
    counter,
    unpivot_columns,
    union_all,
    with_column_names,
)
from tallyloom.runtime import collect_metadata, materialize

MAX_COLUMNS = 200_000
SKETCH_BITS = 14


@dataclass(frozen=True)
class TargetMatchRule:
    """Keeps a column if more than ``equal`` cells equal the target and more than ``near`` are near it.

    A cell is near if its signed relative difference from the target is below ``tolerance``, so lower cells count too.
    """

    equal: int = 30
    near: int = 3500
    per_rows: int = 4500
    tolerance: float = 0.05

    def absolute(self) -> str:
        """Return the rule as a SQL predicate on a profile, with the thresholds as absolute counts."""
        return f"n_equal > {self.equal} AND n_near > {self.near}"

    def relative(self) -> str:
        """Return the SQL predicate with the thresholds as rates per ``per_rows`` rows, for tables of any size."""
        return f"n_equal * {self.per_rows} > {self.equal} * n_rows AND n_near * {self.per_rows} > {self.near} * n_rows"


def unpivot_nonzero_cells(
    frame: DataFrame, keep_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot the columns to long format, dropping zero and null cells."""
    return unpivot_columns(frame, keep_cols, columns).where("cell != 0")


def column_occupancy(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact ``n_null`` and ``n_nonzero``, and estimate ``n_distinct`` to within about 1%."""
    approx_distinct_expr = f"hll_sketch_estimate(hll_sketch_agg(IF(cell != 0, xxhash64(cell), NULL), {SKETCH_BITS})) AS _amounts"
    return _aggregate_per_column(frame, [], columns, [approx_distinct_expr]).selectExpr(
        "column_no",
        "column_name",
        "n_null",
        "n_nonzero",
        "_amounts + IF(n_zero > 0, 1, 0) AS n_distinct",
    )


def profile_columns(
    train: DataFrame,
    columns: Sequence[str],
    id_col: str,
    target_col: str,
    rule: TargetMatchRule = TargetMatchRule(),
) -> DataFrame:
    """Compute the per-column statistics needed for pruning in one pass, and materialize them.

    ``constant_value`` is set if the column has exactly one distinct non-null value. Identical columns have the same
    ``fingerprint``. ``n_equal`` and ``n_near`` compare the cells with the target, which must never be 0 or null.
    """
    exceeds_tolerance = f"NOT (try_divide(cell - {quote(target_col)}, {quote(target_col)}) < {rule.tolerance}D) <=> true"
    agg_exprs = [
        "min(IF(cell != 0, cell, NULL)) AS _low",
        "max(IF(cell != 0, cell, NULL)) AS _high",
        f"bit_xor(xxhash64({quote(id_col)}, cell)) AS fingerprint",
        f"count_if(cell = {quote(target_col)}) AS n_equal",
        f"count_if(NOT cell <=> 0 AND {exceeds_tolerance}) AS _far",
    ]
    constant_expr = "CASE WHEN n_zero > 0 AND n_nonzero = 0 THEN 0D WHEN n_zero = 0 AND _low = _high THEN _low END"
    profile_df = _aggregate_per_column(
        train, [id_col, target_col], columns, agg_exprs
    ).selectExpr(
        "column_no",
        "column_name",
        "n_rows",
        f"{constant_expr} AS constant_value",
        "fingerprint",
        "n_equal",
        "n_rows - _far AS n_near",
    )
    return materialize(profile_df)


def mark_duplicate_columns(train: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Add ``duplicate_of``: the first profiled column that equals this one in every row, if any.

    Fingerprints can collide, so they only identify candidates. Each candidate is compared cell by cell with the
    first column of its group, and those that differ are compared with each other in another pass.
    """
    columns_by_fingerprint: dict[int, list[str]] = {}
    for row in sorted(
        collect_metadata(profile_df, MAX_COLUMNS, "columns"),
        key=lambda row: row.column_no,
    ):
        columns_by_fingerprint.setdefault(row.fingerprint, []).append(row.column_name)

    duplicate_of: dict[str, str] = {}
    groups = list(columns_by_fingerprint.values())
    while candidates := {column: group[0] for group in groups for column in group[1:]}:
        mismatched = _find_mismatched_columns(train, candidates)
        duplicate_of.update(
            {
                column: original
                for column, original in candidates.items()
                if column not in mismatched
            }
        )
        groups = [
            [column for column in group if column in mismatched] for group in groups
        ]

    lookup = map_from_arrays(
        string_array_literal(list(duplicate_of)),
        string_array_literal(list(duplicate_of.values())),
    )
    return profile_df.withColumn("duplicate_of", try_element_at(lookup, "column_name"))


def get_profiled_columns(profile_df: DataFrame) -> list[str]:
    """Return the column names in a profile, in their original order."""
    rows = collect_metadata(
        profile_df.select("column_no", "column_name"), MAX_COLUMNS, "columns"
    )
    return [name for _, name in sorted(rows)]


def drop_columns(frame: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop the given columns, preserving the order of the rest."""
    cols_to_drop = set(columns)
    return frame.selectExpr(
        *quote_all(column for column in frame.columns if column not in cols_to_drop)
    )


def _aggregate_per_column(
    frame: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    agg_exprs: Sequence[str],
) -> DataFrame:
    """Aggregate each column's null and non-zero cells, plus a placeholder 0 so all-zero columns still get a row."""
    cells_df = union_all(
        unpivot_columns(frame, keep_cols, columns[batch]).withColumn(
            "column_no", col("column_no") + batch.start
        )
        for batch in (
            split_column_batches(len(columns))
            if is_parquet_scan(frame)
            else [slice(0, None)]
        )
    ).where("NOT cell <=> 0")
    placeholders_df = counter(frame.sparkSession, len(columns), "column_no").withColumn(
        "cell", lit(0.0)
    )
    count_exprs = [
        "count_if(cell IS NULL) AS n_null",
        "count_if(cell != 0) AS n_nonzero",
    ]
    agg_df = (
        union_all([cells_df, placeholders_df])
        .groupBy("column_no")
        .agg(*map(expr, [*count_exprs, *agg_exprs]))
    )
    n_rows = frame.count()
    return with_column_names(agg_df, columns).selectExpr(
        "*", f"{n_rows}L AS n_rows", f"{n_rows}L - n_null - n_nonzero AS n_zero"
    )


def _find_mismatched_columns(
    frame: DataFrame, column_pairs: dict[str, str]
) -> set[str]:
    """Return the keys of ``column_pairs`` that differ from their paired column in at least one row."""
    candidates = list(column_pairs)
    arrays_df = frame.selectExpr(
        f"{double_array(candidates)} AS copies",
        f"{double_array(column_pairs.values())} AS originals",
    )
    comparisons_df = arrays_df.selectExpr(
        "posexplode(IF(copies = originals, NULL, zip_with(copies, originals, (a, b) -> a <=> b))) AS (no, same)"
    )
    rows = collect_metadata(
        comparisons_df.where("NOT same").select("no").distinct(),
        len(candidates),
        "columns",
    )
    return {candidates[row.no] for row in rows}
