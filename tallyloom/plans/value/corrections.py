"""Override externally supplied predictions with targets recovered by matching the rows of any wide table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyloom.functions.names import quote, quote_all
from tallyloom.learning.predictions import override
from tallyloom.operators.matching import (
    SeriesLayout,
    select_first_matches,
    find_shifted_matches,
)
from tallyloom.sources.column_groups import (
    read_group_headers,
    parse_group_fields,
    collect_series_layout,
)
from tallyloom.sources.csv_files import read_header
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.schemas import ROW_ID, TARGET
from tallyloom.sources.tables import InputError, read_csv_columns


def resolve_cutoff(layout: SeriesLayout, cutoff: int | None = None) -> int:
    """Validate and return the exclusive upper bound on the lags used for exported predictions.

    The default excludes the last lag, where the windows overlap by only one step.
    """
    if cutoff is not None and not 0 <= cutoff <= len(layout.lags):
        raise ValueError(f"The cutoff must lie between 0 and {len(layout.lags)}")
    return layout.lags[-1] if cutoff is None else cutoff


def recover_targets(
    table: DataFrame, layout: SeriesLayout, cutoff: int | None = None
) -> DataFrame:
    """Return each row's first match at a lag below ``cutoff``, omitting unmatched rows."""
    cutoff = resolve_cutoff(layout, cutoff)
    return select_first_matches(
        find_shifted_matches(table, layout, range(max(cutoff, 1))), cutoff
    )


def read_predictions(
    spark: SparkSession, path: str, id_column: str = ROW_ID, id_type: str = "string"
) -> DataFrame:
    """Read ``(id, target)`` predictions from a CSV file with a header.

    Raises ``InputError`` unless the file has an id column with unique values and exactly one other column, which
    may have any name.
    """
    prediction_columns = [
        column
        for column in read_header(spark, path)
        if column.lower() != id_column.lower()
    ]
    if len(prediction_columns) != 1:
        raise InputError(
            f"{path} must have the column {id_column} and one column of predictions"
        )
    predictions = read_csv_columns(
        spark, path, {id_column: id_type, prediction_columns[0]: "double"}
    ).toDF(ROW_ID, TARGET)
    if duplicate := predictions.groupBy(ROW_ID).count().where("count > 1").first():
        raise InputError(f"The predictions in {path} repeat the id {duplicate[ROW_ID]}")
    return predictions


def correct_predictions(
    table: DataFrame,
    id_column: str,
    header_files: Sequence[str],
    prediction_file: str,
    repairs: Mapping[str, str] | None = None,
    cutoff: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Override a CSV file's predictions with recovered targets, export the result, and return it as read back.

    The header of each file in ``header_files`` defines one column group, with the primary group first. ``repairs``
    maps corrupted column names to their correct spelling. All rows of ``table`` are matched at lags below ``cutoff``,
    including rows without a prediction. Each output row has the id, ``target`` and, if overridden, ``recovered_lag``.

    No model is fitted and the input file is not modified. Unknown columns and duplicate ids raise an error before
    matching starts.
    """
    spark = table.sparkSession
    fields = parse_group_fields(
        read_group_headers(spark, header_files), prefix="", repairs=repairs or {}
    )
    layout = collect_series_layout(fields, set(table.columns) - {id_column})
    cutoff = resolve_cutoff(layout, cutoff)
    predictions = read_predictions(
        spark, prediction_file, id_column, dict(table.dtypes)[id_column]
    )

    group_columns = sorted(
        {column for group in layout.groups.values() for column in group}
    )
    windows = table.selectExpr(
        f"{quote(id_column)} AS {ROW_ID}", *quote_all(group_columns)
    )
    corrected_df = override(
        predictions, recover_targets(windows, layout, cutoff), ROW_ID, TARGET, "value"
    )
    outputs = Outputs(spark, output_dir)
    output_name = f"corrected_below_{cutoff}"
    exported_df = outputs.deliver(
        output_name,
        corrected_df.select(ROW_ID, TARGET, "lag").toDF(
            id_column, TARGET, "recovered_lag"
        ),
    )
    n_rows, n_replaced = exported_df.agg(count("*"), count("recovered_lag")).first()
    outputs.report(
        **{output_name: {"replaced": n_replaced, "kept": n_rows - n_replaced}}
    )
    return exported_df
