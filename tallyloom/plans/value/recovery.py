"""Recover targets from later windows of the same account and use them to override predictions.

See ``tallyloom.operators.matching`` for the definitions of heads, tails, lags and matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tallyloom.learning.predictions import override
from tallyloom.operators.joins import attach
from tallyloom.operators.match_curves import (
    select_best_cutoff,
    compute_coverage_curve,
    compute_error_curve,
)
from tallyloom.operators.matching import (
    SeriesLayout,
    select_first_matches,
    pivot_matches_by_lag,
    match_digests,
    find_shifted_matches,
    materialize_digests,
    compute_window_digests,
)
from tallyloom.operators.reshape import union_with_source
from tallyloom.plans.value.corrections import (
    read_predictions,
    recover_targets,
    resolve_cutoff,
)
from tallyloom.plans.value.inputs import (
    WIDE_TABLES,
    GroupSource,
    read_series_layout,
    read_parsed_splits,
    read_split,
    read_splits,
)
from tallyloom.plans.value.models import (
    PREDICTIONS,
    any_predict_stage,
    export_predictions,
    stored_predictions,
)
from tallyloom.plans.value.rows import with_log_fallback
from tallyloom.runtime import run_concurrently, materialize
from tallyloom.sources import files
from tallyloom.sources.column_groups import DEFAULT_FIELD_REPAIRS
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.schemas import ROW_ID, SPLIT, TARGET
from tallyloom.sources.stages import Stage, run_stage
from tallyloom.sources.tables import InputDirs, get_table_signatures

RECOVERED = "recovered"
LAG_MATCHES = "lag_matches"


def shifted_match(spark: SparkSession, input_dir: InputDirs, lag: int = 0) -> DataFrame:
    """Match each training row to the row that continues its series at ``lag``, and return the recovered value."""
    train = read_split(spark, input_dir, "train")
    matches = find_shifted_matches(
        train, read_series_layout(spark, input_dir, train), [lag]
    )
    joined_df = attach(train.select(ROW_ID), matches, [ROW_ID])
    return joined_df.selectExpr(
        ROW_ID, "partner_id", "coalesce(value, 0) AS matched_value"
    )


def multi_lag_match(
    spark: SparkSession, input_dir: InputDirs, output_dir: str | None = None
) -> DataFrame:
    """Export each test row's matched value at every lag, along with its first match below the default cutoff."""
    test = read_split(spark, input_dir, "test")
    layout = read_series_layout(spark, input_dir, test)
    digests = materialize_digests(compute_window_digests(test, layout))
    pivoted_df = pivot_matches_by_lag(
        digests.select(ROW_ID),
        match_digests(digests, layout.lags),
        layout.lags,
        resolve_cutoff(layout),
    )
    return Outputs(spark, output_dir).deliver(LAG_MATCHES, pivoted_df)


def pooled_first_match(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Find each row's first match in the union of train and test, including matches across splits."""
    splits = read_splits(spark, input_dir)
    layout = read_series_layout(spark, input_dir, splits["train"])
    combined_df = union_with_source(
        {
            split: compute_window_digests(table, layout)
            for split, table in splits.items()
        },
        SPLIT,
    )
    digests = materialize_digests(combined_df.withColumn(ROW_ID, struct(SPLIT, ROW_ID)))
    first_matches = select_first_matches(
        match_digests(digests, range(resolve_cutoff(layout)))
    )
    return attach(digests.select(ROW_ID), first_matches, [ROW_ID]).selectExpr(
        "id.*",
        "lag AS first_lag",
        f"value AS {RECOVERED}",
        "partner_id.split AS partner_split",
        "partner_id.id AS partner_id",
    )


def match_coverage_curve(
    spark: SparkSession, input_dir: InputDirs, output_dir: str | None = None
) -> DataFrame:
    """Export the cumulative count of recovered targets by lag for each split, and their accuracy on train."""
    outputs = Outputs(spark, output_dir)
    splits = read_splits(spark, input_dir)
    layout = read_series_layout(spark, input_dir, splits["train"])

    def export_coverage(split: str) -> DataFrame:
        first_matches = select_first_matches(
            find_shifted_matches(splits[split], layout)
        )
        targets = splits[split].select(ROW_ID, TARGET) if split == "train" else None
        return outputs.deliver(
            f"{split}_coverage",
            compute_coverage_curve(first_matches, len(layout.lags), targets),
        )

    return union_with_source(
        dict(
            zip(
                splits,
                run_concurrently(
                    spark, [partial(export_coverage, split) for split in splits]
                ),
            )
        ),
        SPLIT,
    )


def match_error_curve(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Score every lag cutoff on train, using a row's fallback prediction when no target is recovered."""
    train = read_split(spark, input_dir, "train")
    layout = read_series_layout(spark, input_dir, train)
    return compute_error_curve(_build_scoring_rows(train, layout), len(layout.lags))


def best_lag_recompile(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Select the lag cutoff with the lowest training error, and return each row's value recovered below that cutoff."""
    train = read_split(spark, input_dir, "train")
    layout = read_series_layout(spark, input_dir, train)
    scoring_df = materialize(_build_scoring_rows(train, layout))
    cutoff, score = select_best_cutoff(
        compute_error_curve(scoring_df, len(layout.lags)), len(layout.lags)
    )
    recovered_df = scoring_df.selectExpr(
        ROW_ID,
        f"IF(lag < {cutoff}, value, 0) AS compiled_leak",
        f"{cutoff} AS best_lag",
    )
    return recovered_df.withColumn("best_score", lit(score).cast("double"))


def value_recovery_run(
    spark: SparkSession,
    input_dir: InputDirs,
    output_dir: str | None = None,
    predictions: str | None = None,
    cutoff: int | None = None,
    header_files: Sequence[str] = (),
    repairs: Mapping[str, str] = DEFAULT_FIELD_REPAIRS,
    template: str | None = None,
) -> DataFrame:
    """Override test predictions with recovered targets and report match statistics.

    ``predictions`` is the path to a CSV file. If omitted, any model's predictions stored in ``output_dir`` for these
    inputs are reused without being modified; the default model is fitted only if none exist. Test targets are
    recovered at lags below ``cutoff``, by default all but the last. ``header_files`` optionally defines the column
    groups instead of the groups table. ``template`` is a CSV file of the ids to export; it does not affect which rows
    are stored and returned.
    """
    root_outputs = Outputs(spark, output_dir)
    groups = GroupSource(header_files, repairs)
    prediction_source = predictions or any_predict_stage(input_dir, root_outputs)
    return run_recovery_stage(
        input_dir,
        root_outputs,
        prediction_source,
        groups,
        cutoff,
        template,
        reuse=False,
    ).outputs.load(RECOVERED)


def run_recovery_stage(
    input_dir: InputDirs,
    root_outputs: Outputs,
    prediction_source: Stage | str,
    groups: GroupSource,
    cutoff: int | None,
    template: str | None = None,
    reuse: bool = True,
) -> Stage:
    """Override the predictions from a stage or CSV file with recovered targets.

    Writes the final predictions and the per-lag statistics and matches under ``root_outputs``.
    """
    spark = root_outputs.spark
    is_file = isinstance(prediction_source, str)

    def build_stage(outputs: Outputs) -> None:
        input_predictions = (
            read_predictions(spark, prediction_source)
            if is_file
            else stored_predictions(prediction_source)
        )
        train, test = read_parsed_splits(input_dir, root_outputs).values()
        layout = read_series_layout(spark, input_dir, train, groups)
        match_test = partial(
            _match_test_rows, outputs, test, layout, resolve_cutoff(layout, cutoff)
        )
        best_lag, first_matches = run_concurrently(
            spark, [partial(_tune_cutoff, outputs, train, layout), match_test]
        )
        predictions = input_predictions.withColumn("model_prediction", col(TARGET))
        corrected_df = override(
            predictions, first_matches, ROW_ID, TARGET, "value"
        ).selectExpr(
            ROW_ID,
            f"value AS {RECOVERED}",
            "lag AS recovered_lag",
            "model_prediction",
            TARGET,
        )
        stored_df = outputs.store(
            RECOVERED, corrected_df.withColumn("best_lag", lit(best_lag))
        )
        export_predictions(outputs, stored_df.select(ROW_ID, TARGET), template)

    cache_key = {
        "predictions": (
            files.signature(spark, prediction_source)
            if is_file
            else prediction_source.build_id
        ),
        "groups": groups.signature(spark, input_dir),
        "cutoff": cutoff,
        "template": template and files.signature(spark, template),
        **get_table_signatures(spark, input_dir, list(WIDE_TABLES.values())),
    }
    return run_stage(root_outputs, "recover", cache_key, build_stage, reuse)


class PredictionStore:
    """Keyed table of ``(id, target)`` predictions that supports row-level upserts of recovered targets."""

    def __init__(self, outputs: Outputs):
        self._outputs = outputs
        self._table = KeyedTable(
            outputs.spark, outputs.path("prediction_store"), [ROW_ID]
        )

    def put(self, predictions: DataFrame, change_id: str) -> bool:
        """Upsert a model's predictions."""
        return self._table.upsert(
            predictions.selectExpr(ROW_ID, TARGET, "false AS overridden"), change_id
        )

    def merge_recovered(
        self, table: DataFrame, layout: SeriesLayout, change_id: str
    ) -> bool:
        """Recover targets from a wide table and update only the matching stored rows. This is idempotent."""
        updates = attach(
            recover_targets(table, layout), self._table.read(), [ROW_ID], "left_semi"
        )
        return self._table.upsert(
            updates.selectExpr(ROW_ID, f"value AS {TARGET}", "true AS overridden"),
            change_id,
        )

    def export(self) -> DataFrame:
        """Write the current predictions as CSV and return them."""
        return self._outputs.deliver(PREDICTIONS, self._table.read())


def _build_scoring_rows(train: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return each row's target, fallback prediction and first match, scanning ``train`` only once."""
    extra_columns = {TARGET: TARGET, "fallback": "_guess"}
    digests = materialize_digests(
        compute_window_digests(
            with_log_fallback(train, "_guess"), layout, extra_columns
        )
    )
    return attach(
        digests.select(ROW_ID, *extra_columns),
        select_first_matches(match_digests(digests, layout.lags)),
        [ROW_ID],
    )


def _tune_cutoff(outputs: Outputs, train: DataFrame, layout: SeriesLayout) -> int:
    """Export per-lag training statistics and return the best cutoff.

    In each exported row, the score excludes matches at that row's lag, while the count includes them.
    """
    n_lags = len(layout.lags)
    scoring_df = materialize(_build_scoring_rows(train, layout))
    scores = materialize(compute_error_curve(scoring_df, n_lags))
    coverage = compute_coverage_curve(
        scoring_df.where("lag IS NOT NULL").drop(TARGET),
        n_lags,
        scoring_df.select(ROW_ID, TARGET),
    )
    curves = attach(
        scores.withColumnRenamed("cutoff", "lag"),
        coverage.withColumnRenamed("max_lag", "lag"),
        ["lag"],
    )
    outputs.export("train_lags", curves)
    cutoff, score = select_best_cutoff(scores, n_lags)
    outputs.report(best_lag=cutoff, best_score=score)
    return cutoff


def _match_test_rows(
    outputs: Outputs, test: DataFrame, layout: SeriesLayout, cutoff: int
) -> DataFrame:
    """Export per-lag counts and matches for the test split, and return its first matches below ``cutoff``."""
    matches = materialize(find_shifted_matches(test, layout).where("value != 0"))
    counts = compute_coverage_curve(select_first_matches(matches), len(layout.lags))
    outputs.export("test_lags", counts.selectExpr("max_lag AS lag", "leaky_count"))
    outputs.export(
        LAG_MATCHES,
        pivot_matches_by_lag(test.select(ROW_ID), matches, layout.lags, cutoff),
    )
    outputs.report(test_cutoff=cutoff)
    return select_first_matches(matches, cutoff)
