"""End-to-end value pipeline, from the wide tables to the final predictions, in resumable stages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from tallyloom.plans.value.inputs import GroupSource, validate_inputs
from tallyloom.plans.value.models import VALUE_MODEL, predict_stage, value_learner
from tallyloom.plans.value.recovery import run_recovery_stage
from tallyloom.sources.column_groups import DEFAULT_FIELD_REPAIRS
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.stages import Stage
from tallyloom.sources.tables import InputDirs

STAGES = ("predict", "recover")


def value_flow(
    spark: SparkSession,
    input_dir: InputDirs,
    output_dir: str,
    stage: str = STAGES[-1],
    trees: int = VALUE_MODEL.trees,
    settings: Mapping[str, Any] | None = None,
    template: str | None = None,
    cutoff: int | None = None,
    header_files: Sequence[str] = (),
    repairs: Mapping[str, str] = DEFAULT_FIELD_REPAIRS,
) -> list[Stage]:
    """Run the value pipeline through ``stage``, reusing completed stages from ``output_dir``.

    Mismatched value columns, or groups that reference unknown columns, fail the run before the model is fitted.
    Resuming a run interrupted during 'recover' does not refit the model. See ``value_prediction_run`` and
    ``value_recovery_run`` for the other parameters.
    """
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    groups = GroupSource(header_files, repairs)
    validate_inputs(spark, input_dir, groups if stage == "recover" else None)
    root_outputs = Outputs(spark, output_dir)
    stages = [
        predict_stage(input_dir, root_outputs, value_learner(trees, settings), template)
    ]
    if stage == "recover":
        stages.append(
            run_recovery_stage(
                input_dir, root_outputs, stages[-1], groups, cutoff, template
            )
        )
    root_outputs.report(
        reused_stages=[completed.name for completed in stages if completed.reused]
    )
    return stages
