"""Persisted pipeline stages whose outputs later runs can reuse instead of recomputing."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from tallyloom.runtime import run_concurrently
from tallyloom.sources import files
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.tables import (
    InputDirs,
    normalize_input_dirs,
    locate_table,
    read_table,
    convert_csv_to_parquet,
    get_table_signatures,
)

MANIFEST_FILE = "_stage.json"


@dataclass(frozen=True)
class Stage:
    """A completed stage. ``build_id`` changes on every build, so downstream stages can use it to detect rebuilds."""

    name: str
    outputs: Outputs
    build_id: str
    reused: bool


def run_stage(
    root: Outputs,
    name: str,
    dependencies: Mapping[str, Any],
    build: Callable[[Outputs], object],
    reuse: bool = True,
) -> Stage:
    """Call ``build`` to write the directory ``name`` under ``root``, unless a completed result can be reused.

    ``dependencies`` describes the stage's inputs, upstream stages and settings. The manifest is invalidated
    before the first write and finalized after the last, so an interrupted run is never treated as complete.
    The stage is also rebuilt if its output tables are corrupted or any entry in ``dependencies`` has changed.
    Omitted entries, such as an input that has since been archived, are not compared.
    """
    if reuse and (completed_stage := find_completed_stage(root, name, dependencies)):
        return completed_stage
    spark = root.spark
    outputs = Outputs(spark, root.path(name))
    files.write_json(spark, outputs.path(MANIFEST_FILE), {"finished": False})
    build(outputs)
    build_id = uuid.uuid4().hex
    manifest = {
        "finished": True,
        "build_id": build_id,
        "basis": dependencies,
        "tables": _get_output_signatures(outputs),
    }
    files.write_json(spark, outputs.path(MANIFEST_FILE), manifest)
    return Stage(name, outputs, build_id, reused=False)


def find_completed_stage(
    root: Outputs, name: str, dependencies: Mapping[str, Any]
) -> Stage | None:
    """Return the stage that ``run_stage`` would reuse for these ``dependencies``, or None."""
    outputs = Outputs(root.spark, root.path(name))
    manifest = files.read_json(root.spark, outputs.path(MANIFEST_FILE)) or {}
    expected = json.loads(json.dumps(dependencies))
    if not manifest.get("finished") or any(
        manifest["basis"].get(key) != value for key, value in expected.items()
    ):
        return None
    is_intact = manifest["tables"].items() <= _get_output_signatures(outputs).items()
    return (
        Stage(name, outputs, manifest["build_id"], reused=True) if is_intact else None
    )


def prepare_parquet_inputs(
    input_dir: InputDirs, root: Outputs, names: Sequence[str]
) -> InputDirs:
    """Return input directories that provide the named tables as Parquet, converting each CSV once in its own stage."""
    spark = root.spark

    def convert_table(name: str) -> str:
        def build(outputs: Outputs) -> None:
            convert_csv_to_parquet(
                read_table(spark, input_dir, name),
                input_dir,
                name,
                partial(outputs.store, name),
            )

        return run_stage(
            root,
            f"parsed/{name}",
            get_table_signatures(spark, input_dir, [name]),
            build,
        ).outputs.folder

    csv_tables = [
        name
        for name in names
        if (locate_table(spark, input_dir, name) or "").endswith(".csv")
    ]
    return [
        *run_concurrently(spark, [partial(convert_table, name) for name in csv_tables]),
        *normalize_input_dirs(input_dir),
    ]


def _get_output_signatures(outputs: Outputs) -> dict[str, str]:
    names = files.list_names(outputs.spark, outputs.folder)
    tables = [name for name in names if name.endswith((".parquet", ".csv"))]
    return {
        table: files.signature(outputs.spark, outputs.path(table)) for table in tables
    }
