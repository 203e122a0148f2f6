"""Command-line interface: ``python -m tallyloom JOB --input DIR --output DIR [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tallyloom.plans.risk import (
    applications,
    audits,
    evaluation,
    feature_tables,
    installments,
    intake,
    loans,
    matrices,
    prior_applications,
)
from tallyloom.plans.risk import flow as risk_flow
from tallyloom.plans.risk import models as risk_models
from tallyloom.plans.value import (
    columns,
    features,
    recovery,
    rows,
    series,
    stored_model,
    tuning,
)
from tallyloom.plans.value import flow as value_flow
from tallyloom.plans.value import models as value_models
from tallyloom.runtime import build_session
from tallyloom.sources.outputs import Outputs

_REQUIRED = inspect.Parameter.empty
_build_parser = (
    *(
        intake,
        audits,
        applications,
        loans,
        prior_applications,
        installments,
        matrices,
        evaluation,
    ),
    *(feature_tables, risk_models, risk_flow),
    *(
        columns,
        rows,
        features,
        value_models,
        stored_model,
        tuning,
        recovery,
        series,
        value_flow,
    ),
)


def jobs(
    modules: Sequence[ModuleType] = _build_parser,
) -> dict[str, Callable[..., Any]]:
    """Return jobs by name: public functions, other than ``read_*``, that take ``(spark, input_dir, ...)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _build_parser
) -> None:
    """Run one job. If it returns a table, that is stored as ``result.parquet`` in the output folder."""
    available_jobs = jobs(modules)
    parser = _parser(available_jobs)
    args = parser.parse_args(argv)
    job = available_jobs[args.job]
    settings = dict(args.set)
    if unknown := set(settings).difference(_get_job_defaults(job)):
        parser.error(f"{args.job} has no setting {', '.join(sorted(unknown))}")
    if missing := [
        name
        for name, value in _get_job_defaults(job).items()
        if value is _REQUIRED and name not in settings
    ]:
        parser.error(f"{args.job} needs the setting {', '.join(missing)}")
    if "output_dir" in inspect.signature(job).parameters:
        settings["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result = job(spark, args.input, **settings)
    if isinstance(result, DataFrame):
        Outputs(spark, args.output).store("result", result)


def _parser(
    available_jobs: Mapping[str, Callable[..., Any]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available_jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        defaults = _get_job_defaults(job)
        formatted = {
            key: "REQUIRED" if value is _REQUIRED else json.dumps(value)
            for key, value in defaults.items()
        }
        defaults_help = ", ".join(map("=".join, formatted.items())) or "none"
        subparser.add_argument(
            "--input",
            action="append",
            required=True,
            help="input folder; repeat to search several",
        )
        subparser.add_argument("--output", required=True, help="output folder")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_pair,
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_setting,
            metavar="NAME=VALUE",
            help=f"settings: {defaults_help}",
        )
    return parser


def _get_job_defaults(job: Callable[..., Any]) -> dict[str, Any]:
    """Return a job's configurable parameters and their default values."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.name != "output_dir"
    }


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _setting(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, value = _pair(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
