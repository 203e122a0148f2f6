"""CSV ingestion, cleaning and export of applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.cleaning import with_expressions
from tallyloom.operators.outliers import fit_outlier_bounds, mark_outliers
from tallyloom.operators.profiling import table_shapes
from tallyloom.runtime import collect_metadata, run_concurrently, materialize
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.raw_lines import (
    LINE_ID,
    RAW_LINE,
    STATUSES,
    infer_types,
    parse_lines,
)
from tallyloom.sources.schemas import APPLICANT_ID, SCHEMAS
from tallyloom.sources.tables import InputDirs, read_table

DELIVERY_SCHEMA = SCHEMAS["application_test"]

# Columns with no natural upper bound. Scores and housing metrics are normalized, and day counts are bounded by age.
OPEN_ENDED_COLUMNS = """amt_income_total amt_credit amt_annuity amt_goods_price amt_req_credit_bureau_year
    cnt_children cnt_fam_members own_car_age""".split()


def application_csv_ingest(
    spark: SparkSession, input_dir: InputDirs, output_dir: str | None = None
) -> DataFrame:
    """Ingest a raw CSV batch of applications, quarantining invalid lines with a rejection reason.

    Writes typed rows to ``accepted`` and invalid lines, with their file name and raw text, to ``rejected``.
    Returns every line with its status.
    """
    outputs = Outputs(spark, output_dir)
    parsed_df = parse_lines(
        read_table(spark, input_dir, "application_lines"), DELIVERY_SCHEMA
    )
    lines_df = materialize(
        with_expressions(parsed_df, {RAW_LINE: f"IF(status = 'ok', NULL, {RAW_LINE})"})
    )
    accepted_df = lines_df.where("status = 'ok'").selectExpr(LINE_ID, *DELIVERY_SCHEMA)
    rejected_df = lines_df.where("status != 'ok'").selectExpr(
        LINE_ID, "file_name", RAW_LINE, "status AS reason"
    )
    status_counts, *_ = run_concurrently(
        spark,
        [
            lambda: dict(
                collect_metadata(
                    lines_df.groupBy("status").count(), len(STATUSES), "statuses"
                )
            ),
            lambda: outputs.store("accepted", accepted_df),
            lambda: outputs.store("rejected", rejected_df),
        ],
    )
    outputs.report(
        accepted=status_counts.pop("ok", 0),
        rejected=sum(status_counts.values()),
        rejected_by_reason=status_counts,
    )
    return lines_df.selectExpr(LINE_ID, "status", *DELIVERY_SCHEMA)


def csv_type_inference(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Infer each column's type from a full scan of a raw CSV batch, and return it with the per-type value counts."""
    return infer_types(
        read_table(spark, input_dir, "application_lines"),
        APPLICANT_ID,
        len(DELIVERY_SCHEMA),
    )


def csv_export_round_trip(
    spark: SparkSession, input_dir: InputDirs, output_dir: str | None = None
) -> DataFrame:
    """Export the training applications as CSV with a header, then read them back.

    The round trip is lossless, except that empty strings are read back as null.
    """
    return Outputs(spark, output_dir).deliver(
        "applications", read_table(spark, input_dir, "application_train")
    )


def drop_outlier_applications(
    spark: SparkSession,
    input_dir: InputDirs,
    output_dir: str | None = None,
    reach: float = 4.0,
) -> DataFrame:
    """Remove training applicants with an outlier in an amount or count column.

    A value is an outlier if, on a log-like scale, it lies more than ``reach`` interquartile ranges from its
    column's median. The label is not used. Inliers are written unchanged to ``application_train``, so downstream
    jobs read them when this output directory is listed before the raw one. Dropped rows are written to ``outliers``.
    """
    outputs = Outputs(spark, output_dir)
    train_df = read_table(spark, input_dir, "application_train")
    bounds = fit_outlier_bounds(train_df, OPEN_ENDED_COLUMNS, reach)
    flagged_df = mark_outliers(train_df, bounds)
    inliers_df, outliers_df = run_concurrently(
        spark,
        [
            lambda: outputs.store(
                "application_train",
                flagged_df.where("outlying_columns = ''").drop("outlying_columns"),
            ),
            lambda: outputs.store(
                "outliers", flagged_df.where("outlying_columns != ''")
            ),
        ],
    )
    outputs.report(
        limits=bounds, shapes=table_shapes({"kept": inliers_df, "dropped": outliers_df})
    )
    return inliers_df
