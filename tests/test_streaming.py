"""Tests for streaming jobs with late and duplicate records, restarting the query between batches."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from tallyloom.operators.matching import SeriesLayout
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.streaming.applications import enrich_applications
from tallyloom.streaming.histories import (
    keep_latest_decisions,
    keep_payment_totals,
    keep_recent_lateness,
)
from tallyloom.streaming.matches import keep_matches
from tallyloom.streaming.sinks import read_parquet_stream
from tests.support import create_df, collect_sorted_rows, stop, table_of


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes one input file per batch, runs the job until caught up and returns its output."""

    def run_job(job, *batches):
        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), batches[0].schema, files_per_batch=1
        )
        return job(stream_df, str(tmp_path / "output")).result()

    return run_job


def create_payments_df(spark, *rows):
    return table_of(
        spark,
        "installments_payments",
        "sk_id_curr days_instalment days_entry_payment amt_payment",
        rows,
    )


def test_totals_are_exactly_once_after_crash_between_write_and_checkpoint(
    spark, deliver, monkeypatch
):
    initial_df = create_payments_df(spark, (1, -10, -8, 5), (2, -10, None, None))
    deliver(keep_payment_totals, initial_df)
    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", lambda *args: stop(original_upsert(*args)))
        deliver(keep_payment_totals, create_payments_df(spark, (1, -10, -8, 5)))
    assert collect_sorted_rows(
        deliver(keep_payment_totals, create_payments_df(spark, (1, -900, -904, 1)))
    ) == [
        (1, 3, 2, pytest.approx(2 / 3), 0.0, 2.0, pytest.approx(12), 11.0),
        (2, 1, 0, 0.0, None, None, None, 0.0),
    ]


def test_latest_decisions_handle_out_of_order_and_duplicate_records(spark, deliver):
    columns = "sk_id_curr sk_id_prev days_decision name_contract_status"
    create_decisions_df = partial(table_of, spark, "previous_application", columns)
    deliver(
        keep_latest_decisions,
        create_decisions_df([(1, 10, -5, "Approved"), (2, 20, -5, "Approved")]),
    )
    next_df = create_decisions_df(
        [
            (1, 10, -5, "Approved"),
            (1, 11, -9, "Refused"),
            (1, 12, None, "Refused"),
            (2, 21, -5, None),
        ]
    )
    assert collect_sorted_rows(deliver(keep_latest_decisions, next_df)) == [
        (1, 10, -5.0, "Approved", 1, 0, 3),
        (2, 21, -5.0, None, 0, 0, 2),
    ]


def test_late_arriving_payment_is_merged_into_latest_k_payments(spark, deliver):
    job = partial(keep_recent_lateness, k=3)
    initial_df = create_payments_df(
        spark, (1, -10, -6, 1), (1, -30, -30, 1), (1, -40, None, None), (2, -1, -2, 1)
    )
    assert collect_sorted_rows(deliver(job, initial_df)) == [
        (1, 3, pytest.approx(1 / 3), 2.0, None),
        (2, 1, 0.0, -1.0, 0.0),
    ]
    late_df = create_payments_df(spark, (1, -20, -18, 1), (1, -99, 0, 1))
    assert collect_sorted_rows(deliver(job, late_df)) == [
        (1, 3, pytest.approx(2 / 3), 2.0, -2.0),
        (2, 1, 0.0, -1.0, 0.0),
    ]


def test_match_is_added_once_both_rows_arrive_and_retracted_when_ambiguous(
    spark, deliver
):
    schema = "id string, a double, b double, c double, d double"
    job = partial(keep_matches, layout=SeriesLayout({0: list("abcd")}, primary=0))
    assert (
        collect_sorted_rows(deliver(job, create_df(spark, schema, [("B", 7, 6, 5, 4)])))
        == []
    )
    matching_df = create_df(spark, schema, [("A", 5, 4, 3, 2), ("C", None, 8, 7, 6)])
    assert collect_sorted_rows(deliver(job, matching_df)) == [
        ("A", "B", 7.0),
        ("B", "C", 0.0),
    ]
    assert collect_sorted_rows(
        deliver(job, create_df(spark, schema, [("D", 99, 98, 5, 4)]))
    ) == [("B", "C", 0.0)]


def test_each_application_is_enriched_once(spark, deliver, any_scale):
    columns = "sk_id_curr name_education_type occupation_type ext_source_2 amt_annuity amt_credit"
    create_applications_df = partial(table_of, spark, "application_test", columns)
    train_df = create_applications_df(
        [
            (1, "school", "cook", 0.25),
            (2, "school", "cook", 0.75),
            (3, "school", None, 0.9),
        ]
    )
    loans = [(7, 1, 4), (7, None, 4), (8, 1, 0)]
    bureau_df = table_of(
        spark, "bureau", "sk_id_curr amt_credit_sum_debt amt_credit_sum", loans
    )
    job = partial(enrich_applications, train=train_df, bureau=bureau_df)
    deliver(job, create_applications_df([(7, "school", "cook", 0.75, 1, 10)]))
    assert collect_sorted_rows(
        deliver(
            job,
            create_applications_df(
                [(8, "school", None, 0.1, 1, 0), (9, "school", "cook")]
            ),
        )
    ) == [
        (7, 0.1, 0.5, 0.25, 2, 0.125),
        (8, None, None, None, 1, None),
        (9, None, 0.5, None, None, None),
    ]


def test_micro_batches_avoid_full_table_scans(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "read", stop)
    applications_df, bureau_df = (
        table_of(spark, name, "sk_id_curr", [(1,)])
        for name in ("application_test", "bureau")
    )
    jobs = {
        "recent": (
            keep_recent_lateness,
            [create_payments_df(spark, (1, -day, 0, 1)) for day in (1, 2)],
        ),
        "enriched": (
            partial(enrich_applications, train=applications_df, bureau=bureau_df),
            [applications_df],
        ),
    }
    for name, (job, batches) in jobs.items():
        for batch_df in batches:
            batch_df.write.mode("append").parquet(f"{tmp_path}/{name}/inbox")
        query = job(
            read_parquet_stream(
                spark, f"{tmp_path}/{name}/inbox", batches[0].schema, 1
            ),
            f"{tmp_path}/{name}",
        ).query
        query.awaitTermination()
        assert query.lastProgress.batchId == len(batches) - 1
