"""Compare jobs with their reference SQL on tables with nulls, duplicates and a skewed applicant key."""

import importlib
import importlib.util

import pytest

from tallyloom.cli import jobs
from tests.support import assert_tables_equal, run_sql

JOBS_WITH_LARGE_DATA_PATH = [
    "installment_history_stats",
    "one_hot_encode",
    "peer_group_stats",
    "series_components",
    "shared_window_join",
]


def get_reference_sql(job_name):
    module_name = f"{jobs()[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_DATA_PATH)
def test_job_matches_reference_sql_with_skewed_groups(
    spark, rough_dir, large_scale, name
):
    assert_tables_equal(
        jobs()[name](spark, rough_dir), run_sql(rough_dir, get_reference_sql(name))
    )
