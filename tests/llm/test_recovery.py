"""Tests that jobs recompute identical results after losing shuffle outputs, as happens on executor failure."""

import pytest

from tallyloom.llm.jobs import (
    conversation_prefixes,
    embedding_neighbours,
    language_model_scores,
    simhash_groups,
    source_divergence,
)
from tests.support import assert_tables_equal, get_sample_dir


@pytest.mark.parametrize(
    "job",
    [simhash_groups, embedding_neighbours, source_divergence, conversation_prefixes],
)
def test_recomputes_same_result_after_shuffle_output_loss(spark, large_scale, job):
    result = job(spark, get_sample_dir("sf0.01"))
    expected = result.toArrow()
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    last_shuffle_id = max(
        map(int, tracker.shuffleStatuses().keys().mkString(",").split(","))
    )

    tracker.removeOutputsOnExecutor("driver")
    assert tracker.getNumAvailableOutputs(last_shuffle_id) == 0
    assert_tables_equal(result, expected)
    assert tracker.getNumAvailableOutputs(last_shuffle_id) > 0


def test_language_model_scores_depend_only_on_shared_storage(spark, large_scale):
    result = language_model_scores(spark, get_sample_dir("sf0.01"))
    expected = result.toArrow()
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    assert_tables_equal(result, expected)
