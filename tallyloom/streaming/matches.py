"""Sequence matching over a stream of wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.operators.matching import (
    MATCH_KEY,
    SeriesLayout,
    count_overlaps,
    compute_window_digests,
)
from tallyloom.streaming.sinks import StoredStream, upsert_stream


def keep_matches(
    rows: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    layout: SeriesLayout,
    lag: int = 0,
) -> StoredStream:
    """Maintain the matches at the given lag, with columns ``id``, ``partner_id`` and ``matched_value``.

    The state holds head and tail counts per digest. A match is upserted when both counts reach one,
    regardless of arrival order, and deleted when either count exceeds one.
    """
    overlaps_df = count_overlaps(compute_window_digests(rows, layout), [lag]).where(
        "n_heads > 0 AND n_tails > 0"
    )
    return upsert_stream(
        overlaps_df.withColumnRenamed("value", "matched_value"),
        folder,
        MATCH_KEY,
        interval,
        deleted=expr("n_heads > 1 OR n_tails > 1"),
        hidden=[*MATCH_KEY, "n_heads", "n_tails"],
    )
