"""Random sampling with an exact sample size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import first

from tallyloom.functions.names import quote_all
from tallyloom.operators.joins import LookupTable
from tallyloom.runtime import materialize

COPIES_PER_CHUNK = 100_000


def sample_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, or all rows if there are fewer. Deterministic for a given seed.

    Rows are ranked by a hash of the seed, their values and their index among duplicates. Duplicates are therefore sampled
    independently, and the result does not depend on file layout, format or row order. Selection shuffles only 64-bit
    digests, regardless of the table's width. A second scan then fetches the selected rows.
    """
    columns = quote_all(df.columns)
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(
        [f"{seed}L", *columns, *[f"{column} IS NULL" for column in columns]]
    )
    hashed_df = df.selectExpr(
        f"xxhash64({hash_args}) AS digest", f"struct({', '.join(columns)}) AS row"
    )
    sort_keys_df = _replicate_rows(hashed_df.groupBy("digest").count()).selectExpr(
        "digest", f"shiftrightunsigned(xxhash64(digest, copy), 11) / {2**53}D AS ticket"
    )
    sampled_digests = LookupTable.of(
        _take_lowest_hashes(sort_keys_df, sample_size, df.count())
        .groupBy("digest")
        .count()
    )
    sampled_df = (
        sampled_digests.join(hashed_df, ["digest"], "inner")
        .groupBy("digest", "count")
        .agg(first("row").alias("row"))
    )
    return _replicate_rows(materialize(sampled_df)).select("row.*")


def _take_lowest_hashes(
    sort_keys_df: DataFrame, sample_size: int, n_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``ticket``, prefiltering so only candidates are stored and sorted."""
    threshold = (sample_size + 6 * math.sqrt(sample_size) + 10) / max(n_rows, 1)
    while threshold < 1:
        candidates_df = materialize(sort_keys_df.where(f"ticket < {threshold!r}D"))
        if candidates_df.count() >= sample_size:
            sort_keys_df = candidates_df
            break
        threshold *= 2
    return sort_keys_df.orderBy("ticket", "digest").limit(sample_size)


def _replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, indexed by ``copy``. Large counts are split into chunks across tasks."""
    extra_chunks_df = counts_df.where(f"count > {COPIES_PER_CHUNK}").selectExpr(
        "*",
        f"explode(sequence({COPIES_PER_CHUNK}L, count - 1, {COPIES_PER_CHUNK}L)) AS first",
    )
    chunks_df = counts_df.selectExpr("*", "0L AS first").union(
        extra_chunks_df.repartition("first")
    )
    return chunks_df.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {COPIES_PER_CHUNK}, count) - 1)) AS copy",
    )
