"""A streaming file source, and exactly-once sinks that write a stream to a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StoredStream:
    """A running streaming query and a function that reads the current snapshot of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``folder``, reading at most ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def append_stream(
    stream_df: DataFrame, folder: str, interval: str | None = None
) -> StoredStream:
    """Append each row to a Parquet table exactly once.

    With a trigger ``interval`` such as '1 minute', the query runs indefinitely. Otherwise it stops after
    processing all available data.
    """
    table_path = f"{folder}/table"
    query = (
        _create_stream_writer(stream_df, folder, interval)
        .format("parquet")
        .start(table_path)
    )
    return StoredStream(
        query,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            table_path
        ),
    )


def upsert_stream(
    stream_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    interval: str | None = None,
    *,
    deleted: Column | None = None,
    merge: Callable[[DataFrame, KeyedTable], DataFrame] | None = None,
    bucketed: bool = False,
    hidden: Sequence[str] = (),
) -> StoredStream:
    """Upsert each micro-batch's changed rows by ``keys``, deleting the keys for which ``deleted`` is true.

    ``merge`` computes the changed rows from the micro-batch and the target table. Set ``bucketed`` if it performs
    lookups on that table. ``hidden`` columns are stored but dropped on read. See ``append_stream`` for ``interval``.
    """
    table = KeyedTable(
        stream_df.sparkSession, f"{folder}/table", keys, buckets=None if bucketed else 1
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(
            merge(batch_df, table) if merge else batch_df, f"batch-{batch_id}", deleted
        ):
            # A replayed batch is already in the table, but must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()

    query = (
        _create_stream_writer(stream_df, folder, interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )
    return StoredStream(query, lambda: table.read().drop(*hidden))


def _create_stream_writer(
    stream_df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
