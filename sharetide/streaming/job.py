"""Helpers for starting streaming jobs and awaiting their termination."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sharetide.sources.store import KeyedTable, AppendLog


def create_stream_writer(
    stream_df: DataFrame, folder: str, name: str, every: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``folder``.

    ``every`` is the processing-time trigger interval. If unset, the query processes all available input and stops.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/_progress/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def list_batch_files(
    spark: SparkSession, folder: str, name: str, batch_id: int
) -> DataFrame:
    """Return the ``path`` of each file in a micro-batch, read from the file source's metadata log.

    ``folder`` and ``name`` must match those passed to `create_stream_writer`.
    """
    log_path = f"{folder}/_progress/{name}/sources/0/{{{batch_id},{batch_id}.compact}}"
    return (
        spark.read.schema("path string, batchId long")
        .json(log_path)
        .filter(f"batchId = {batch_id}")
        .select("path")
    )


@dataclass(frozen=True)
class StreamingJob:
    """A job's running ``queries`` and the main ``table`` they maintain."""

    queries: Sequence[StreamingQuery]
    table: KeyedTable | AppendLog

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for the job to terminate and read its table. If one query fails, the others are stopped too."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self.table.read()
