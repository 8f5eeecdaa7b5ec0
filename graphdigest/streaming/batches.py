"""Exactly-once writes of streaming micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from graphdigest.runtime.staging import keep, scratch_folder
from graphdigest.sources.store import Store


def into_store(
    stream_df: DataFrame,
    output: str,
    batch_fn: Callable[[DataFrame, Store], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer, with no trigger set, that calls ``batch_fn`` with each micro-batch and the store in ``output``.

    ``batch_fn`` must commit at most once. That commit records the batch id, so a batch that Spark
    replays after a restart is detected and skipped. ``mode`` is Spark's output mode.
    """
    spark = stream_df.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark) as scratch:
            # Materializing the batch runs its stateful operators only once. Reading it back in the caller's
            # session restores adaptive query execution, which Spark disables for stateful streams.
            staged_batch = keep(batch, scratch)
            store = Store.open(spark, output)
            if batch_id > store.notes.get("batch_id", -1):
                batch_fn(staged_batch, store.noting(batch_id=batch_id))

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{output}/_progress")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
