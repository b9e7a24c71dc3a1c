"""Run a stream with the ``availableNow`` trigger: process all available data, checkpoint and stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from formguide.sources.scratch import releasing_intermediates
from formguide.sources.store import Store


def process_available_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each available micro-batch and an idempotency tag that is stable across replays.

    The checkpoint is kept in the store because the tables' commit tags are only valid for that
    checkpoint. Each batch's intermediate results are deleted once it has been processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_intermediates(store.spark):
            handler(batch_df, f"{name}_{batch_id}")

    (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, store: Store, name: str, key: tuple[str, ...]
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregate into the named table and return its contents.

    No watermark is set, because late data must always be counted. Each micro-batch contains full
    aggregate values rather than deltas, so the write is idempotent.
    """
    table = store.table(name, aggregate_df.schema, key=key)
    process_available_batches(
        aggregate_df, store, name, lambda batch_df, _: table.upsert(batch_df), "update"
    )
    return table.read()
