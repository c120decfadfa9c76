"""Run a streaming query whose micro-batches are merged into stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from roofatlas.scratch import short_lived_scratch
from roofatlas.sinks.versioned import TransactionId


def run_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, TransactionId], None],
    output: str,
    follow: bool,
) -> None:
    """Call `apply_batch` on each micro-batch of data that arrived since the last run; with `follow`, run continuously.

    The checkpoint is stored in ``{output}/progress``. After a restart, Spark replays the unfinished batch with the same
    batch ID, so a table that has already committed its `TransactionId` skips it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            apply_batch(batch_df, TransactionId("stream", batch_id))

    writer = stream.writeStream.option(
        "checkpointLocation", f"{output}/progress"
    ).foreachBatch(process_batch)
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
