"""Write a stream to stored tables with exactly-once semantics.

Source rows can arrive weeks late and must still be processed, so these streams have no watermark. State
is therefore kept in stored tables rather than in a state store, which could never evict it.
The batch ID is committed together with the batch's rows, so replaying a batch after a restart is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from patronlens.scratch import scratch_scope


def run_stream(
    stream: DataFrame,
    stream_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Pass each micro-batch and its ID to ``batch_handler``, resuming from the checkpoint in ``stream_dir``.

    With an ``interval`` such as ``5 minutes``, the query runs until stopped. Otherwise it processes all
    available data and returns. Every action on a batch recomputes it, so a handler that uses it more
    than once should ``materialize`` it; the resulting scratch data is cleaned up after each batch.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.trigger(**trigger).foreachBatch(handle_batch)
    query = writer.start(checkpointLocation=f"{stream_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
