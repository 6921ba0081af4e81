"""Helper for writing micro-batches through a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    *,
    mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID, checkpointing under ``folder``.

    A restart may replay the last batch, so ``write_batch`` must be idempotent. With an ``interval``
    such as "1 minute" the query keeps running; otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
