"""Start streaming queries that pass each micro-batch to an idempotent writer."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that checkpoints offsets and state to ``<out_dir>/checkpoint``.

    On restart, Spark replays the uncommitted batch. Every writer in this package is idempotent,
    so no rows are lost or duplicated.

    Args:
        every: Trigger interval, such as "5 minutes". By default the query processes all
            available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()
