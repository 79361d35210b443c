"""Helper for starting checkpointed ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and checkpoints under ``output_dir``.

    Spark may replay the last batch after a restart, so ``write_batch`` must be idempotent.

    Args:
        trigger_interval: a processing-time interval like '1 minute' to run indefinitely. If omitted, the
            query processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/_progress")
    return writer.foreachBatch(write_batch).trigger(**trigger).start()
