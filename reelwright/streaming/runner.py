"""Run streaming queries from their checkpoints with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelwright.storage import scratch
from reelwright.storage.warehouse import Warehouse


def run_available_now(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all unread input with ``foreachBatch``, then stop.

    Spark replays the last micro-batch after a failure, so ``write_batch`` must be idempotent.
    Each micro-batch's scratch tables are removed after it is written.
    """

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(warehouse.spark):
            write_batch(batch_df, batch_id)

    run_until_caught_up(
        warehouse,
        checkpoint_name,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(write_with_cleanup),
    )


def run_until_caught_up(
    warehouse: Warehouse,
    checkpoint_name: str,
    writer: DataStreamWriter,
    output_path: str | None = None,
) -> None:
    """Run a streaming query from its checkpoint until all available input is written."""
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", warehouse.path(f"checkpoints/{checkpoint_name}")
    )
    writer.start(output_path).awaitTermination()
