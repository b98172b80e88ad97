"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmatlas.sources.warehouse import Draft, Warehouse


def start_warehouse_sink(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], Sequence[Draft]],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes each micro-batch's drafts atomically with its batch ID.

    Spark replays a batch if it stopped before committing it. The published batch ID identifies such replays,
    and the checkpoint is stored in the warehouse so that the two stay in sync. The query runs once per
    ``trigger_interval``, such as '5 minutes'; without one, it processes all available data and stops.
    """
    last_batch_key = f"last_batch_of_{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.notes.get(last_batch_key, -1):
            # A replayed batch must still be computed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        warehouse.publish(*write_batch(batch_df), **{last_batch_key: batch_id})
        warehouse.tidy()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.root / "streams" / name))
        .trigger(**trigger)
        .foreachBatch(publish_batch)
        .start()
    )
