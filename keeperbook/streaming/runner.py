"""Start streaming queries that write their micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keeperbook.session import materialize, no_rows
from keeperbook.sinks.store import Store

# Receives a micro-batch and its batch ID, a zero-padded string that sorts in batch order.
BatchHandler = Callable[[DataFrame, str], None]


def start(
    store: Store,
    checkpoint_name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler``.

    ``every`` is the trigger interval. Without it, the query processes all available input and stops.
    Progress is checkpointed in the store under ``checkpoint_name``, so a restarted query resumes.
    An interrupted batch is replayed with the same batch ID, so the handler must be idempotent.
    """
    schema = ", ".join(
        f"`{column}` {sql_type}" for column, sql_type in stream_df.dtypes
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch belongs to the stream's private session, where AQE may be disabled. The union moves
        # it to the store's session. Materialize it once, since evaluating it also commits the state.
        handler(
            no_rows(store.spark, schema).union(materialize(batch_df)),
            f"{batch_id:012d}",
        )

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.stream_checkpoint(checkpoint_name))
        .foreachBatch(process_batch)
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=every).start()
