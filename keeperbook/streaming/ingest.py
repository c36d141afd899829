"""Streaming ingestion into the transaction table.

These streams are stateless and set no watermark, since a watermark would drop late rows. Instead,
each micro-batch is deduplicated against only the stored rows for its own dates and times.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keeperbook.config import TRACKED_PROGRAM
from keeperbook.jobs.history import insert_missing_rows
from keeperbook.jobs.ingest import load_parsed_responses
from keeperbook.plans.transactions import build_keeper_history
from keeperbook.plans.windows import Delivery, parse_bodies
from keeperbook.sinks.store import Store
from keeperbook.sources.instructions import flatten_feed
from keeperbook.streaming import runner


def follow_responses(
    store: Store,
    responses: DataFrame,
    every: str | None = None,
    program: str = TRACKED_PROGRAM,
) -> StreamingQuery:
    """Ingest API responses as they arrive, for both live and historical windows."""

    def load_batch(parsed_df: DataFrame, batch_id: str) -> None:
        load_parsed_responses(store, Delivery.of(parsed_df))

    return runner.start(
        store, "responses", parse_bodies(responses, program), load_batch, every
    )


def follow_feed(
    store: Store,
    feed: DataFrame,
    every: str | None = None,
    program: str = TRACKED_PROGRAM,
) -> StreamingQuery:
    """Append each keeper transaction in the feed once, even with duplicate or late deliveries."""

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        insert_missing_rows(store, batch_df)

    return runner.start(
        store,
        "feed",
        build_keeper_history(flatten_feed(feed), program),
        append_batch,
        every,
    )
