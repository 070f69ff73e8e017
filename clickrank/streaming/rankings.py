"""Streaming queries that maintain product rankings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickrank.jobs.refresh import write_and_publish_ranking
from clickrank.operators import count_log as log_ops
from clickrank.operators.messages import decode_counts, is_object
from clickrank.operators.ranking import (
    TOP_TEN,
    RankingConfig,
    top_products,
    top_products_by,
)
from clickrank.operators.rows import stack
from clickrank.sinks.serving import ServingStore
from clickrank.sinks.tables import AppendTable, VersionedTable
from clickrank.sinks.warehouse import Table
from clickrank.sources.topics import EARLIEST, Topic
from clickrank.storage import materialized
from clickrank.streaming.clock import heartbeat_stream
from clickrank.streaming.runner import StreamOptions, for_each_batch, validate_messages
from clickrank.streaming.windows import tumbling_counts


def start_recommendation_refresh(
    count_log: Topic,
    read_orders: Callable[[], DataFrame],
    mart: Table,
    store: ServingStore,
    options: StreamOptions,
    config: RankingConfig = TOP_TEN,
) -> StreamingQuery:
    """Start a query that refreshes the mart and serving keys per trigger without replaying the log.

    The few messages that determine the latest window are stored alongside the checkpoint. Each
    micro-batch is merged into them, so an empty or stale batch cannot roll the ranking back. The
    refresh also runs when the log is idle, since orders may have changed and the list key expires.
    """
    snapshot_table = VersionedTable(
        mart.spark, f"{options.checkpoint}/latest_window", log_ops.DECODED_SCHEMA
    )

    def refresh_ranking(batch_df: DataFrame, token: str) -> None:
        with materialized(batch_df.filter(is_object())) as incoming:
            snapshot_table.update(
                lambda existing: log_ops.get_snapshot_messages(
                    stack(incoming, existing)
                ),
                token,
            )
        counts = log_ops.get_latest_window_snapshot(snapshot_table.read())
        write_and_publish_ranking(
            top_products(counts, read_orders(), config, log_ops.FIRST_SEEN_COLUMNS),
            mart,
            store,
        )

    messages = count_log.read_stream(options.checkpoint, options.start or EARLIEST)
    decoded = validate_messages(decode_counts(messages), options.strict).select(
        *log_ops.DECODED_SCHEMA
    )
    return for_each_batch(
        stack(decoded, heartbeat_stream(decoded).select()), refresh_ranking, options
    )


def rank_closed_windows(
    clicks: DataFrame,
    read_orders: Callable[[], DataFrame],
    history: AppendTable,
    options: StreamOptions,
    config: RankingConfig = TOP_TEN,
) -> StreamingQuery:
    """Start a query that appends each window's ranking as it closes, so no window is skipped.

    All counts for a window are emitted in one micro-batch, so batches can be ranked independently.
    """

    def rank_batch(batch_df: DataFrame, token: str) -> None:
        with materialized(batch_df) as counts:
            if not counts.isEmpty():
                history.append(
                    top_products_by(counts, read_orders(), rule=config), token
                )

    return for_each_batch(tumbling_counts(clicks), rank_batch, options)
