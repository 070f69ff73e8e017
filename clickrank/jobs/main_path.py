"""End-to-end pipeline from click messages to published recommendations."""

from clickrank.functions.instants import WINDOW_MS
from clickrank.jobs.refresh import RefreshReport, refresh_recommendations
from clickrank.operators.ranking import BY_PRODUCT, TOP_TEN, RankingConfig
from clickrank.sinks.serving import ServingStore
from clickrank.sinks.warehouse import Warehouse
from clickrank.sources.topics import Topic
from clickrank.streaming.counters import count_by_event_time
from clickrank.streaming.runner import StreamOptions, StreamReport, monitor_query


def run_recommendation_pipeline(
    clicks: Topic,
    count_log: Topic,
    order_files: str,
    warehouse: Warehouse,
    store: ServingStore,
    options: StreamOptions,
    rule: RankingConfig = TOP_TEN,
    window_ms: int = WINDOW_MS,
) -> tuple[StreamReport, RefreshReport]:
    """Aggregate pending clicks into the count log, then refresh recommendations from it.

    The stream resumes from its checkpoint and the refresh overwrites its outputs, so rerunning
    after a failure at any stage gives the same result. Ties are broken by ascending product id,
    because a window's counts are written in parallel and have no deterministic order.
    """
    if options.period_seconds is not None:
        raise ValueError(
            "the refresh follows the count, so the count cannot poll without end"
        )
    stream_report = monitor_query(
        count_by_event_time(clicks, count_log, options, window_ms)
    )
    refresh_report = refresh_recommendations(
        count_log, order_files, warehouse, store, rule, BY_PRODUCT, options.strict
    )
    return stream_report, refresh_report
