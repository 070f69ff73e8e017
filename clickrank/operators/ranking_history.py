"""Historical rankings: refresh replay, rank changes and backtesting against sales."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    nullifzero,
    sequence,
    sort_array,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from clickrank.functions.instants import (
    MINUTE_MS,
    WINDOW_MS,
    floor_div,
    millis_to_timestamp,
    timestamp_to_millis,
    utc_date,
    window_end,
    window_floor,
)
from clickrank.functions.scoring import DEFAULT_WEIGHTS, ScoreWeights, weighted_score
from clickrank.operators.clicks import filter_countable_clicks
from clickrank.operators.count_log import reported_window_end
from clickrank.operators.messages import LOG_POSITION, is_object, is_ok
from clickrank.operators.ordering import (
    add_global_row_number,
    add_running_aggregate,
    top_k_over_spans,
    top_k_per_group,
    with_previous_row,
)
from clickrank.operators.orders import filter_purchases
from clickrank.operators.ranking import (
    TOP_TEN,
    RankingConfig,
    score_sort_order,
    score_products,
    with_sales,
)
from clickrank.operators.rows import filter_not_null, stack
from clickrank.storage import materialize, materialize_with_metrics

REFRESH_MS = 10 * MINUTE_MS

STRATEGIES = {
    "blend": DEFAULT_WEIGHTS,
    "clicks": ScoreWeights(1.0, 0.0),
    "orders": ScoreWeights(0.0, 1.0),
}

_RUNS_PER_SLICE = 10_000


def compute_window_activity(
    clicks: DataFrame, orders: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute ``click_count``, ``units`` and ``total_orders`` per product and window with activity.

    ``total_orders`` is the cumulative units sold before the window's end. Events are first
    aggregated to one row per product and window, so popular products do not skew the running total.
    """
    click_events = filter_countable_clicks(clicks).select(
        "product_id",
        window_end("event_ts_ms", size_ms).alias("window_end_ms"),
        lit(True).alias("click"),
    )
    order_events = filter_not_null(orders, "product_id", "quantity", "order_ts").select(
        "product_id",
        window_end(timestamp_to_millis("order_ts"), size_ms).alias("window_end_ms"),
        "quantity",
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("window_end_ms")
    return (
        stack(click_events, order_events)
        .groupBy("product_id", "window_end_ms")
        .agg(count("click").alias("click_count"), F.sum("quantity").alias("units"))
        .withColumn("total_orders", zeroifnull(F.sum("units").over(cumulative_window)))
    )


def point_in_time_rankings(
    clicks: DataFrame, orders: DataFrame, rule: RankingConfig = TOP_TEN
) -> DataFrame:
    """Return each window's top products using only orders known at its end, to avoid leakage."""
    activity = compute_window_activity(clicks, orders).filter("click_count > 0")
    scored = activity.withColumn("score", weighted_score(rule.weights))
    return top_k_per_group(scored, ["window_end_ms"], score_sort_order(), rule.k)


def compute_ranking_changes(rankings: DataFrame) -> DataFrame:
    """Classify each product's rank change relative to the previous ranked window."""
    ranked_lists = rankings.groupBy("window_end_ms").agg(
        _collect_ranked_products().alias("now")
    )
    ranked_lists = with_previous_row(ranked_lists, "window_end_ms", "now").withColumn(
        "before", coalesce("previous.now", array())
    )
    ranks = ranked_lists.withColumn(
        "product_id", explode(array_union("now", "before"))
    ).select(
        "window_end_ms",
        "product_id",
        _lookup_rank("now").alias("rank_no"),
        _lookup_rank("before").alias("previous_rank_no"),
    )
    current_rank = col("rank_no")
    previous_rank = col("previous_rank_no")
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(current_rank.isNull(), "left")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    return ranks.withColumn("movement", movement)


def find_ranking_streaks(rankings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Find each streak of consecutive windows in which a product was ranked."""
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("window_end_ms")
    )
    # Gaps and islands: the window index minus the row number is constant within a streak.
    streak_id = floor_div("window_end_ms", size_ms) - row_number
    return (
        rankings.withColumn("streak", streak_id)
        .groupBy("product_id", "streak")
        .agg(
            (F.min("window_end_ms") - size_ms).alias("start_ms"),
            F.max("window_end_ms").alias("end_ms"),
            count("*").alias("window_count"),
            F.min("rank_no").alias("best_rank"),
            F.sum("click_count").alias("click_count"),
        )
        .drop("streak")
    )


def run_weight_sweep(
    counts: DataFrame, orders: DataFrame, k: int = 10, baseline_tenths: int = 7
) -> DataFrame:
    """Compare the rankings for click weights of 0 to 10 tenths against the baseline ranking."""
    click_tenths = col("click_tenths")
    scored = (
        with_sales(counts, orders)
        .withColumn("click_tenths", explode(sequence(lit(0), lit(10))))
        .withColumn(
            "score",
            weighted_score(ScoreWeights(click_tenths / 10, (10 - click_tenths) / 10)),
        )
    )
    ranked = top_k_per_group(
        scored, ["window_end_ms", "click_tenths"], score_sort_order(), k
    )
    across_weights = Window.partitionBy("window_end_ms", "product_id")
    baseline_rank = F.max(when(click_tenths == baseline_tenths, col("rank_no"))).over(
        across_weights
    )
    return (
        ranked.withColumn("usual", baseline_rank)
        .groupBy("click_tenths")
        .agg(
            count("*").alias("slots"),
            count("usual").alias("shared_slots"),
            count_if(expr("rank_no = 1 AND usual = 1")).alias("same_leader_windows"),
            count_distinct("product_id").alias("distinct_products"),
        )
    )


def backtest(
    clicks: DataFrame,
    orders: DataFrame,
    strategies: Mapping[str, ScoreWeights] = STRATEGIES,
    k: int = 10,
) -> DataFrame:
    """Compute each strategy's daily hit rate and MRR against purchases in the following window."""
    scores = [
        struct(lit(name).alias("strategy"), weighted_score(weights).alias("score"))
        for name, weights in strategies.items()
    ]
    activity = compute_window_activity(clicks, orders).filter("click_count > 0")
    scored = activity.select("window_end_ms", "product_id", inline(array(*scores)))
    served_rankings = (
        top_k_per_group(scored, ["window_end_ms", "strategy"], score_sort_order(), k)
        .groupBy("window_end_ms", "strategy")
        .agg(_collect_ranked_products().alias("served"))
    )
    order_ts_ms = timestamp_to_millis("order_ts")
    purchases = (
        filter_not_null(filter_purchases(orders), "product_id", "order_ts")
        .groupBy(window_floor(order_ts_ms).alias("window_end_ms"), "product_id")
        .agg(count("*").alias("lines"))
    )
    line_count = col("lines")
    rank_no = _lookup_rank("served")
    tested_lines = F.sum(line_count)
    hit_lines = F.sum(when(rank_no.isNotNull(), line_count).otherwise(0))
    return (
        purchases.join(served_rankings, "window_end_ms")
        .groupBy("strategy", utc_date("window_end_ms").alias("order_date"))
        .agg(
            tested_lines.alias("tested_lines"),
            hit_lines.alias("hit_lines"),
            (hit_lines / tested_lines).alias("hit_rate"),
            (zeroifnull(F.sum(line_count / rank_no)) / tested_lines).alias(
                "mean_reciprocal_rank"
            ),
        )
    )


def replay_refreshes(
    log: DataFrame,
    orders: DataFrame,
    period_ms: int = REFRESH_MS,
    rule: RankingConfig = TOP_TEN,
) -> DataFrame:
    """Reconstruct what each scheduled refresh would have served from the counts received by then.

    The log is not replayed per run. A ranking changes only when a run receives a message for the
    latest window, so each version (``edition``) is ranked once and served until the next one.
    """
    updates = materialize(
        log.groupBy(
            *_run_and_window_columns(period_ms),
            when(is_ok(), col("product_id")).alias("product_id"),
        ).agg(
            F.min(struct(*LOG_POSITION)).alias("first"),
            F.max(struct(*LOG_POSITION, "click_count")).alias("last"),
        )
    )
    versions = materialize(_build_ranking_versions(updates))
    history_window = Window.partitionBy("window_end_ms", "product_id").orderBy(
        "edition"
    )
    valid_until = coalesce(
        lead("edition").over(history_window) - 1, "window_last_edition"
    )
    counts = (
        filter_not_null(updates, "product_id")
        .join(versions, ["run", "window_end_ms"])
        .select(
            "product_id",
            F.min("first").over(history_window).alias("first"),
            F.max("last").over(history_window)["click_count"].alias("click_count"),
            col("edition").alias("since"),
            valid_until.alias("until"),
        )
    )
    scored = score_products(counts, orders, rule.weights)
    return (
        top_k_over_spans(
            scored, "edition", "since", "until", score_sort_order(["first"]), rule.k
        )
        .join(versions, "edition")
        .withColumn("run", explode(sequence("run", "last_run")))
        .withColumn("run_ts", millis_to_timestamp(col("run") * period_ms))
    )


def compute_refresh_staleness(
    log: DataFrame, period_ms: int = REFRESH_MS, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Report whether each scheduled refresh ``served`` a ranking, and how stale that ranking was.

    A run serves nothing before the first message, or while its latest window has no complete
    message. ``age_ms`` is null in those cases and when the window end is unknown.
    ``skipped_windows`` counts the unranked windows between the served window and the previously
    served one.
    """
    window_state = struct("window_end_ms", is_ok().alias("served"))
    by_run, run_bounds = materialize_with_metrics(
        log.select(*_run_and_window_columns(period_ms), "status")
        .groupBy("run")
        .agg(F.max(window_state).alias("news")),
        first=F.min("run"),
        end=F.max("run") + 1,
    )
    runs = log.sparkSession.range(
        run_bounds["first"] or 0, run_bounds["end"] or 0
    ).toDF("run")
    agg_options = {"keys": [], "order": ["run"], "span": _RUNS_PER_SLICE}
    run_states = add_running_aggregate(
        runs.join(by_run, "run", "left"),
        "latest",
        F.max,
        "news",
        inclusive=True,
        **agg_options,
    )
    is_served = col("latest.served").eqNullSafe(True)
    latest_end = nullifzero("latest.window_end_ms")
    served_end = when(is_served, latest_end)
    run_ms = col("run") * period_ms
    windows_advanced = floor_div(served_end, size_ms) - floor_div(
        "served_before", size_ms
    )
    return add_running_aggregate(
        run_states, "served_before", F.max, served_end, **agg_options
    ).select(
        millis_to_timestamp(run_ms).alias("run_ts"),
        is_served.alias("served"),
        latest_end.alias("window_end_ms"),
        try_subtract(run_ms, served_end).alias("age_ms"),
        greatest(windows_advanced - 1, lit(0)).alias("skipped_windows"),
    )


def _run_and_window_columns(period_ms: int) -> list[Column]:
    """Return columns for the first run after a message arrives and its reported window, if any."""
    return [
        (floor_div(timestamp_to_millis("arrival_ts"), period_ms) + 1).alias("run"),
        when(is_object(), reported_window_end()).alias("window_end_ms"),
    ]


def _build_ranking_versions(updates: DataFrame) -> DataFrame:
    """Assign a version to each run that updates the latest window, with the last run it serves."""
    max_window_end = F.max("window_end_ms").alias("window_end_ms")
    by_run, run_bounds = materialize_with_metrics(
        updates.groupBy("run").agg(max_window_end), last=F.max("run")
    )
    agg_options = {"keys": [], "order": ["run"], "span": _RUNS_PER_SLICE}
    run_states = add_running_aggregate(
        by_run, "latest_end", F.max, "window_end_ms", inclusive=True, **agg_options
    )
    update_runs = run_states.filter("window_end_ms = latest_end").select(
        "run", "window_end_ms"
    )
    versions = add_global_row_number(update_runs, ["run"]).withColumnRenamed(
        "rank_no", "edition"
    )
    last_runs = versions.select(col("edition") - 1, col("run") - 1).toDF(
        "edition", "last_run"
    )
    return versions.join(last_runs, "edition", "left").withColumns(
        {
            "last_run": coalesce("last_run", lit(run_bounds["last"])),
            "window_last_edition": F.max("edition").over(
                Window.partitionBy("window_end_ms")
            ),
        }
    )


def _collect_ranked_products() -> Column:
    """Collect the product IDs of one top-k ranking into an array, in rank order."""
    return sort_array(collect_list(struct("rank_no", "product_id")))["product_id"]


def _lookup_rank(ranking_col: str) -> Column:
    return nullifzero(array_position(ranking_col, col("product_id"))).cast("int")
