"""User intent features: activity counts and top category over sliding windows.

Windows are ``INTENT_WINDOW_MINUTES`` long and slide by one minute. Clicks are pre-aggregated by user, minute and
category to reduce skew from hot users, and later steps use those counts. A user's counts change only when an active
minute enters or leaves the window, so they are computed once per run of consecutive identical windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.bits import bit_mask, next_set_bit
from storepulse.functions.clock import (
    SECOND_MS,
    floor_div,
    minute_of,
    minute_to_timestamp,
)
from storepulse.functions.nulls import filled, null_to_unknown, null_to_zero
from storepulse.operators.frames import spread
from storepulse.operators.ordered import running_max, with_running
from storepulse.settings import (
    CART_ADD,
    INTENT_WINDOW_MINUTES,
    LATENESS_SECONDS,
    SEARCH,
    VIEW,
)
from storepulse.sources.schemas import INTENT

COUNTED_EVENTS = {
    "recent_page_views": VIEW,
    "recent_searches": SEARCH,
    "recent_cart_adds": CART_ADD,
}

# Windows per time bucket (the ``stretch`` column). Bucketing distributes an always-active user across tasks.
# Each window in a bucket maps to one bit of a bigint.
_BUCKET_MINUTES = 62
_RUN_KEYS = ("userid", "stretch", "first_end", "last_end")


def filter_attributable_clicks(clicks: DataFrame) -> DataFrame:
    """Return clicks that have both a user ID and a timestamp."""
    return clicks.where(filled("userid", "ts"))


def activity_count_aggs() -> list[Column]:
    """Return aggregate expressions for the total ``events`` count and each type in ``COUNTED_EVENTS``."""
    by_type = [
        F.count_if(F.col("event_type") == event_type).alias(name)
        for name, event_type in COUNTED_EVENTS.items()
    ]
    return [F.count("*").alias("events"), *by_type]


def aggregate_minute_activity(clicks: DataFrame) -> DataFrame:
    """Aggregate activity counts by user, minute index and category."""
    minute = minute_of(F.col("ts")).alias("minute")
    return (
        filter_attributable_clicks(clicks)
        .groupBy("userid", minute, "category")
        .agg(*activity_count_aggs())
    )


def aggregate_intent(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up per-category activity counts into the intent columns, grouped by ``keys``.

    The top category is the one with the most events, with ties broken by ascending category name.
    """
    sort_key = F.when(
        F.col("category").isNotNull(),
        F.struct((-F.col("events")).alias("behind"), "category"),
    )
    top = F.min(sort_key)
    return activity.groupBy(*keys).agg(
        *[null_to_zero(F.sum(name)).alias(name) for name in COUNTED_EVENTS],
        null_to_unknown(top["category"]).alias("active_interest_category"),
        null_to_zero(-top["behind"]).alias("active_interest_events"),
    )


def get_last_closed_minute(clicks: DataFrame) -> DataFrame:
    """Return a single row with the end minute of the latest closed window, which is null if there are no clicks."""
    return filter_attributable_clicks(clicks).agg(
        _last_closed_window_end(F.max("ts")).alias("end_minute")
    )


def compute_intent_runs(clicks: DataFrame) -> DataFrame:
    """Compute intent per user and run of identical windows, whose end minutes span ``first_end`` to ``last_end``."""
    return aggregate_intent(_aggregate_run_activity(clicks), _RUN_KEYS).drop("stretch")


def explode_windows(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per window, identified by ``window_end``."""
    windows = runs.withColumn(
        "end_minute", F.explode(F.sequence("first_end", "last_end"))
    )
    return windows.select("userid", _window_end(), *runs.drop(*_RUN_KEYS).columns)


def user_intent(clicks: DataFrame, until_minute: int | None = None) -> DataFrame:
    """Compute intent per user and non-empty window, optionally limited to windows ending by ``until_minute``."""
    runs = compute_intent_runs(clicks)
    if until_minute is not None:
        cutoff = F.lit(until_minute)
        runs = runs.where(F.col("first_end") <= cutoff).withColumn(
            "last_end", F.least("last_end", cutoff)
        )
    return explode_windows(runs)


def latest_intent(clicks: DataFrame, until_minute: int | None = None) -> DataFrame:
    """Return each user's intent in their latest closed window, or their latest window ending by ``until_minute``.

    The window is derived from the user's last active minute, which avoids exploding clicks to all their windows.
    """
    last_closed_end = (
        get_last_closed_minute(clicks).scalar()
        if until_minute is None
        else F.lit(until_minute)
    )
    recency_window = Window.partitionBy("userid").orderBy(F.desc("minute"))
    latest_activity = (
        aggregate_minute_activity(clicks)
        .where(F.col("minute") < last_closed_end)
        # Spark pushes this rank limit below the shuffle, so only each user's last few active minutes are shuffled.
        .withColumn("recency", F.dense_rank().over(recency_window))
        .where(F.col("recency") <= INTENT_WINDOW_MINUTES)
        .withColumn("last_minute", F.first("minute").over(recency_window))
        .withColumn(
            "end_minute",
            F.least(F.col("last_minute") + INTENT_WINDOW_MINUTES, last_closed_end),
        )
        .where(F.col("minute") >= F.col("end_minute") - INTENT_WINDOW_MINUTES)
    )
    intent = aggregate_intent(
        _sum_activity_counts(latest_activity, "userid", "end_minute"),
        ["userid", "end_minute"],
    )
    return intent.select("userid", _window_end(), *INTENT.names)


def get_intent_for_windows(windows: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute intent for each (``userid``, ``end_minute``) pair in ``windows``, omitting empty windows."""
    minute, end = F.col("minute"), F.col("end_minute")
    targets = (
        windows.select("userid", "end_minute")
        .distinct()
        .withColumn("span", floor_div(end, INTENT_WINDOW_MINUTES))
    )
    # Joining on window-sized buckets limits each window to at most two window lengths of its user's activity.
    activity = aggregate_minute_activity(clicks).withColumn(
        "span", _explode_time_buckets(minute, INTENT_WINDOW_MINUTES)
    )
    joined = targets.join(activity, ["userid", "span"]).where(
        (minute < end) & (minute >= end - INTENT_WINDOW_MINUTES)
    )
    keys = ["userid", "span", "end_minute"]
    return aggregate_intent(_sum_activity_counts(joined, *keys), keys).drop("span")


def count_user_pageviews(clicks: DataFrame) -> DataFrame:
    """Count product views per user and window, for windows with at least one view."""
    return _compute_window_totals(
        clicks.where(F.col("event_type") == VIEW), "recent_page_views"
    )


def compute_user_intent_totals(clicks: DataFrame) -> DataFrame:
    """Count searches and cart adds per user and window, for windows with at least one click of any type."""
    return _compute_window_totals(clicks, "recent_searches", "recent_cart_adds")


def count_user_category_events(clicks: DataFrame) -> DataFrame:
    """Count events of any type per user, window and category."""
    return explode_windows(_aggregate_category_runs(clicks))


def rank_category_interest(clicks: DataFrame) -> DataFrame:
    """Rank categories per user and window by descending event count, breaking ties by name."""
    rank_window = Window.partitionBy(*_RUN_KEYS).orderBy(
        F.desc("active_interest_events"), "category"
    )
    return explode_windows(
        _aggregate_category_runs(clicks).withColumn(
            "category_rank", F.row_number().over(rank_window)
        )
    )


def interest_shifts(clicks: DataFrame) -> DataFrame:
    """Count top-category transitions between each user's successive windows."""
    # Partition size is bounded: a user has at most one run per minute of the log, regardless of click volume.
    user_window = Window.partitionBy("userid").orderBy("first_end")
    transitions = compute_intent_runs(clicks.where(filled("category"))).select(
        "userid",
        F.lag("active_interest_category").over(user_window).alias("from_category"),
        F.col("active_interest_category").alias("to_category"),
        (F.col("first_end") - F.lag("last_end").over(user_window)).alias(
            "minutes_apart"
        ),
    )
    return (
        transitions.where(F.col("from_category") != F.col("to_category"))
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("shifts"),
            F.count_if(F.col("minutes_apart") == 1).alias("quick_shifts"),
            F.count_distinct("userid").alias("users"),
        )
    )


def find_late_clicks(clicks: DataFrame) -> DataFrame:
    """Return clicks that arrived after at least one of their windows closed, with the number of windows missed."""
    valid_clicks = filter_attributable_clicks(clicks).select(
        "log_offset", "userid", "ts"
    )
    with_max_ts = with_running(
        valid_clicks, [], ["log_offset"], inclusive=True, mark=running_max(F.col("ts"))
    )
    minutes_late = _last_closed_window_end(F.col("mark")) - minute_of(F.col("ts"))
    return with_max_ts.where(minutes_late > 0).select(
        "log_offset",
        "userid",
        "ts",
        F.try_subtract("mark", "ts").alias("behind_ms"),
        F.least(minutes_late, F.lit(INTENT_WINDOW_MINUTES))
        .cast("int")
        .alias("windows_missed"),
    )


def _last_closed_window_end(max_ts: Column) -> Column:
    return minute_of(F.try_subtract(max_ts, F.lit(LATENESS_SECONDS * SECOND_MS)))


def _window_end() -> Column:
    return minute_to_timestamp(F.col("end_minute")).alias("window_end")


def _explode_time_buckets(minute: Column, size: int) -> Column:
    """Explode a minute into the one or two buckets it contributes to, each covering ``size`` window ends."""
    return F.explode(
        F.sequence(
            floor_div(minute + 1, size), floor_div(minute + INTENT_WINDOW_MINUTES, size)
        )
    )


def _aggregate_run_activity(clicks: DataFrame) -> DataFrame:
    """Aggregate activity counts by user, run of identical windows and category.

    Rows are repartitioned by user and time bucket before being exploded into runs, so the exploded rows are never
    shuffled. Later steps that also group by user and bucket reuse this partitioning.
    """
    minute = F.col("minute")
    origin = F.col("stretch") * _BUCKET_MINUTES
    activity = aggregate_minute_activity(clicks).withColumn(
        "stretch", _explode_time_buckets(minute, _BUCKET_MINUTES)
    )

    # A minute contributes to windows [lower, upper) of its bucket. A new run starts at every such bound.
    lower = F.greatest(minute + 1 - origin, F.lit(0)).cast("int")
    upper = F.least(
        minute + 1 + INTENT_WINDOW_MINUTES - origin, F.lit(_BUCKET_MINUTES)
    ).cast("int")
    starts_mask = F.bit_or(bit_mask(lower).bitwiseOR(bit_mask(upper))).over(
        Window.partitionBy("userid", "stretch")
    )
    start = F.col("start")
    runs = (
        spread(activity, "userid", "stretch")
        .withColumn("starts", starts_mask)
        .withColumn("start", F.explode(F.sequence(lower, upper - 1)))
        .where(F.bit_get("starts", start) == 1)
        .withColumns(
            {
                "first_end": origin + start,
                "last_end": origin + next_set_bit(F.col("starts"), start) - 1,
            }
        )
    )
    return _sum_activity_counts(runs, *_RUN_KEYS)


def _aggregate_category_runs(clicks: DataFrame) -> DataFrame:
    events = F.col("events").alias("active_interest_events")
    return _aggregate_run_activity(clicks.where(filled("category"))).select(
        *_RUN_KEYS, "category", events
    )


def _compute_window_totals(clicks: DataFrame, *count_cols: str) -> DataFrame:
    uncategorised = clicks.withColumn("category", F.lit(None).cast("string"))
    return explode_windows(
        _aggregate_run_activity(uncategorised).select(*_RUN_KEYS, *count_cols)
    )


def _sum_activity_counts(activity: DataFrame, *keys: str) -> DataFrame:
    return activity.groupBy(*keys, "category").agg(
        *[F.sum(name).alias(name) for name in ("events", *COUNTED_EVENTS)]
    )
