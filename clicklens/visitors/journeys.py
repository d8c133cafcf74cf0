"""Visitor journey analysis: page transitions, landing pages, conversion attribution and funnels."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.addresses import page_of
from clicklens.functions.aggregates import row_count
from clicklens.functions.times import SECOND, micros_between, time_bucket
from clicklens.operators.groups import with_group_value
from clicklens.operators.hot_keys import HotKeys
from clicklens.operators.sequences import (
    SLOT,
    split_hot_keys_by_range,
    with_previous,
    with_time_block,
)
from clicklens.operators.shaping import with_column_evaluated_once
from clicklens.sources.schemas import USER_SITE_KEYS
from clicklens.sources.scratch import materialize
from clicklens.traffic.content import with_source
from clicklens.visitors.sessions import SESSION_GAP, sessionize, filter_timestamped_hits

CHECKOUT_STEPS: Mapping[str, Callable[[Column], Column]] = {
    "item": lambda page: page.contains("/item/"),
    "cart": lambda page: page.endswith("/cart"),
    "checkout": lambda page: page.endswith("/checkout"),
    "thanks": lambda page: page.endswith("/thanks"),
}


def _page_views(hits: DataFrame, *extra_cols: str) -> DataFrame:
    views = with_column_evaluated_once(
        filter_timestamped_hits(hits), "page", page_of("url")
    )
    return views.select(*USER_SITE_KEYS, "event_time", "page", *extra_cols).dropna(
        subset=["page"]
    )


def page_transitions(hits: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Compute the count, probability and mean duration of page transitions within ``max_gap`` microseconds, per site.

    Page views are deduplicated, and timestamp ties are broken by page. Each visitor's views are sorted
    per time slot, and slots too large for one task are split further by range.
    """
    order_cols = ["event_time", "page"]
    slot_keys = [*USER_SITE_KEYS, "slot"]
    slot = time_bucket("event_time", SLOT)
    hot_keys = HotKeys.of(
        filter_timestamped_hits(hits).withColumn("slot", slot), slot_keys
    )
    views = split_hot_keys_by_range(
        _page_views(hits).distinct().withColumn("slot", slot),
        slot_keys,
        order_cols,
        hot_keys,
    )
    views = with_previous(
        views, USER_SITE_KEYS, order_cols, F.struct("slot", "stretch"), order_cols
    )
    transitions = views.select(
        "counter_id",
        F.col("previous.page").alias("from_page"),
        F.col("page").alias("to_page"),
        micros_between("previous.event_time", "event_time").alias("pause"),
    ).filter(F.col("pause") <= max_gap)
    transition_stats = transitions.groupBy("counter_id", "from_page", "to_page").agg(
        row_count().alias("transitions"), (F.avg("pause") / SECOND).alias("avg_seconds")
    )
    with_totals = with_group_value(
        materialize(transition_stats, "transitions"),
        ["counter_id", "from_page"],
        F.sum,
        "transitions",
        "departures",
    )
    probability = F.col("transitions") / F.col("departures")
    return with_totals.select(
        "counter_id",
        "from_page",
        "to_page",
        "transitions",
        probability.alias("probability"),
        "avg_seconds",
    )


def landing_pages(hits: DataFrame) -> DataFrame:
    """Compute the session count, bounce rate, mean hits and mean duration per site and landing page."""
    sessions = (
        sessionize(hits)
        .withColumn("page", page_of("entry_url"))
        .dropna(subset=["page"])
    )
    return sessions.groupBy("counter_id", "page").agg(
        row_count().alias("sessions"),
        F.avg((F.col("hits") == 1).cast("double")).alias("bounce_rate"),
        F.avg("hits").alias("avg_hits"),
        (F.avg(micros_between("session_start", "session_end")) / SECOND).alias(
            "avg_seconds"
        ),
    )


def conversion_sources(
    hits: DataFrame, is_goal: Callable[[Column], Column] = CHECKOUT_STEPS["thanks"]
) -> DataFrame:
    """Count visitors and conversions per site and external host using first-touch attribution.

    Each visitor is attributed to the earliest external referer at or before their first goal page, with ties
    broken by smallest host, or to a null ``source_host`` if there is none. Both the referral and the
    conversion time are ``min`` aggregates, so no sort is needed.
    """
    hits_with_source = with_source(filter_timestamped_hits(hits))
    referral = F.when(F.isnotnull("source_host"), F.struct("event_time", "source_host"))
    visitors = hits_with_source.groupBy(*USER_SITE_KEYS).agg(
        F.min(referral).alias("referral"),
        F.min(F.when(is_goal(page_of("url")), F.col("event_time"))).alias(
            "converted_at"
        ),
    )
    is_attributable = F.isnull("converted_at") | (
        F.col("referral.event_time") <= F.col("converted_at")
    )
    return visitors.groupBy(
        "counter_id",
        F.when(is_attributable, F.col("referral.source_host")).alias("source_host"),
    ).agg(
        row_count().alias("users"),
        F.count("converted_at").alias("converted_users"),
        (F.count("converted_at") / row_count()).alias("conversion"),
    )


def _count_completed_steps(views: Column, initial_steps: Column) -> Column:
    """Count the steps completed after a block's sorted views, advancing at most one step per timestamp."""

    def advance(state: Column, view: Column) -> Column:
        can_advance = (F.getbit(view["steps"], state["done"]) == 1) & ~view[
            "event_time"
        ].eqNullSafe(state["at"])
        next_state = F.struct(
            (state["done"] + 1).alias("done"), view["event_time"].alias("at")
        )
        return F.when(can_advance, next_state).otherwise(state)

    initial_state = F.struct(
        initial_steps.alias("done"), F.lit(None).cast("timestamp").alias("at")
    )
    return F.aggregate(views, initial_state, advance)["done"]


def funnel(
    hits: DataFrame, steps: Mapping[str, Callable[[Column], Column]] = CHECKOUT_STEPS
) -> DataFrame:
    """Count the visitors per site who reached each of the funnel ``steps`` at strictly increasing timestamps.

    A visitor's progress is modelled as a state machine. Each time block is reduced to a state
    transition table, and the tables are then applied in time order. This bounds each collected array
    by a visitor's timestamps in one block, or by the visitor's number of active blocks.
    """
    step_mask = sum(
        F.when(predicate(F.col("page")), 1 << step).otherwise(0)
        for step, predicate in enumerate(steps.values())
    )
    hits_with_block = with_time_block(
        filter_timestamped_hits(hits), USER_SITE_KEYS, F.unix_micros("event_time")
    )
    views = (
        _page_views(hits_with_block, "block")
        .withColumn("steps", step_mask)
        .filter(F.col("steps") > 0)
    )
    blocks = views.groupBy(*USER_SITE_KEYS, "block").agg(
        F.sort_array(F.collect_set(F.struct("event_time", "steps"))).alias("views")
    )
    transition_table = F.array(
        *(
            _count_completed_steps(F.col("views"), F.lit(state))
            for state in range(len(steps))
        ),
        F.lit(len(steps)),
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "moves")))
    progress = (
        blocks.withColumn("moves", transition_table)
        .groupBy(*USER_SITE_KEYS)
        .agg(
            F.aggregate(
                sorted_blocks, F.lit(0), lambda state, block: block["moves"][state]
            ).alias("done")
        )
    )

    step_cols = [f"{name}_users" for name in steps]
    step_counts = (
        F.count_if(F.col("done") > step).alias(name)
        for step, name in enumerate(step_cols)
    )
    site_counts = (
        progress.groupBy("counter_id").agg(*step_counts).filter(F.col(step_cols[0]) > 0)
    )
    return site_counts.withColumn(
        "conversion", F.col(step_cols[-1]) / F.col(step_cols[0])
    )
