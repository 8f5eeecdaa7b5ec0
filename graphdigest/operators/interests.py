"""Resolve the user interest event log to each user's seed nodes.

Events are ordered by ``event_time`` and ``event_id``, not by arrival time. An ``add`` matches nodes by
label and case-insensitive name, and a ``clear`` removes everything the user added before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.runtime.joins import (
    JoinSide,
    many_to_many_join,
    lookup_join,
    semi_join,
    union_all,
)
from graphdigest.runtime.staging import (
    StagedFrame,
    create_local_dataframe,
    stage,
    stage_parts,
)

NAME_KEY = ["label", "name_key"]
EVENT_ORDER = "struct(event_time, event_id)"

# Each user's history is split into time buckets of this size, which are sorted independently.
TIME_BUCKET_SECONDS = 60


def filter_add_events(events: DataFrame) -> DataFrame:
    """Return the ``add`` events with a lowercased ``name_key`` for lookups."""
    return events.where("action = 'add'").selectExpr(
        "*", "lower(typed_name) AS name_key"
    )


def create_interests_df(
    spark: SparkSession, interests: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a DataFrame of ``label`` and ``name_key`` from one user's mapping of labels to names."""
    rows = [(label, name) for label, names in interests.items() for name in names]
    return create_local_dataframe(spark, rows, "label string, name string").selectExpr(
        "label", "lower(name) AS name_key"
    )


def last_clears(events: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``cleared``, the time and id of the user's latest ``clear`` event."""
    return (
        events.where("action = 'clear'")
        .groupBy("user_id")
        .agg(F.expr(f"max({EVENT_ORDER}) AS cleared"))
    )


def look_up_interests(events: DataFrame, name_index: JoinSide) -> DataFrame:
    """Enrich each ``add`` event with the matching ``node_count``, the stored ``actual_name`` and ``is_valid``."""
    enriched = lookup_join(filter_add_events(events), name_index, NAME_KEY, "left")
    return enriched.selectExpr(
        "* EXCEPT (node_count)",
        "coalesce(node_count, 0) AS node_count",
        "node_count IS NOT NULL AS is_valid",
    )


def find_matching_nodes(
    interests: DataFrame, node_names: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the distinct ``node_id`` values matching each group's interests, including all nodes that share a name.

    Node names are prefiltered to those requested, then distributed across tasks before the join to avoid
    skew, since one name may match many users and many nodes.
    """
    staged_interests = stage(interests)
    candidates = semi_join(
        node_names.selectExpr(*NAME_KEY, "node_id"),
        staged_interests,
        NAME_KEY,
        exact=False,
    )
    matches = many_to_many_join(candidates, staged_interests, NAME_KEY)
    return matches.selectExpr(*group_cols, "node_id").distinct()


def current_seeds(events: DataFrame, node_names: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``node_id`` for the interests still active after all events."""
    adds = lookup_join(
        filter_add_events(events), last_clears(events), "user_id", "left"
    )
    active = (
        adds.where(f"cleared IS NULL OR {EVENT_ORDER} > cleared")
        .selectExpr("user_id", *NAME_KEY)
        .distinct()
    )
    return find_matching_nodes(active, node_names, "user_id")


def _with_epochs(timeline: DataFrame) -> DataFrame:
    """Add ``epoch``, the running total of ``clears`` per user.

    A single window would put all rows of a very active user in one task. To avoid this skew, each time bucket is
    sorted separately and starts with an offset row (null ``moment``) holding the total from earlier buckets.
    """
    bucketed = timeline.selectExpr(
        "*", f"unix_seconds(moment) div {TIME_BUCKET_SECONDS} AS slot"
    )
    offset_window = "PARTITION BY user_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        bucketed.groupBy("user_id", "slot")
        .agg(F.expr("sum(clears) AS clears"))
        .selectExpr("user_id", "slot", f"sum(clears) OVER ({offset_window}) AS clears")
        .where("clears > 0")
    )
    bucket_window = "PARTITION BY user_id, slot ORDER BY moment NULLS FIRST, event_id NULLS LAST ROWS UNBOUNDED PRECEDING"
    return union_all(bucketed, offsets).selectExpr(
        "*", f"sum(clears) OVER ({bucket_window}) AS epoch"
    )


def interests_at_requests(
    events: DataFrame, requests: StagedFrame, *extra_cols: str
) -> DataFrame:
    """Return the user's active interests (``label`` and ``name_key``) as of each request's ``requested_at``.

    Clear events split a user's history into epochs. Each request is joined only to the distinct interests in its
    epoch, rather than to all of the user's events. ``extra_cols`` lists request columns to pass through.
    """
    user_events = semi_join(
        events.where("action IN ('add', 'clear')"), requests, "user_id", exact=False
    )
    event_rows = user_events.selectExpr(
        "user_id",
        "event_time AS moment",
        "event_id",
        "bigint(action = 'clear') AS clears",
        "label",
        "IF(action = 'add', lower(typed_name), NULL) AS name_key",
    )
    request_rows = requests.frame.selectExpr(
        "user_id", "requested_at AS moment", "0L AS clears", "request_id", *extra_cols
    )
    timeline = _with_epochs(union_all(event_rows.distinct(), request_rows))
    adds, epoch_requests = stage_parts(
        timeline, "name_key IS NOT NULL", "request_id IS NOT NULL"
    )
    first_adds = adds.frame.groupBy("user_id", "epoch", *NAME_KEY).agg(
        F.expr("min(moment) AS added_at")
    )
    request_times = epoch_requests.select(
        "user_id", "epoch", "moment", "request_id", *extra_cols
    )
    active = many_to_many_join(first_adds, request_times, ["user_id", "epoch"]).where(
        "added_at <= moment"
    )
    return active.selectExpr("request_id", "user_id", *extra_cols, *NAME_KEY)


def get_latest_adds(enriched_adds: DataFrame) -> DataFrame:
    """Return ``added``, the time and id of the latest valid add, per ``user_id``, ``label`` and stored ``name``."""
    by_interest = enriched_adds.where("is_valid").groupBy(
        "user_id", "label", F.expr("actual_name AS name")
    )
    return by_interest.agg(F.expr(f"max({EVENT_ORDER}) AS added"))


def get_active_interests(events: DataFrame, name_index: JoinSide) -> DataFrame:
    """Return the rows from ``get_latest_adds`` that have no later ``clear`` event for the same user."""
    adds = lookup_join(
        get_latest_adds(look_up_interests(events, name_index)),
        last_clears(events),
        "user_id",
        "left",
    )
    return adds.where("cleared IS NULL OR added > cleared").drop("cleared")


def build_interest_profiles(interests: DataFrame) -> DataFrame:
    """Aggregate already deduplicated interests into a sorted ``names`` array per ``user_id`` and ``label``."""
    return interests.groupBy("user_id", "label").agg(
        F.expr("sort_array(collect_list(name)) AS names")
    )
