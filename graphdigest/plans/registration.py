"""Maintain each user's validated interests in an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.graph import Graph
from graphdigest.operators.interests import (
    last_clears,
    get_latest_adds,
    look_up_interests,
)
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import keep, stage
from graphdigest.sources.store import DELETED_COLUMN, Store, upsert

INTERESTS = "interests"
CLEARS = "last_clears"
REJECTS = "rejected_interests"

_INTEREST = ("user_id", "label", "name")
_EVENT_ORDER_TYPE = "struct<event_time: timestamp, event_id: bigint>"
_INTEREST_SCHEMA = (
    f"user_id bigint, label string, name string, added {_EVENT_ORDER_TYPE}"
)


def register_interests(graph: Graph, events: DataFrame, store: Store) -> Store:
    """Validate ``events`` against the graph and merge them into the stored interests.

    The store tracks the latest add per interest and the latest clear per user. Both advance
    monotonically, so the merge is idempotent and tolerates duplicate and out-of-order events across runs.
    Add events that match no node are written to the rejects table.
    """
    add_events = look_up_interests(events, graph.name_index)
    interests = get_latest_adds(add_events).selectExpr(
        "*", f"CAST(NULL AS {_EVENT_ORDER_TYPE}) AS stored"
    )
    clears = last_clears(events)
    if INTERESTS in store:
        user_ids = stage(events.selectExpr("user_id").distinct())
        existing_interests = store.read_matching(
            INTERESTS, user_ids, "user_id"
        ).selectExpr("*", "added AS stored")
        interests = (
            union_all(interests, existing_interests)
            .groupBy(*_INTEREST)
            .agg(F.expr("max(added) AS added"), F.expr("max(stored) AS stored"))
        )
        clears = union_all(clears, store.read_matching(CLEARS, user_ids, "user_id"))
        clears = keep(clears.groupBy("user_id").agg(F.expr("max(cleared) AS cleared")))

    changes = (
        lookup_join(interests, clears, "user_id", "left")
        .selectExpr(
            *_INTEREST,
            "added",
            "stored",
            f"coalesce(cleared > added, false) AS {DELETED_COLUMN}",
        )
        .where(f"IF({DELETED_COLUMN}, stored IS NOT NULL, NOT added <=> stored)")
        .drop("stored")
    )
    rejects = add_events.where("NOT is_valid").selectExpr(
        "event_id", "user_id", "event_time", "label", "typed_name"
    )
    return store.commit(
        **{
            INTERESTS: upsert(changes, *_INTEREST),
            CLEARS: upsert(clears, "user_id"),
            REJECTS: upsert(rejects.distinct(), "event_id"),
        }
    )


def stored_interests(store: Store) -> DataFrame:
    """Return one row per ``user_id``, ``label`` and ``name``, with names spelled as stored."""
    return store.read(INTERESTS, _INTEREST_SCHEMA).selectExpr(*_INTEREST)
