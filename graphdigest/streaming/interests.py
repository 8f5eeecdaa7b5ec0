"""Streaming queries over user interest events, joined against a static graph.

Duplicate and late events must be handled correctly however late they arrive, so no watermark is set. Seen event
ids stay in Spark's state store, which the library's session keeps on disk in RocksDB.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from graphdigest.graph import Graph
from graphdigest.operators.interests import (
    NAME_KEY,
    filter_add_events,
    look_up_interests,
)
from graphdigest.plans.registration import register_interests
from graphdigest.runtime.joins import lookup_join
from graphdigest.sources.store import Store, append, upsert
from graphdigest.streaming.batches import into_store

_ANSWER_SCHEMA = "event_id bigint, user_id bigint, outcome string, actual_name string"
_TREND_SCHEMA = "event_day date, label string, actual_name string, add_count bigint, user_count bigint"
_TREND_KEY = ("event_day", "label", "actual_name")

_UTC_DAY_SQL = "date_from_unix_date(int(floor(unix_seconds(event_time) / 86400)))"


def _deduplicate_add_events(events: DataFrame) -> DataFrame:
    return events.where("action = 'add'").dropDuplicates(["event_id"])


def answer_interests(graph: Graph, events: DataFrame, output: str) -> DataStreamWriter:
    """Append one lookup result per distinct add event: ``saved`` with the canonical name, or ``not_found``."""

    def append_answers(batch_df: DataFrame, store: Store) -> None:
        answers = look_up_interests(batch_df, graph.name_index).selectExpr(
            "event_id",
            "user_id",
            "IF(is_valid, 'saved', 'not_found') AS outcome",
            "actual_name",
        )
        store.commit(answers=append(answers))

    return into_store(_deduplicate_add_events(events), output, append_answers)


def stored_answers(store: Store) -> DataFrame:
    """Read the ``answers`` table written by ``answer_interests``."""
    return store.read("answers", _ANSWER_SCHEMA)


def track_profiles(graph: Graph, events: DataFrame, output: str) -> DataStreamWriter:
    """Maintain each user's current interests. This is the streaming equivalent of ``plans.registration``."""
    return into_store(events, output, partial(register_interests, graph))


def count_trends(graph: Graph, events: DataFrame, output: str) -> DataStreamWriter:
    """Maintain exact counts of valid add events and distinct users per day and name.

    Spark's state store holds the counts plus one entry per event and per user for each day and name, so a hot key
    never accumulates a single large set. Each micro-batch upserts only the counts that changed.
    """

    def upsert_trends(updated_counts: DataFrame, store: Store) -> None:
        trends = lookup_join(updated_counts, graph.name_index, NAME_KEY).selectExpr(
            *_TREND_KEY, "add_count", "user_count"
        )
        store.commit(trends=upsert(trends, *_TREND_KEY))

    stacked_ids = filter_add_events(events).selectExpr(
        f"{_UTC_DAY_SQL} AS event_day",
        *NAME_KEY,
        "stack(2, false, event_id, true, user_id) AS (is_user, id)",
    )
    grouped = stacked_ids.dropDuplicates().groupBy("event_day", *NAME_KEY)
    counts = grouped.agg(
        F.expr("count_if(NOT is_user) AS add_count"),
        F.expr("count_if(is_user) AS user_count"),
    )
    return into_store(counts, output, upsert_trends, mode="update")


def stored_trends(store: Store) -> DataFrame:
    """Read the ``trends`` table written by ``count_trends``."""
    return store.read("trends", _TREND_SCHEMA)
