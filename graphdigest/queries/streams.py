"""Queries that run a streaming job over the currently available files and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from graphdigest.graph import StoredGraph
from graphdigest.plans.registration import stored_interests
from graphdigest.plans.serving import REPORT_SCHEMA, REPORTS
from graphdigest.runtime.staging import new_staging_path
from graphdigest.sources.store import Store
from graphdigest.sources.tables import EDGES, Tables
from graphdigest.streaming.batches import run_available_now
from graphdigest.streaming.dumps import ingest_dumps, snapshot_status
from graphdigest.streaming.edges import (
    published_rules,
    refresh_rules,
    stored_baskets,
    track_baskets,
)
from graphdigest.streaming.interests import (
    answer_interests,
    count_trends,
    stored_answers,
    stored_trends,
    track_profiles,
)
from graphdigest.streaming.requests import answer_requests


def _run(spark: SparkSession, job: Callable[[str], DataStreamWriter]) -> Store:
    output_path = new_staging_path(spark, "stream")
    run_available_now(job(output_path))
    return Store.open(spark, output_path)


def _run_on_events(
    spark: SparkSession, folder: str, job: Callable[..., DataStreamWriter]
) -> Store:
    graph = StoredGraph(spark, folder)
    events = graph.tables.stream("interest_events")
    return graph.while_preparing(
        lambda: _run(spark, partial(job, graph, events)), "name_index"
    )


def stream_dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest dump lines as they arrive, and report each dataset's snapshots and which one is current."""
    return snapshot_status(
        _run(spark, partial(ingest_dumps, Tables(spark, folder).stream("dump_lines")))
    )


def stream_interest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each incoming interest, reporting it as saved under its canonical name or as not found."""
    return stored_answers(_run_on_events(spark, folder, answer_interests))


def stream_interest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each user's active interests from add and clear events, which may be late or duplicated."""
    return stored_interests(_run_on_events(spark, folder, track_profiles))


def stream_interest_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each name is added as an interest per day, and by how many users."""
    return stored_trends(_run_on_events(spark, folder, count_trends))


def stream_summary_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store personalised summaries as the requests arrive."""
    graph = StoredGraph(spark, folder)
    job = partial(
        answer_requests,
        graph,
        graph.tables.events,
        graph.tables.stream("summary_requests"),
    )
    store = graph.while_preparing(lambda: _run(spark, job), "spokes")
    return store.read(REPORTS, REPORT_SCHEMA).selectExpr(
        "request_id", "used_mode", "status", "path_count"
    )


def stream_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Update the baskets as edges arrive and nodes enter and leave the degree band."""
    return stored_baskets(
        _run(spark, partial(track_baskets, Tables(spark, folder).stream(EDGES)))
    )


def stream_rule_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the published rules as new edges arrive."""
    tables = Tables(spark, folder)
    return published_rules(
        _run(spark, partial(refresh_rules, tables.nodes, tables.stream(EDGES)))
    )
