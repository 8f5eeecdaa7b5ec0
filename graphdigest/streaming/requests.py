"""Build personalised summaries from a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from graphdigest.graph import Graph
from graphdigest.plans.indexing import build_index
from graphdigest.plans.serving import serve_requests
from graphdigest.runtime.seeking import write_sorted_copy, sought
from graphdigest.runtime.threads import together
from graphdigest.sources.store import Store
from graphdigest.streaming.batches import into_store


def answer_requests(
    graph: Graph, events: DataFrame, requests: DataFrame, output: str
) -> DataStreamWriter:
    """Serve a stream of requests, writing to the ``plans.serving`` tables. The graph and ``events`` are static.

    Before the stream starts, the graph is indexed in ``output`` if it has no index, and the events are sorted by user.
    A small micro-batch therefore reads only its users' events and the edges it traverses. Rule mining and the general
    summary run once, for the first batch that needs them. Redelivered requests already have a report and are skipped.
    """
    graph.index, events_by_user = together(
        graph.spark,
        lambda: graph.index or build_index(graph, output),
        lambda: write_sorted_copy(events, "user_id", "event_id"),
    )

    def serve_batch(batch_df: DataFrame, store: Store) -> None:
        serve_requests(
            graph,
            sought(events_by_user, batch_df, "user_id"),
            batch_df,
            store,
            keep_general=True,
        )

    return into_store(requests, output, serve_batch)
