"""Process summary requests and write the results to an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.graph import Graph
from graphdigest.operators.requests import (
    HAS_KNOWN_MODE,
    SeededRequests,
    distinct_requests,
)
from graphdigest.plans.personalized import request_paths, seed_requests
from graphdigest.runtime.joins import semi_join_with_pushdown, lookup_join, union_all
from graphdigest.runtime.staging import keep, create_local_dataframe, stage
from graphdigest.sources.store import STORED_FILE_SQL, Store, append

PATHS = "request_paths"
PATH_FILES = "request_path_files"
REPORTS = "request_reports"
QUARANTINE = "rejected_requests"

REPORT_SCHEMA = (
    "request_id bigint, user_id bigint, used_mode string, status string,"
    " seed_count bigint, path_count bigint, node_count bigint, edge_count bigint"
)
_SIZE_COLUMNS = ("path_count", "node_count", "edge_count")
_COUNT_COLUMNS = ("seed_count", *_SIZE_COLUMNS)


def _bitmap_position_sql(id_expr: str) -> str:
    """Return SQL for an ID's bitmap word index and bit mask. Null counts as an ID and gets its own word."""
    return f"shiftright({id_expr}, 6), coalesce(shiftleft(1L, int({id_expr} & 63)), 1L)"


def _file_key(file_name_expr: str) -> str:
    """Return SQL that hashes a file name to a value greater than any ID's bitmap word index."""
    return f"shiftrightunsigned(xxhash64({file_name_expr}), 2) + {2**62}L"


def _partial_id_counts(paths: DataFrame, *position_exprs: str) -> DataFrame:
    """Return partial counts that sum to each request's total (``mentions``) and distinct (``different``) ID counts.

    Each ID maps to one bit of a 64-bit bitmap ``word``. Grouping by word distributes a large summary across all tasks,
    and the more of the graph a summary covers, the more IDs are packed into each row.
    """
    bit_positions = paths.selectExpr(
        "request_id",
        f"stack({len(position_exprs)}, {', '.join(position_exprs)}) AS (word, bit)",
    )
    by_word = bit_positions.groupBy("request_id", "word")
    return by_word.agg(
        F.expr("count(*) AS mentions"), F.expr("bit_count(bit_or(bit)) AS different")
    )


def _partial_size_counts(paths: DataFrame, file_name_expr: str = "''") -> DataFrame:
    """Return partial counts that sum to each request's path, node and edge counts.

    Only last hops are read, since every first hop is also the last hop of the same path or its reverse. The node scan
    also encodes each path's ``file_name_expr`` as a word with no bits set, which yields a row with that ``file_key``.
    Edges are scanned separately because counting both in one task would double its memory usage.
    """
    endpoint_exprs = (
        _bitmap_position_sql(f"element_at(node_ids, {index})") for index in (-2, -1)
    )
    node_counts = _partial_id_counts(
        paths, *endpoint_exprs, f"{_file_key(file_name_expr)}, 0L"
    )
    edge_counts = _partial_id_counts(
        paths, _bitmap_position_sql("element_at(edge_ids, -1)")
    )
    partial_counts = union_all(
        node_counts.selectExpr(
            "request_id",
            "IF(different = 0, word, 0) AS file_key",
            "different AS node_count",
        ),
        edge_counts.selectExpr(
            "request_id",
            "0L AS file_key",
            "mentions AS path_count",
            "different AS edge_count",
        ),
    )
    return partial_counts.groupBy("request_id", "file_key").agg(
        *(F.expr(f"sum({column}) AS {column}") for column in _SIZE_COLUMNS)
    )


def _files(paths: DataFrame, partial_counts: DataFrame) -> DataFrame:
    """Build the request-to-file index from ``partial_counts`` without scanning the paths.

    Paths are grouped by file name hash, which is much cheaper than grouping by the name. A hash
    collision only adds an unnecessary ``file`` entry for a request.
    """
    files = create_local_dataframe(
        paths.sparkSession, [(file,) for file in paths.inputFiles()], "file string"
    )
    file_key = _file_key("substring_index(file, '/', -1)")
    file_lookup = files.selectExpr(
        f"{file_key} AS file_key", f"{STORED_FILE_SQL} AS file"
    )
    return partial_counts.join(F.broadcast(file_lookup), "file_key").select(
        "request_id", "file"
    )


def _build_report(
    seeded_requests: SeededRequests, partial_counts: DataFrame
) -> DataFrame:
    combined_counts = union_all(
        partial_counts,
        seeded_requests.seeds.frame.selectExpr("request_id", "1L AS seed_count"),
    )
    totals = combined_counts.groupBy("request_id").agg(
        *(F.expr(f"sum({column}) AS {column}") for column in _COUNT_COLUMNS)
    )
    return seeded_requests.requests.frame.join(totals, "request_id", "left").selectExpr(
        "request_id",
        "user_id",
        "used_mode",
        f"CASE WHEN NOT {HAS_KNOWN_MODE} THEN 'bad_mode' WHEN path_count > 0 THEN 'ready' ELSE 'empty' END AS status",
        *(
            f"IF({HAS_KNOWN_MODE}, coalesce({column}, 0), NULL) AS {column}"
            for column in _COUNT_COLUMNS
        ),
    )


def serve_requests(
    graph: Graph,
    events: DataFrame,
    requests: DataFrame,
    store: Store,
    keep_general: bool = False,
) -> Store:
    """Process the requests that do not yet have a report in ``store``.

    Paths, reports and quarantined requests (unknown mode) are appended in one atomic commit, so a request
    is never partially processed and reruns never duplicate paths. Reported sizes are computed from the
    written files. Set ``keep_general`` when serving multiple batches.
    """
    pending = distinct_requests(requests)
    if REPORTS in store:
        incoming = stage(pending)
        processed_ids = semi_join_with_pushdown(
            store.read(REPORTS), incoming, "request_id"
        ).selectExpr("request_id")
        unprocessed = stage(
            lookup_join(incoming.frame, processed_ids, "request_id", "anti")
        )
        if not unprocessed.rows:
            return store
        pending = unprocessed.frame

    seeded_requests = graph.while_preparing(
        lambda: seed_requests(graph, events, pending),
        *([] if graph.index else ["captions"]),
    )
    store = store.writing(
        **{
            PATHS: append(
                request_paths(graph, seeded_requests, keep_general), folds=False
            )
        }
    )
    written_paths = store.read_last_write(PATHS)
    partial_counts = keep(_partial_size_counts(written_paths, "_metadata.file_name"))
    return store.commit(
        **{
            REPORTS: append(_build_report(seeded_requests, partial_counts)),
            PATH_FILES: append(_files(written_paths, partial_counts)),
            QUARANTINE: append(
                seeded_requests.requests.frame.where(f"NOT {HAS_KNOWN_MODE}").drop(
                    "used_mode"
                )
            ),
        }
    )


def read_request_summary(store: Store, request_id: int) -> DataFrame:
    """Return the paths of one request, reading only the files that contain them.

    Files are pruned through an index because sorting or partitioning the paths by request would write
    all of them to executor disks again.
    """
    matches_request = F.col("request_id") == request_id
    files = [
        row.file for row in store.read(PATH_FILES).where(matches_request).collect()
    ]
    return store.read_files(PATHS, files).where(matches_request)
