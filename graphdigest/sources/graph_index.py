"""A graph index for point lookups, with tables of names, nodes by name, and each node's hops with captions.

Each table is partitioned by a hash bucket of its key, sorted by that key, and has a Bloom filter on it.
A lookup lists only the bucket folders for its keys, and reads only the Parquet pages that may contain them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdigest.runtime.joins import (
    MAX_TASKS,
    ROWS_PER_TASK,
    get_parallelism,
    lookup_join,
)
from graphdigest.runtime.seeking import (
    MAX_SOUGHT_VALUES,
    ROW_GROUP_ROWS,
    equals_any_sql,
    build_sorted_writer,
)
from graphdigest.runtime.sieve import add_bloom_filter_flag
from graphdigest.runtime.staging import StagedFrame, create_local_dataframe, stage
from graphdigest.sources.store import (
    Store,
    TableMetadata,
    new_version_id,
    get_version_path,
)
from graphdigest.sources.tables import Tables

NAMES = "index_names"
NAMED_NODES = "index_named_nodes"
HOPS = "index_hops"

# Commit metadata key that records which graph was indexed and each table's bucket count.
INDEX_NOTE = "index"

BUCKET_ROWS = 8_000_000
MIN_BUCKETS = 4

# Target row count for a bucket written by a single task, and the approximate size limit for the captions joined to it.
TASK_BUCKET_ROWS = 1_000_000
TASK_BUCKET_BYTES = 32 << 20

# To limit skew, the hops of a hub (high-degree node) are split into slices this many times smaller than a bucket.
SLICES_PER_BUCKET = 4

# Sort order of each table's files. The first column is the lookup key.
_SORT_COLUMNS = {
    NAMES: ("name_key", "label"),
    NAMED_NODES: ("name_key", "node_id"),
    HOPS: ("node_id",),
}


class IndexNotFoundError(FileNotFoundError):
    """Raised when a folder has no committed index, or the index is stale because its graph or catalog was replaced."""


def _bucket_sql(name: str, num_buckets: int) -> str:
    return f"pmod(xxhash64({_SORT_COLUMNS[name][0]}), {num_buckets}) AS bucket"


def _save(
    store: Store, name: str, partitioned_df: DataFrame, num_buckets: int
) -> Store:
    """Write rows that already have a ``bucket`` column and are repartitioned, without committing them."""
    version = new_version_id()
    key = _SORT_COLUMNS[name][0]
    (
        build_sorted_writer(partitioned_df, "bucket", *_SORT_COLUMNS[name])
        .option(f"parquet.bloom.filter.enabled#{key}", True)
        .option(f"parquet.bloom.filter.expected.ndv#{key}", ROW_GROUP_ROWS)
        .parquet(store.folder / get_version_path(name, version), partitionBy="bucket")
    )
    metadata = store.notes[INDEX_NOTE] | {name: num_buckets}
    return store.having(
        {name: TableMetadata.of(partitioned_df.drop("bucket"), [version])}
    ).noting(**{INDEX_NOTE: metadata})


def _get_task_bucket_count(
    spark: SparkSession, row_count: int, held_bytes: int = 0
) -> int:
    """Return the number of buckets for a table written with one task per bucket."""
    required_buckets = math.ceil(
        max(row_count / TASK_BUCKET_ROWS, held_bytes / TASK_BUCKET_BYTES)
    )
    return min(max(MIN_BUCKETS, get_parallelism(spark), required_buckets), MAX_TASKS)


def write_named_nodes(store: Store, rows: DataFrame, row_count: int) -> Store:
    """Write the nodes by name. Range partitioning on the full sort key spreads a common name across tasks."""
    num_buckets = max(MIN_BUCKETS, math.ceil(row_count / BUCKET_ROWS))
    num_tasks = min(
        max(get_parallelism(rows.sparkSession), math.ceil(row_count / ROWS_PER_TASK)),
        MAX_TASKS,
    )
    bucketed_df = rows.selectExpr("*", _bucket_sql(NAMED_NODES, num_buckets))
    return _save(
        store,
        NAMED_NODES,
        bucketed_df.repartitionByRange(
            num_tasks, "bucket", *_SORT_COLUMNS[NAMED_NODES]
        ),
        num_buckets,
    )


def write_names(store: Store, rows: DataFrame, row_count: int) -> Store:
    """Write the names; ``row_count`` is an upper bound. Each name has one row per label, so buckets are not skewed."""
    num_buckets = _get_task_bucket_count(rows.sparkSession, row_count)
    bucketed_df = rows.selectExpr("*", _bucket_sql(NAMES, num_buckets))
    return _save(
        store,
        NAMES,
        bucketed_df.repartitionById(num_buckets, F.expr("int(bucket)")),
        num_buckets,
    )


def _assign_hub_tasks(
    endpoints: DataFrame, hop_count: int, num_buckets: int
) -> tuple[DataFrame, int]:
    """Return the ``first_task`` and number of ``slices`` of each hub, and the total task count.

    A hub is a node with more hops than fit in a slice, so there are fewer than ``SLICES_PER_BUCKET`` hubs per bucket.
    """
    rows_per_slice = math.ceil(hop_count / num_buckets / SLICES_PER_BUCKET)
    num_tasks = num_buckets
    hubs = []
    for node_id, degree in (
        endpoints.where(f"degree > {rows_per_slice}")
        .select("node_id", "degree")
        .collect()
    ):
        hubs.append(
            (node_id, num_tasks, num_slices := math.ceil(degree / rows_per_slice))
        )
        num_tasks += num_slices
    return (
        create_local_dataframe(
            endpoints.sparkSession, hubs, "node_id bigint, first_task int, slices int"
        ),
        num_tasks,
    )


def write_hops(store: Store, hops: DataFrame, endpoints: StagedFrame) -> Store:
    """Write the hops of both directions, given the ``caption`` and ``degree`` of each ``node_id`` in ``endpoints``.

    Each hop is shuffled twice: it is joined to its source node, reversed, and joined to its new source node in the
    task that writes it. Hubs are salted by degree, since range partitioning would need a sampling pass over both joins.
    """
    hop_count = endpoints.frame.agg(F.sum("degree")).first()[0] or 0
    num_buckets = _get_task_bucket_count(hops.sparkSession, hop_count, endpoints.size)
    hubs, num_tasks = _assign_hub_tasks(endpoints.frame, hop_count, num_buckets)

    def repartition_by_task(rows: DataFrame, salt_sql: str) -> DataFrame:
        salted_df = rows.join(F.broadcast(hubs), "node_id", "left").selectExpr(
            "*", _bucket_sql(HOPS, num_buckets), salt_sql
        )
        task_sql = "int(coalesce(first_task + slice, bucket)) AS task"
        return salted_df.selectExpr(*rows.columns, task_sql).repartitionById(
            num_tasks, "task"
        )

    source_nodes = repartition_by_task(
        endpoints.frame, "explode(sequence(0, coalesce(slices, 1) - 1)) AS slice"
    ).hint("shuffle_hash")

    def join_source_nodes(rows: DataFrame) -> DataFrame:
        return repartition_by_task(
            rows, "pmod(xxhash64(edge_id, neighbor_id), slices) AS slice"
        ).join(source_nodes, ["node_id", "task"])

    reversed_hops = join_source_nodes(hops).selectExpr(
        "neighbor_id AS node_id",
        "node_id AS neighbor_id",
        "edge_id",
        "edge_type",
        "caption AS neighbor_caption",
        "degree AS neighbor_degree",
    )
    captioned_hops = join_source_nodes(reversed_hops).selectExpr(
        *reversed_hops.columns,
        "caption AS node_caption",
        _bucket_sql(HOPS, num_buckets),
    )
    # Spark sorts fastest on a single numeric column, and the writer's own sort by bucket then gets presorted input.
    # The no-op filter prevents the optimizer from eliminating the first sort.
    return _save(
        store,
        HOPS,
        captioned_hops.sortWithinPartitions("node_id").where(
            "spark_partition_id() >= 0"
        ),
        num_buckets,
    )


@dataclass(frozen=True)
class GraphIndex:
    """Reader for the index tables in a store. It never reads the source graph."""

    store: Store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> GraphIndex:
        """Open the index in a folder. Raise ``IndexNotFoundError`` if it is missing or its source graph has changed."""
        store = Store.open(spark, folder)
        if (metadata := store.notes.get(INDEX_NOTE)) is None:
            raise IndexNotFoundError(f"{store.folder.location} holds no index.")
        if (
            metadata["graph_folder"]
            and Tables(spark, metadata["graph_folder"]).graph_stamp()
            != metadata["graph_stamp"]
        ):
            raise IndexNotFoundError(
                f"{store.folder.location} holds no index of what is now in {metadata['graph_folder']}."
            )
        return cls(store)

    def _read_buckets(self, name: str, buckets: Iterable[int]) -> DataFrame:
        (version,) = self.store.tables[name].versions
        folders = [f"{version}/bucket={bucket}" for bucket in sorted(set(buckets))]
        existing_folders = [
            folder
            for folder in folders
            if self.store.folder.exists(get_version_path(name, folder))
        ]
        return self.store.read_files(name, existing_folders)

    def _seek(self, name: str, lookup_keys: DataFrame, exact: bool = True) -> DataFrame:
        """Return the rows whose key is in ``lookup_keys``. Unless ``exact``, a few false positives may be included.

        With many keys, their buckets are scanned in full. If the keys are too large to broadcast, a Bloom filter is
        applied during the scan, so a large batch shuffles only its own neighbourhoods rather than the whole index.
        """
        key = _SORT_COLUMNS[name][0]
        bucketed_keys = (
            lookup_keys.select(key)
            .dropna()
            .distinct()
            .selectExpr(key, _bucket_sql(name, self.store.notes[INDEX_NOTE][name]))
        )
        collected_keys = bucketed_keys.take(MAX_SOUGHT_VALUES + 1)
        if len(collected_keys) <= MAX_SOUGHT_VALUES:
            rows = self._read_buckets(name, (row.bucket for row in collected_keys))
            return rows.where(equals_any_sql(key, [row[key] for row in collected_keys]))
        staged_keys = stage(bucketed_keys)
        rows = self._read_buckets(
            name,
            (
                row.bucket
                for row in staged_keys.frame.select("bucket").distinct().collect()
            ),
        )
        join_keys = staged_keys.select(key)
        if join_keys.is_small:
            return lookup_join(rows, join_keys, key, "semi")
        candidates = (
            add_bloom_filter_flag(rows, join_keys, key)
            .where("may_be_wanted")
            .drop("may_be_wanted")
        )
        return lookup_join(candidates, join_keys, key, "semi") if exact else candidates

    def names(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return all names, or only those whose ``name_key`` is in ``lookup_keys``, across all labels.

        Each row has a ``node_count``, the stored ``actual_name``, and counts of ``strict_paths`` and ``loose_paths``.
        """
        return (
            self.store.read(NAMES)
            if lookup_keys is None
            else self._seek(NAMES, lookup_keys)
        )

    def named_nodes(self, lookup_keys: DataFrame) -> DataFrame:
        """Return ``label``, ``name_key`` and ``node_id`` of the nodes whose ``name_key`` is in ``lookup_keys``."""
        return self._seek(NAMED_NODES, lookup_keys)

    def hops_from(self, source_nodes: DataFrame, exact: bool = True) -> DataFrame:
        """Return the hops from each ``node_id`` in ``source_nodes``, with the captions of both endpoints.

        Callers that join the result to ``source_nodes`` anyway can disable ``exact``, which may add other nodes' hops.
        """
        return self._seek(HOPS, source_nodes, exact).drop("neighbor_degree")
