"""Read and compare dataset snapshots from dump lines or an archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import GRAPH_COLUMN
from graphdigest.operators.dumps import diff_elements, diff_rules
from graphdigest.operators.mining import mine_graphs
from graphdigest.runtime.staging import create_persistent_folder, scratch_folder
from graphdigest.settings import MiningSettings
from graphdigest.sources.dump_files import (
    Dump,
    DumpNotFoundError,
    SnapshotSource,
    build_dump_lookup,
)

_ELEMENT_COLUMNS = (
    "dataset",
    "file_name",
    "kind",
    "element_id",
    "labels",
    "src_id",
    "dst_id",
    "edge_type",
    "props",
)


def _read_valid_records(source: SnapshotSource, dumps: Sequence[Dump]) -> DataFrame:
    return source.checked(dumps, create_persistent_folder(source.spark)).kept


def latest_elements(source: SnapshotSource, dataset: str | None = None) -> DataFrame:
    """Return the valid nodes and edges of each dataset's latest dump. Raise if the given ``dataset`` has no dump."""
    dumps = source.latest(None if dataset is None else [dataset])
    if dataset is not None and not dumps:
        raise DumpNotFoundError(f"The dataset {dataset!r} has no dump.")
    return _read_valid_records(source, dumps).selectExpr(*_ELEMENT_COLUMNS)


def all_elements(source: SnapshotSource) -> DataFrame:
    """Return the valid nodes and edges of every dump, with ``age`` as the number of newer dumps in its dataset."""
    dumps = [
        dump for dataset_dumps in source.listing().values() for dump in dataset_dumps
    ]
    age_expr = (
        f"rank() OVER (PARTITION BY dataset ORDER BY {GRAPH_COLUMN} DESC) - 1 AS age"
    )
    dump_ages = build_dump_lookup(source.spark, dumps).selectExpr(
        GRAPH_COLUMN, age_expr
    )
    return (
        _read_valid_records(source, dumps)
        .join(F.broadcast(dump_ages), GRAPH_COLUMN)
        .selectExpr(*_ELEMENT_COLUMNS, "age")
    )


def _last_two_dumps(source: SnapshotSource) -> tuple[list[Dump], str]:
    """Return the latest two dumps of each dataset with at least two, and a SQL predicate matching the older ones."""
    dump_pairs = [dumps for dumps in source.listing(last=2).values() if len(dumps) > 1]
    return [
        dumps[index] for index in (-2, -1) for dumps in dump_pairs
    ], f"{GRAPH_COLUMN} < {len(dump_pairs)}"


def latest_changes(source: SnapshotSource) -> DataFrame:
    """Return the nodes and edges added, removed or changed in each dataset's latest dump."""
    dumps, is_old = _last_two_dumps(source)
    valid_records = _read_valid_records(source, dumps)
    return diff_elements(
        valid_records.where(is_old), valid_records.where(f"NOT {is_old}"), "dataset"
    )


def latest_rule_changes(
    source: SnapshotSource, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine each dataset's latest two dumps in shared Spark jobs and compare their rules."""
    dumps, is_old = _last_two_dumps(source)
    with scratch_folder(source.spark) as scratch:
        valid_records = source.checked(dumps, scratch, ids_only=True).kept
        mined_rules = mine_graphs(
            valid_records.where("kind = 'node'"),
            valid_records.where("kind = 'edge'"),
            len(dumps),
            settings,
        ).rules
    rules = mined_rules.join(
        F.broadcast(build_dump_lookup(source.spark, dumps)), GRAPH_COLUMN
    )
    return diff_rules(rules.where(is_old), rules.where(f"NOT {is_old}"), "dataset")
