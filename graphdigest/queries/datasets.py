"""Queries that load, compare and summarise datasets delivered as dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphdigest.functions.properties import sorted_properties
from graphdigest.graph import StoredGraph
from graphdigest.plans import datasets, presenting
from graphdigest.plans.exporting import export_graph
from graphdigest.plans.loading import (
    QUARANTINE,
    load_datasets,
    quarantine_dumps,
    replay_snapshots,
)
from graphdigest.plans.snapshots import (
    all_elements,
    latest_changes,
    latest_elements,
    latest_rule_changes,
)
from graphdigest.plans.updating import update_summaries
from graphdigest.runtime.staging import new_staging_path
from graphdigest.sources.archive import SnapshotArchive
from graphdigest.sources.tables import Tables


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and store each dataset's latest dump, and report what was loaded and rejected."""
    return load_datasets(
        Tables(spark, folder).dumps, new_staging_path(spark, "datasets")
    )


def dump_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all dumps and return the quarantined lines with their rejection reasons."""
    store = quarantine_dumps(
        Tables(spark, folder).dumps, new_staging_path(spark, "quarantine")
    )
    return store.read(QUARANTINE).drop("line_text")


def snapshot_latest(
    spark: SparkSession, folder: str, dataset: str | None = None
) -> DataFrame:
    """Read the nodes and edges of each dataset's latest dump as typed rows, optionally filtered to one dataset."""
    return latest_elements(Tables(spark, folder).dumps, dataset).withColumn(
        "props", sorted_properties()
    )


def snapshot_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each dataset's dumps in order, and show that each fully overwrites the previous snapshot."""
    return replay_snapshots(
        Tables(spark, folder).dumps, new_staging_path(spark, "datasets")
    )


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes and edges added, removed or changed by each dataset's latest dump."""
    return latest_changes(Tables(spark, folder).dumps)


def rule_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rules added, removed or changed in strength between each dataset's two latest dumps."""
    return latest_rule_changes(Tables(spark, folder).dumps)


def summarize_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store each dataset's general summary from raw dumps, tuning the minimum support per dataset."""
    return datasets.summarize_datasets(
        Tables(spark, folder).dumps, new_staging_path(spark, "datasets")
    )


def archive_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each dump as a typed partition, and read the nodes and edges of all snapshots from the archive."""
    archive = SnapshotArchive.open(spark, new_staging_path(spark, "archive")).updated(
        Tables(spark, folder).dumps
    )
    return all_elements(archive).withColumn("props", sorted_properties())


def update_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Update each dataset's stored summary with each successive dump, and return the paths added and removed."""
    return update_summaries(
        Tables(spark, folder).dumps, new_staging_path(spark, "datasets")
    )


def present_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Store each dataset's summary, render a visualisation and text from it, and return the rendered hops."""
    datasets.summarize_datasets(
        Tables(spark, folder).dumps,
        summaries_path := new_staging_path(spark, "datasets"),
    )
    return presenting.present_datasets(
        spark, summaries_path, new_staging_path(spark, "presentations")
    ).hops


def export_dataset(
    spark: SparkSession, folder: str, dataset: str = "films", file_name: str = "v1.dump"
) -> DataFrame:
    """Export the graph and its catalog as a dataset's new dump, and report the line written for each element."""
    return export_graph(
        StoredGraph(spark, folder), new_staging_path(spark, "dumps"), dataset, file_name
    )
