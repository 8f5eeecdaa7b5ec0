"""Materialized intermediate results that survive executor loss and carry size statistics.

Everything is stored in the shared staging folder set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from graphdigest.runtime.files import Folder, ScratchFolder

WORD_BYTES = 8
_FIXED_WIDTH = (IntegralType, DoubleType, BooleanType, TimestampType)

# SQL condition that matches every row.
ALL_ROWS = "true"

_setup_lock = threading.Lock()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="graphdigest-", ignore_cleanup_errors=True
    )


def get_staging_root(spark: SparkSession) -> str:
    """Return the folder for intermediate results.

    A checkpoint directory is required except in local mode, which defaults to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            folder = _get_process_temp_dir().name
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the staging folder, for output with no caller-specified location."""
    return f"{get_staging_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return a temporary folder for tables that are needed only during a ``with`` block."""
    return ScratchFolder(spark, get_staging_root(spark))


def create_persistent_folder(spark: SparkSession) -> Folder:
    """Return a new folder for tables backing a returned DataFrame. It persists until the staging folder is expired."""
    return Folder(spark, new_staging_path(spark, "staged"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, negative if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@dataclass(frozen=True)
class StagedFrame:
    """A materialized DataFrame with its measured row count and size in bytes.

    Derived views inherit both statistics as upper bounds.
    """

    frame: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.frame.sparkSession)

    def where(self, condition: str) -> StagedFrame:
        """Return the rows that match an SQL condition."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *expressions: str) -> StagedFrame:
        """Return a projection. The expressions must not make any string or array longer."""
        projected_df = self.frame.selectExpr(*expressions)
        if all(
            isinstance(field.dataType, _FIXED_WIDTH) for field in projected_df.schema
        ):
            return StagedFrame(
                projected_df,
                self.rows,
                self.rows * WORD_BYTES * (len(projected_df.schema) + 1),
            )
        return replace(self, frame=projected_df)


def _row_size_sql(schema: StructType) -> str:
    """Return SQL for the approximate size of a row in memory."""
    terms = [f"{WORD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        data_type = field.dataType
        name = f"`{field.name}`"
        if isinstance(data_type, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            terms.append(f"coalesce({WORD_BYTES} * (array_size({name}) + 2), 0)")
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            terms.append(f"coalesce(octet_length(CAST({name} AS string)), 0)")
    return " + ".join(terms)


def keep(frame: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize a DataFrame for reuse, like ``stage`` but without collecting size statistics for joins."""
    if folder is None:
        get_staging_root(frame.sparkSession)
        return frame.checkpoint()
    path = folder / uuid.uuid4().hex
    frame.write.parquet(path)
    return folder.spark.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame, folder: Folder | None = None) -> StagedFrame:
    """Materialize and measure ``frame`` once, truncating its lineage with a reliable checkpoint.

    If ``folder`` is given, write a Parquet table there instead, which inherits neither the session nor
    the size estimates of the original plan. Iterative self-joins need this, or their estimates multiply until
    planning stalls.
    """
    return stage_parts(frame, ALL_ROWS, folder=folder)[0]


def stage_parts(
    frame: DataFrame, *conditions: str, folder: Folder | None = None
) -> list[StagedFrame]:
    """Like ``stage``, but return one filtered view per SQL condition, each with its own measured statistics."""
    observation = Observation()
    row_size_sql = _row_size_sql(frame.schema)
    metric_exprs = [
        F.expr(metric_sql)
        for i, condition in enumerate(conditions)
        for metric_sql in (
            f"count_if({condition}) AS rows{i}",
            f"sum(IF({condition}, {row_size_sql}, 0)) AS size{i}",
        )
    ]
    staged_df = keep(frame.observe(observation, *metric_exprs), folder)
    metrics = observation.get
    return [
        StagedFrame(
            staged_df if condition == ALL_ROWS else staged_df.where(condition),
            metrics[f"rows{i}"],
            metrics[f"size{i}"] or 0,
        )
        for i, condition in enumerate(conditions)
    ]


class AppendOnlyLog:
    """Rows appended by successive iterations, read back as a single table to keep query plans small."""

    def __init__(self, scratch: Folder, schema: StructType) -> None:
        self._folder = Folder(scratch.spark, scratch / uuid.uuid4().hex)
        self._schema = schema
        self._is_new = True

    def add(self, rows: DataFrame) -> StagedFrame:
        """Append ``rows`` to the log and return the staged copy."""
        self._is_new = False
        return stage(rows, self._folder)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        if self._is_new:
            return create_local_dataframe(self._folder.spark, [], self._schema)
        return self._folder.spark.read.schema(self._schema).parquet(
            self._folder.location, recursiveFileLookup=True
        )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of job metadata whose size is known to Spark, without using Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
