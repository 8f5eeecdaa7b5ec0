"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from graphdigest.queries import find_queries, sql
from graphdigest.runtime.staging import create_local_dataframe
from graphdigest.sources.dump_files import DumpTable
from graphdigest.sources.tables import SCHEMAS
from tests.worlds import make_dump_rows

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "map": pa.map_(pa.string(), pa.string()),
}


def frame(spark, rows, schema):
    """Create a DataFrame from tuples; ``schema`` is an input table name or a DDL string."""
    return create_local_dataframe(spark, list(rows), SCHEMAS.get(schema, schema))


def make_dump_source(spark, files) -> DumpTable:
    return DumpTable(frame(spark, make_dump_rows(files), "dump_lines"))


def write_table(path: Path, name: str, rows) -> None:
    fields = [
        field.split()
        for field in SCHEMAS[name].replace("map<string, string>", "map").split(", ")
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, tables) -> Path:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return folder


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def collect_tuples(table) -> list[tuple]:
    """Return the rows of a DataFrame or an Arrow table as nested tuples."""
    return [
        _to_nested_tuples(row)
        for row in (
            table if isinstance(table, pa.Table) else table.toArrow()
        ).to_pylist()
    ]


def collect_multiset(table) -> Counter:
    return Counter(collect_tuples(table))


@cache
def stated(folder: Path, name: str) -> Counter:
    """Run the named reference SQL in DuckDB on the tables in ``folder`` and return a multiset of rows."""
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return Counter(
            map(_to_nested_tuples, connection.sql(sql.build_statement(name)).fetchall())
        )


class CachedQueryRunner:
    """Runs each built-in query at most once on a folder, concurrently to keep the tests fast."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self._spark = spark
        self._queries = find_queries()
        self._results = {}
        self._pool = ThreadPoolExecutor(6)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._pool.shutdown(cancel_futures=True)

    def start(self, *names: str) -> None:
        for name in names:
            if name not in self._results:
                self._results[name] = self._pool.submit(self._run, name)

    def _run(self, name: str) -> tuple[pa.Table, str]:
        result_df = self._queries[name](self._spark, str(self.folder))
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    def __getitem__(self, name: str) -> list[tuple]:
        self.start(name)
        return collect_tuples(self._results[name].result()[0])

    def plan(self, name: str) -> str:
        """Return the physical plan of the query's final DataFrame."""
        self.start(name)
        return self._results[name].result()[1]

    def stated(self, name: str) -> Counter:
        return stated(self.folder, name)
