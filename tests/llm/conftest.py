"""Shared fixtures for the corpus operator tests."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, add_conflicting_columns
from tests.support import frame


@pytest.fixture(scope="session")
def odd_docs(strained):
    """Documents with nulls, duplicates, extreme texts and conflicting column names, with broadcast joins disabled."""
    return add_conflicting_columns(
        frame(strained, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def on_sample_sql(sample_folder):
    """Run DuckDB SQL on the sample documents and labels."""
    with duckdb.connect() as conn:
        for table in ("documents", "labels"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'")
        yield lambda query: conn.sql(query).fetchall()
