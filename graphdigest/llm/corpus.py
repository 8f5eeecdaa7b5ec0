"""Readers for corpus tables, and path resolution for tokenizer vocabularies."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and ``label_column``, aliased as ``label``, from the labels table."""
    return spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id", f"{label_column} AS label"
    )


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conversations table, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{folder}/conversations.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable.

    Only the driver reads the file; Spark distributes its contents to the executors.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
