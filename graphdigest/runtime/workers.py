"""Environment setup for running the library's functions on Python workers."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's library location to the workers' ``PYTHONPATH``, in case the package is not installed."""
    library_root = str(Path(__file__).resolve().parents[2])
    worker_env = spark.sparkContext.environment
    python_paths = [
        entry for entry in worker_env.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    if library_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, library_root])
