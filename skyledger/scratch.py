"""Materialize intermediate results in a shared scratch directory so they survive executor loss.

Files are never deleted here because the returned DataFrames keep reading from them. Configure a
retention policy on the directory.
"""

from __future__ import annotations

import os
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from skyledger.functions.expressions import alias_columns
from skyledger.session import is_local

SCRATCH_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_KEY, None) or sc.getCheckpointDir()
    if scratch_dir:
        return (
            scratch_dir.rstrip("/")
            if ":/" in scratch_dir
            else os.path.abspath(scratch_dir)
        )
    if not is_local(spark):
        raise RuntimeError(
            f"set {SCRATCH_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/skyledger/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage and giving the planner an accurate size."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, purpose: str, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows``, observing ``count`` and the given aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, count("*").alias("count"), *alias_columns(measures)),
        purpose,
    )
    return materialized, observation.get
