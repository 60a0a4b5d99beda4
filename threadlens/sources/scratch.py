"""Store intermediate data on shared storage so that it survives executor loss.

Each use gets a new directory under ``spark.checkpoint.dir``. Nothing is deleted, because a returned
DataFrame may still read from it; configure a retention policy on the checkpoint directory.
"""

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from threadlens.sources.folders import make_folder, get_local_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="threadlens-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/threadlens/{purpose}-{uuid.uuid4().hex}"


def create_mounted_scratch_dir(spark: SparkSession) -> str | None:
    """Create a shared scratch directory and return its local path, or None if it is not mounted."""
    scratch_dir = new_scratch_path(spark, "spill")
    make_folder(spark, scratch_dir)
    return get_local_path(spark, scratch_dir)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows as a scratch table and read it back.

    This truncates the lineage and gives downstream plans the actual size instead of an estimate.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def materialize_and_measure(
    rows: DataFrame, purpose: str, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return the given aggregates of the written table.

    ``observe`` would save the second scan, but in Spark 4.1 it leaves the session unable to apply
    any MLlib model that has a training summary.
    """
    materialized_df = materialize(rows, purpose)
    metric_rows = materialized_df.agg(
        *(expr.alias(name) for name, expr in measures.items())
    ).collect()
    return materialized_df, metric_rows[0].asDict()


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows, preserving partition order and row order within each partition."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
