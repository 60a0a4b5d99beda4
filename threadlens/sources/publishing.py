"""Publish staged outputs once they are complete, archiving the directories they replace."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from threadlens.sources.folders import qualify_path, move_into


@contextmanager
def replacing(
    spark: SparkSession,
    output_dir: str,
    names: Collection[str],
    history_dir: str | None = None,
) -> Iterator[str]:
    """Yield a staging directory for writing and validating the named entries, then publish them.

    If the block raises, the output is unchanged. Replaced entries are archived in ``history_dir``,
    by default ``<output_dir>.history``, to keep previous runs out of the output directory.
    """
    run_dir = f"{history_dir or qualify_path(spark, output_dir) + '.history'}/{uuid.uuid4().hex}"
    yield f"{run_dir}/new"
    for name in names:
        move_into(spark, f"{output_dir}/{name}", f"{run_dir}/replaced")
        move_into(spark, f"{run_dir}/new/{name}", output_dir)
