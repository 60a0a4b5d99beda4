"""Tables bucketed and sorted by a key, so aggregations and joins on that key avoid a shuffle.

Each bucket is read by one task, so a heavily skewed key would dominate the job's runtime. Rows with
hot keys are therefore stored outside the buckets, in as many files as needed. Other readers see
the directory as a plain Parquet table with an extra partition column, ``layout``.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from threadlens.functions.base import quoted
from threadlens.operators.skew import HotKeys, find_hot_keys
from threadlens.sources.folders import (
    exists,
    qualify_path,
    literal_path,
    read_file,
    write_file,
)

_BUCKETED = "layout=bucketed"
_SPREAD = "layout=spread"
_DESCRIPTION = "_buckets.json"


@dataclass(frozen=True)
class BucketedTable:
    """A table split into two parts with disjoint keys. ``spread`` holds rows with ``hot`` keys."""

    key: str
    buckets: int
    hot: HotKeys
    bucketed: DataFrame
    spread: DataFrame

    def transform(
        self, func: Callable[[DataFrame], DataFrame], key: str | None = None
    ) -> Self:
        """Apply a row-wise transform to both parts. If it renames the key, pass the new ``key``."""
        parts = {"bucketed": func(self.bucketed), "spread": func(self.spread)}
        return replace(self, key=key or self.key, **parts)

    def rows(self) -> DataFrame:
        """Return the union of the bucketed and hot-key rows."""
        return self.bucketed.union(self.spread) if self.hot else self.bucketed


def write_bucketed(rows: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Write one key-sorted file per bucket to a new directory, storing hot-key rows separately."""
    spark = rows.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    hot_keys = find_hot_keys(rows, [key], buckets)
    if hot_keys:
        rows.filter(hot_keys.includes([key])).write.parquet(f"{folder}/{_SPREAD}")
    # Repartitioning uses the same hash as bucketing, so each task writes exactly one bucket.
    repartitioned_df = rows.filter(~hot_keys.includes([key])).repartition(
        buckets, quoted(key)
    )
    with _temporary_table_name(spark) as table_name:
        writer = repartitioned_df.write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name, "parquet", path=_resolve_table_location(spark, folder)
        )
    metadata = {
        "key": key,
        "buckets": buckets,
        "columns": rows.schema.toNullable().toDDL(),
        "hot": list(hot_keys.by_salts.items()),
    }
    write_file(spark, f"{folder}/{_DESCRIPTION}", json.dumps(metadata).encode())


def read_bucketed(spark: SparkSession, folder: str) -> BucketedTable | None:
    """Read a table written by :func:`write_bucketed`, or return None if no write completed."""
    if (content := read_file(spark, f"{folder}/{_DESCRIPTION}")) is None:
        return None
    metadata = json.loads(content)
    key = metadata["key"]
    buckets = metadata["buckets"]
    hot_keys = HotKeys(dict(metadata["hot"]))
    location = (
        _resolve_table_location(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({metadata['columns']}) USING parquet "
            f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {buckets:d} BUCKETS "
            f"LOCATION '{location}'"
        )
        bucketed_df = spark.table(table_name)
    hot_key_df = bucketed_df.limit(0)
    if hot_keys:
        hot_key_df = spark.read.schema(bucketed_df.schema).parquet(
            literal_path(f"{folder}/{_SPREAD}")
        )
    return BucketedTable(key, buckets, hot_keys, bucketed_df, hot_key_df)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, since Spark tracks bucketing only in its catalog.

    The table is dropped on exit. Its files are unaffected and resolved scans remain valid.
    """
    table_name = f"threadlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _resolve_table_location(spark: SparkSession, folder: str) -> str:
    """Qualify the table path so the catalog does not resolve it against the warehouse directory."""
    return f"{qualify_path(spark, folder)}/{_BUCKETED}"
