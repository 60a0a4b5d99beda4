"""Mitigate data skew by detecting hot keys and salting only those keys."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from threadlens.functions.base import quoted
from threadlens.session import get_shuffle_partitions

SALT = "_salt"

MIN_HOT_ROWS = 10_000
_MIN_HOT_KEY_SAMPLES = 50
# The hot key threshold and the target rows per salt, as fractions of an average partition.
HOT_KEY_PARTITION_FRACTION = 1 / 4
SALT_PARTITION_FRACTION = 1 / 8


@dataclass(frozen=True)
class HotKeys:
    """Hashes of hot keys, grouped by the number of salts each key is split across.

    The choice of keys affects only load balancing, never the results.
    """

    by_salts: Mapping[int, Sequence[int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.by_salts)

    def includes(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching rows with a hot key."""
        return key_hash_in(keys, chain(*self.by_salts.values())) if self else lit(False)

    def spread(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each hot-key row one of its key's salts. All other rows get salt 0."""
        salt = pmod(row_hash(rows), self._salts(keys))
        return rows.withColumn(SALT, when(self.includes(keys), salt).otherwise(0))

    def replicate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each hot-key row once per salt. All other rows get salt 0."""
        return rows.withColumn(SALT, explode(sequence(lit(0), self._salts(keys) - 1)))

    def _salts(self, keys: Sequence[str]) -> Column:
        salt_counts = (
            when(key_hash_in(keys, hashes), n) for n, hashes in self.by_salts.items()
        )
        return coalesce(*salt_counts, lit(1))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> HotKeys:
    """Estimate from a sample which keys would fill at least a quarter of a partition.

    There can be at most four such keys per partition. Each gets salts in proportion to its size.
    ``num_partitions`` defaults to the session's shuffle partition count.
    """
    fraction = sample_fraction()
    num_partitions = num_partitions or get_shuffle_partitions(rows.sparkSession)
    # The rollup's grand total sorts first, ahead of the per-key counts.
    top_counts = (
        rows.select(xxhash64(*keys).alias("key"))
        .sample(fraction=fraction, seed=0)
        .rollup("key")
        .count()
        .filter(col("count") >= fraction * MIN_HOT_ROWS)
        .orderBy(desc("count"), asc_nulls_first("key"))
        .take(math.ceil(num_partitions / HOT_KEY_PARTITION_FRACTION) + 1)
    )
    by_salts: dict[int, list[int]] = {}
    for key_hash, count in top_counts[1:]:
        if (
            partition_fraction := count * num_partitions / top_counts[0]["count"]
        ) >= HOT_KEY_PARTITION_FRACTION:
            by_salts.setdefault(
                2 ** math.ceil(math.log2(partition_fraction / SALT_PARTITION_FRACTION)),
                [],
            ).append(key_hash)
    return HotKeys(by_salts)


def sample_fraction() -> float:
    """Return the sampling fraction needed to detect even the smallest hot key."""
    return min(1.0, _MIN_HOT_KEY_SAMPLES / MIN_HOT_ROWS)


def row_hash(rows: DataFrame) -> Column:
    """Return a hash expression for distributing rows.

    Unlike a random number, a hash assigns rows the same way when a task is retried. The partition
    ID is included so that duplicate rows are also distributed.
    """
    atomic_columns = [
        quoted(f.name) for f in rows.schema if isinstance(f.dataType, AtomicType)
    ]
    return F.hash(spark_partition_id(), *atomic_columns)


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate matching rows whose key hash is in ``hashes``."""
    # Use a SQL expression because isin makes several JVM calls per value.
    return expr(
        f"xxhash64({', '.join(map(quoted, keys))}) IN ({', '.join(map(str, hashes))})"
    )
