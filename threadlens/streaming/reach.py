"""Prune table scans with ID range predicates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull

# Split the ID span into about this many buckets, which also bounds the number of ranges.
_RANGE_RESOLUTION = 128


@dataclass(frozen=True)
class IdRanges:
    """Inclusive ``(min, max)`` ranges covering a set of IDs.

    Parquet statistics let a scan skip the data between ranges. With no ranges, nothing is read.
    """

    stretches: Sequence[tuple[int, int]]

    def of(self, df: DataFrame, key: str) -> DataFrame:
        """Filter ``df`` to rows whose ``key`` falls within any of the ranges."""
        predicates = (
            f"{key} >= {low} AND {key} <= {high}" for low, high in self.stretches
        )
        return df.filter(" OR ".join(predicates) or "false")


def find_id_ranges(df: DataFrame, key: str) -> IdRanges:
    """Compute ranges that cover all non-null IDs in the ``key`` column."""
    numeric_key = col(key).cast("double")
    if (span := df.agg(F.max(numeric_key) - F.min(numeric_key)).first()[0]) is None:
        return IdRanges([])
    bucket = floor(numeric_key / (span / _RANGE_RESOLUTION + 1))
    bucket_bounds = (
        df.filter(isnotnull(key)).groupBy(bucket).agg(F.min(key), F.max(key))
    )
    ranges, previous_bucket_id = [], None
    for bucket_id, low, high in sorted(bucket_bounds.collect()):
        ranges.append(
            (ranges.pop()[0] if previous_bucket_id == bucket_id - 1 else low, high)
        )
        previous_bucket_id = bucket_id
    return IdRanges(ranges)
