"""Reconcile two tables of any size, ignoring row and column order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    first,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, NumericType

from threadlens.functions.base import quoted
from threadlens.functions.numbers import nan_as_null, null_as_zero
from threadlens.operators.fingerprints import (
    hash_buckets,
    prune_equal_buckets,
    prune_equal_rows,
)
from threadlens.operators.sizing import fits_broadcast


class IncomparableColumns(ValueError):
    """The two tables' columns differ in name or type. ``problems`` describes each mismatch."""

    def __init__(self, problems: Sequence[str]):
        super().__init__("cannot compare the tables: " + "; ".join(problems))
        self.problems = list(problems)


def find_schema_mismatches(
    left: DataFrame, right: DataFrame, coerce: bool = False
) -> list[str]:
    """Describe each column that is missing from one side or has incompatible types."""
    left_types = _column_types(left)
    right_types = _column_types(right)
    mismatches = [
        f"{name} is only on the left" for name in left_types if name not in right_types
    ]
    mismatches += [
        f"{name} is only on the right" for name in right_types if name not in left_types
    ]
    for name in (name for name in left_types if name in right_types):
        left_type = left_types[name].simpleString()
        right_type = right_types[name].simpleString()
        if left_type != right_type and not (
            coerce
            and _both_instances_of(NumericType, left_types[name], right_types[name])
        ):
            mismatches.append(
                f"{name} is {left_type} on the left and {right_type} on the right"
            )
    return mismatches


def align_schemas(
    left: DataFrame, right: DataFrame, coerce: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return both tables with matching types, in the left table's column order.

    With ``coerce``, integers of different widths are cast to long, other mixed numeric types are
    cast to double, and NaN becomes null. Any other mismatch raises :class:`IncomparableColumns`.
    """
    if mismatches := find_schema_mismatches(left, right, coerce):
        raise IncomparableColumns(mismatches)
    right_types = _column_types(right)
    columns = []
    for name, left_type in _column_types(left).items():
        column = col(quoted(name))
        right_type = right_types[name]
        is_mixed_numeric = left_type != right_type and _both_instances_of(
            NumericType, left_type, right_type
        )
        if is_mixed_numeric and _both_instances_of(IntegralType, left_type, right_type):
            column = column.cast("long")
        elif is_mixed_numeric or (
            coerce and isinstance(left_type, (FloatType, DoubleType))
        ):
            column = nan_as_null(column)
        columns.append(column.alias(name))
    return left.select(*columns), right.select(*columns)


def count_rows_per_side(
    left: DataFrame, right: DataFrame, coerce: bool = False
) -> DataFrame:
    """Count each distinct row's occurrences per table, as ``left_rows`` and ``right_rows``.

    Uses one aggregation over both tables, so duplicates are combined before the shuffle and nulls
    compare as equal.
    """
    return _count_aligned(*align_schemas(left, right, coerce))


def diff_rows(
    left: DataFrame,
    right: DataFrame,
    sides: tuple[str, str] = ("left", "right"),
    coerce: bool = False,
    buckets: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """Return the rows that occur more often on one ``side``, with the difference as ``surplus``.

    Tables above the broadcast threshold are first compared by bucket fingerprint, so only rows in
    differing buckets are shuffled. This scans both tables twice. ``buckets`` builds the bucket
    expression from the left table; see :mod:`threadlens.operators.fingerprints`. By default rows
    are hashed into buckets, and if many buckets differ, a third scan compares per-row hashes.
    """
    left, right = align_schemas(left, right, coerce)
    if not (fits_broadcast(left) and fits_broadcast(right)):
        if buckets:
            left, right = prune_equal_buckets(left, right, buckets(left))
        else:
            left, right = prune_equal_rows(left, right)
    count_diff = col("left_rows") - col("right_rows")
    return (
        _count_aligned(left, right)
        .filter(count_diff != 0)
        .select(
            *map(quoted, left.columns),
            when(count_diff > 0, sides[0]).otherwise(sides[1]).alias("side"),
            F.abs(count_diff).alias("surplus"),
        )
    )


def tables_equal(left: DataFrame, right: DataFrame, coerce: bool = False) -> bool:
    """Return True if the tables have compatible schemas and the same rows, including duplicates."""
    if find_schema_mismatches(left, right, coerce):
        return False
    return diff_rows(left, right, coerce=coerce).isEmpty()


def diff_by_key(
    source: DataFrame,
    target: DataFrame,
    key: str,
    buckets: Callable[[DataFrame], Column] = hash_buckets,
) -> DataFrame:
    """Report how ``target`` differs from ``source`` per key. The key must be unique in ``source``.

    ``status`` is missing, extra, repeated or changed, ``copy_rows`` counts the key's rows in
    ``target``, and ``changed_columns`` lists what changed. Unchanged and null keys are omitted.

    Above the broadcast threshold, only the key ``buckets`` whose fingerprints differ are joined.
    """
    source, target = (
        df.dropna(subset=[key]) for df in align_schemas(source, target, coerce=True)
    )
    if not (fits_broadcast(source) and fits_broadcast(target)):
        source, target = prune_equal_buckets(
            source, target, buckets(source.select(key))
        )
    value_cols = sorted(name for name in source.columns if name != key)
    values = struct(*map(quoted, value_cols))
    target_by_key = target.groupBy(key).agg(
        count("*").alias("_copies"), first(values).alias("_copy")
    )
    joined = source.select(key, values.alias("_original")).join(
        target_by_key, key, "full"
    )

    source_row = col("_original")
    target_row = col("_copy")
    changed_cols = concat_ws(
        ",",
        *(
            when(~source_row[name].eqNullSafe(target_row[name]), name)
            for name in value_cols
        ),
    )
    status = (
        when(target_row.isNull(), "missing")
        .when(source_row.isNull(), "extra")
        .when(col("_copies") > 1, "repeated")
        .when(changed_cols != "", "changed")
    )
    return (
        joined.withColumn("status", status)
        .filter(col("status").isNotNull())
        .select(
            key,
            "status",
            null_as_zero("_copies").alias("copy_rows"),
            when(col("status") == "changed", changed_cols).alias("changed_columns"),
        )
    )


def _count_aligned(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.withColumn("_left", lit(True)).union(
        right.withColumn("_left", lit(False))
    )
    return combined.groupBy(*map(quoted, left.columns)).agg(
        count_if("_left").alias("left_rows"),
        count_if(~col("_left")).alias("right_rows"),
    )


def _column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema}


def _both_instances_of(
    type_class: type, left_type: DataType, right_type: DataType
) -> bool:
    return isinstance(left_type, type_class) and isinstance(right_type, type_class)
