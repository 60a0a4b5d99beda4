"""Arithmetic and aggregate expressions with explicit null handling."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    log1p,
    min_by,
    nanvl,
    signum,
    struct,
    when,
)

from threadlens.functions.base import ColumnOrName, as_column


def null_as_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_columns(*columns: ColumnOrName) -> Column:
    """Sum columns row-wise, returning null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def to_integer(value: ColumnOrName) -> Column:
    """Truncate toward zero, returning null for NaN, infinity or 32-bit overflow."""
    return as_column(value).try_cast("int")


def nan_as_null(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null."""
    return nanvl(as_column(value).cast("double"), lit(None).cast("double"))


def signed_log(value: ColumnOrName) -> Column:
    """Compress long-tailed counts with ``sign(value) * ln(1 + |value|)``, treating null as 0."""
    filled = null_as_zero(value).cast("double")
    return signum(filled) * log1p(F.abs(filled))


def strict_sum(value: ColumnOrName) -> Column:
    """Aggregate: sum the group's values, returning null if any of them is null."""
    return when(count(value) == count("*"), F.sum(value))


def arg_max(value: ColumnOrName, by: ColumnOrName) -> Column:
    """Aggregate: return ``value`` from the row where the numeric column ``by`` is largest.

    Ties are broken by the smallest value, nulls last. Rows where ``by`` is null are ignored.
    """
    value, by = as_column(value), as_column(by)
    return min_by(value, when(by.isNotNull(), struct(-by, value.isNull(), value)))
