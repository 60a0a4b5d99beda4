"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, posexplode_outer

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def posexplode_outer_once(array: ColumnOrName) -> Column:
    """Explode an array into (position, value) rows, or one row of nulls if it is null or empty.

    For a plain ``posexplode``, Spark infers a filter on the array's size and pushes it down, which
    evaluates a computed array two more times. The outer variant avoids that filter.
    """
    return posexplode_outer(array)
