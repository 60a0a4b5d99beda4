"""Select, reorder and update columns. A misspelled name is an error, never a no-op."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from threadlens.functions.base import quoted


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that the DataFrame is missing."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def select_positions(
    df: DataFrame, positions: Sequence[int], names: Sequence[str] | None = None
) -> DataFrame:
    """Select the columns at the given 1-based positions, optionally renaming them."""
    num_cols = len(df.columns)
    if out_of_range := [
        position for position in positions if not 1 <= position <= num_cols
    ]:
        raise IndexError(f"positions {out_of_range} are not between 1 and {num_cols}")
    if names is None:
        names = [df.columns[position - 1] for position in positions]
    if len(names) != len(positions):
        raise ValueError(
            f"{len(positions)} positions need as many names, not {len(names)}"
        )
    # Rename by position first to disambiguate duplicate column names, such as after a join.
    numbered = df.toDF(*(f"_{position}" for position in range(1, num_cols + 1)))
    return numbered.select(*(f"_{position}" for position in positions)).toDF(*names)


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so two columns can swap names."""
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns."""
    require_columns(df, names)
    return df.drop(*names)


def move_after(df: DataFrame, name: str, anchor: str) -> DataFrame:
    """Move a column directly after the ``anchor`` column."""
    require_columns(df, [name, anchor])
    if name == anchor:
        return df
    order = [column for column in df.columns if column != name]
    order.insert(order.index(anchor) + 1, name)
    return df.select(*map(quoted, order))


def set_where(df: DataFrame, name: str, value: Any, condition: Column) -> DataFrame:
    """Set a column on the rows where the condition is true.

    The other rows keep their value, or get null if the column is new.
    """
    updated = when(condition, value)
    if name in df.columns:
        updated = updated.otherwise(col(quoted(name)))
    return df.withColumn(name, updated)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_all(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]
