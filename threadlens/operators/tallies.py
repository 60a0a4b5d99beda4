"""Grouped aggregation with user-supplied reducers, including those that need sorted values.

A Spark reducer, such as ``F.sum`` or a grouped pandas aggregate, takes the value column as input.
Plain Python reducers are described in :mod:`threadlens.operators.reducers`.

An h-index, exact median or Gini coefficient is usually computed by collecting a group's values into
one list. A :class:`FrequencyReducer` is instead a Spark aggregate over the group's frequency table:
its distinct values with their cumulative counts and sums. This scales to groups of any size.

Common Python reducers, such as ``len``, ``sum`` and ``statistics.median``, are translated to native
aggregates or frequency reducers, so they also need neither Python nor a whole group in one task.
"""

import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from fractions import Fraction
from functools import reduce
from typing import Any

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    floor,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    shiftright,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    var_samp,
    when,
)
from pyspark.sql.types import AtomicType, DataType, NumericType

from threadlens.functions.numbers import null_as_zero
from threadlens.operators.columns import alias_all
from threadlens.operators.reducers import (
    Combiner,
    PythonReducer,
    apply_combiners,
    apply_python_reducers,
)
from threadlens.operators.running import compute_running_totals
from threadlens.operators.skew import HotKeys

# Wide enough for the product of two 64-bit numbers.
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
# Errors Spark raises when a plain Python function (e.g. one using values[0]) is given a column.
_NON_AGGREGATE_ERRORS = ("MISSING_GROUP_BY", "INVALID_EXTRACT_BASE_FIELD_TYPE")


@dataclass(frozen=True)
class ValueFrequency:
    """A distinct value in a group, with its row count, running totals and group totals."""

    value: Column
    rows: Column
    rows_below: Column
    sum_below: Column
    group_rows: Column
    group_sum: Column

    @property
    def rows_above(self) -> Column:
        """The number of rows in the group with a larger value."""
        return self.group_rows - self.rows_below - self.rows

    @property
    def sum_above(self) -> Column:
        """The sum of the group's larger values."""
        return self.group_sum - self.sum_below - self.value * self.rows


class FrequencyReducer:
    """Decorator for reducers that aggregate a group's frequency table instead of its raw values."""

    def __init__(self, aggregate: Callable[[ValueFrequency], Column]):
        self._aggregate = aggregate
        self.__doc__ = aggregate.__doc__

    def __call__(self, tally: ValueFrequency) -> Column:
        return self._aggregate(tally)


Reducer = (
    Callable[[Column], Column]
    | FrequencyReducer
    | Combiner
    | PythonReducer
    | Callable[[Sequence], Any]
)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    reducers: Mapping[str, Reducer],
    piece_width: float = 65_536,
    hot: HotKeys | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Return one row per group, applying each reducer to the non-null values in ``column``.

    All-null groups are kept; a reducer that is undefined for empty input returns null. With
    ``keep_nulls``, Python and pandas reducers also receive the nulls.

    A function that returns an aggregate expression for a column is a Spark reducer, and all of
    these share one scan and one shuffle. Any other function is called on the values in Python.
    Common counts, sums, min/max, means, medians and variances run natively in Spark unless wrapped
    in a ``PythonReducer``. A pandas aggregate loads a whole group into one task, and a Python
    function streams the group's distinct values through one task; a ``Combiner`` avoids both.

    Frequency reducers require numeric values, and each task sorts only the distinct values in a
    range bucket of width ``piece_width``. The default suits integers; use a smaller width for
    fractional values. If ``hot`` is given, only groups with those hot keys are bucketed.
    """
    native_aggs, pandas_aggs, frequency_reducers, combiners, python_reducers = (
        {},
        {},
        {},
        {},
        {},
    )
    value_type = df.select(column).schema[0].dataType
    for name, user_reducer in reducers.items():
        reducer = _to_native_reducer(user_reducer, value_type, keep_nulls)
        if isinstance(reducer, FrequencyReducer):
            frequency_reducers[name] = reducer
        elif isinstance(reducer, Combiner):
            combiners[name] = reducer
        elif isinstance(reducer, PythonReducer):
            python_reducers[name] = reducer
        elif (agg_expr := _try_as_aggregate(reducer, df, column)) is None:
            python_reducers[name] = PythonReducer(reducer)
        else:
            (pandas_aggs if hasattr(reducer, "evalType") else native_aggs)[
                name
            ] = agg_expr
    if python_reducers and all(reducers[name] is len for name in native_aggs):
        # The values are already collected for Python, so counting them there saves a scan.
        python_reducers, native_aggs = (
            python_reducers | dict.fromkeys(native_aggs, PythonReducer(len, "long")),
            {},
        )

    results = []
    if frequency_reducers:
        results.append(
            _reduce_frequencies(df, keys, column, frequency_reducers, piece_width, hot)
        )
    if combiners:
        results.append(apply_combiners(df, keys, column, combiners, keep_nulls))
    if python_reducers:
        results.append(
            apply_python_reducers(df, keys, column, python_reducers, keep_nulls)
        )
    if native_aggs or not results:
        results.append(
            df.groupBy(*keys).agg(F.count("*").alias("_rows"), *alias_all(native_aggs))
        )
    if pandas_aggs:
        # Spark cannot mix pandas and non-pandas aggregates in one aggregation.
        input_df = df if keep_nulls else df.where(col(column).isNotNull())
        results.append(input_df.groupBy(*keys).agg(*alias_all(pandas_aggs)))

    def join_on_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        right_keys = {key: f"_their_{key}" for key in keys}
        conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()
        ]
        joined = left.join(
            right.withColumnsRenamed(right_keys), conditions or lit(True), "left"
        )
        return joined.drop(*right_keys.values())

    return reduce(join_on_keys, results).select(*keys, *reducers)


def _to_native_reducer(
    reducer: Reducer, value_type: DataType, keep_nulls: bool
) -> Reducer:
    """Return the Spark equivalent of a known Python function, or the reducer unchanged."""
    if reducer is len:
        return (lambda _: F.count("*")) if keep_nulls else F.count
    if keep_nulls or not isinstance(value_type, AtomicType):
        return reducer
    equivalents = _NATIVE_ORDERING_AGGREGATES | (
        _NATIVE_NUMERIC_AGGREGATES if isinstance(value_type, NumericType) else {}
    )
    return next(
        (native for func, native in equivalents.items() if func is reducer), reducer
    )


def _try_as_aggregate(reducer: Reducer, df: DataFrame, column: str) -> Column | None:
    """Return the reducer's aggregate expression, or None if it must run on Python values."""
    try:
        agg_expr = reducer(col(column))
        if not isinstance(agg_expr, Column):
            return None
        df.agg(agg_expr)
    except (TypeError, ValueError, AttributeError):
        return None
    except AnalysisException as exc:
        if exc.getCondition() not in _NON_AGGREGATE_ERRORS:
            raise
        return None
    return agg_expr


def _reduce_frequencies(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    reducers: Mapping[str, FrequencyReducer],
    piece_width: float,
    hot: HotKeys | None,
) -> DataFrame:
    value, count = col("_value"), col("_rows")
    non_null_count = F.count(column).alias("_rows")
    value_counts = df.groupBy(*keys, col(column).alias("_value")).agg(non_null_count)
    frequencies = compute_running_totals(
        value_counts,
        keys,
        "_value",
        floor(nanvl(value / piece_width, lit(float("inf")))),
        sums_before={"_rows_below": count, "_sum_below": value * count},
        totals={"_group_rows": count, "_group_sum": value * count},
        hot=hot,
    )
    # Nulls produce an entry with a count of 0. Keep it only for all-null groups.
    frequencies = frequencies.where("_rows > 0 OR _group_rows = 0")
    tally = ValueFrequency(*(col(f"_{field.name}") for field in fields(ValueFrequency)))
    return frequencies.groupBy(*keys).agg(
        *(reducer(tally).alias(name) for name, reducer in reducers.items())
    )


@FrequencyReducer
def size(tally: ValueFrequency) -> Column:
    """Count the values."""
    return F.sum(tally.rows)


@FrequencyReducer
def total(tally: ValueFrequency) -> Column:
    """Sum the values."""
    return F.sum(tally.value * tally.rows)


@FrequencyReducer
def h_index(tally: ValueFrequency) -> Column:
    """Return the largest ``h`` such that ``h`` values are at least ``h``."""
    candidate_h = least(floor(tally.value), tally.group_rows - tally.rows_below)
    return greatest(F.max(candidate_h), lit(0))


@FrequencyReducer
def gini(tally: ValueFrequency) -> Column:
    """Return the Gini coefficient of positive integers, which is 0 when all are equal.

    In the sum of pairwise differences, each value is added once per smaller value and subtracted
    once per larger value.
    """
    weighted_value = (tally.value * tally.rows).cast(_EXACT_DECIMAL_TYPE)
    pairwise_diff_sum = F.sum(weighted_value * (tally.rows_below - tally.rows_above))
    return pairwise_diff_sum.cast("double") / (
        size(tally).cast("double") * total(tally)
    )


def quantile(fraction: Fraction) -> FrequencyReducer:
    """Build a reducer for the value at rank ``ceil(fraction * n)`` of ``n`` ascending values."""

    @FrequencyReducer
    def compute_quantile(tally: ValueFrequency) -> Column:
        scaled_rank = (tally.rows_below + tally.rows) * fraction.denominator
        return F.min(
            when(scaled_rank >= tally.group_rows * fraction.numerator, tally.value)
        )

    return compute_quantile


def top_k_share(k: int) -> FrequencyReducer:
    """Build a reducer for the share of the total contributed by the ``k`` largest values."""

    @FrequencyReducer
    def compute_share(tally: ValueFrequency) -> Column:
        rows_in_top_k = greatest(least(tally.rows, k - tally.rows_above), lit(0))
        return try_divide(F.sum(tally.value * rows_in_top_k), total(tally))

    return compute_share


@FrequencyReducer
def fewest_for_half(tally: ValueFrequency) -> Column:
    """Count the fewest values needed to reach half the total. Requires positive integers."""
    half_total = tally.group_sum - shiftright(tally.group_sum, 1)
    remaining = greatest(half_total - tally.sum_above, lit(0))
    rows_needed = call_function("div", remaining + tally.value - 1, tally.value)
    return F.sum(least(tally.rows, rows_needed))


median_low = quantile(Fraction(1, 2))


@FrequencyReducer
def upper_middle(tally: ValueFrequency) -> Column:
    """Return the high median: the middle value, or the larger of the two middle values."""
    return F.min(
        when(2 * (tally.rows_below + tally.rows) > tally.group_rows, tally.value)
    )


@FrequencyReducer
def median(tally: ValueFrequency) -> Column:
    """Return the median (the mean of the low and high medians), or NaN if any value is NaN."""
    midpoint = median_low(tally) / 2 + upper_middle(tally) / 2
    return when(isnan(F.max(tally.value)), F.max(tally.value)).otherwise(midpoint)


def _sum_or_zero(values: Column) -> Column:
    return null_as_zero(F.sum(values))


_NATIVE_ORDERING_AGGREGATES = {min: F.min, max: F.max}
_NATIVE_NUMERIC_AGGREGATES = {
    sum: _sum_or_zero,
    np.sum: _sum_or_zero,
    statistics.mean: avg,
    statistics.fmean: avg,
    np.mean: avg,
    statistics.median: median,
    np.median: median,
    statistics.median_low: median_low,
    statistics.median_high: upper_middle,
    statistics.variance: var_samp,
    statistics.stdev: stddev_samp,
    statistics.pvariance: var_pop,
    np.var: var_pop,
    statistics.pstdev: stddev_pop,
    np.std: stddev_pop,
}
