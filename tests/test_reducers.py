"""Tests for Python reducers, checked against the same functions applied to in-memory lists."""

import operator
import random
import statistics
import tracemalloc
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import count

from tests.support import (
    bag,
    collect_total_metrics,
    get_physical_plan,
    collect_rows,
    table,
)
from threadlens.operators import reducers, tallies
from threadlens.operators.reducers import Combiner, PythonReducer
from threadlens.operators.tallies import reduce_groups
from threadlens.operators.value_lists import RunLengthList, PagedValues
from threadlens.plans.vote_ages import NON_NULL_MEAN, lower_median, aggregate_vote_ages
from threadlens.session import session_settings


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    keys = [1] * 300 + [None] * 40 + [rng.randint(2, 40) for _ in range(560)]
    return [(key, rng.choice([None, -3, 0, 5, 5, 2**40])) for key in keys] + [
        (99, None)
    ] * 2


@pytest.fixture(scope="module")
def rows(spark, values):
    return spark.createDataFrame(values, "key long, value long")


def group_values(values, keep_nulls=False):
    groups = defaultdict(list)
    for key, value in values:
        groups[key] += [value] * (keep_nulls or value is not None)
    return groups.items()


def test_python_functions_can_be_mixed_with_other_reducer_types(rows, values):
    aggs = {
        "n": len,
        "total": sum,
        "median": statistics.median,
        "range": lambda vals: max(vals) - min(vals),
        "positive": lambda vals: np.count_nonzero(np.array(vals) > 0),
        "least": lambda vals: vals[0],
        "mean": Combiner(
            Counter, operator.add, lambda counts: statistics.fmean(counts.elements())
        ),
        "built_in": count,
        "tallied": tallies.size,
    }
    expected = [
        (
            (
                key,
                len(vals),
                sum(vals),
                float(statistics.median(vals)),
                max(vals) - min(vals),
            )
            + (
                sum(x > 0 for x in vals),
                min(vals),
                statistics.fmean(vals),
                len(vals),
                len(vals),
            )
            if vals
            else (key, 0, 0, None, None, 0, None, None, 0, 0)
        )
        for key, vals in group_values(values)
    ]
    assert bag(reduce_groups(rows, ["key"], "value", aggs)) == bag(expected)


def test_supports_keep_nulls_and_global_aggregation(rows, values):
    aggs = {"n": len, "nulls": Combiner(lambda vals: vals.count(None), operator.add)}
    expected = [
        (key, len(vals), vals.count(None))
        for key, vals in group_values(values, keep_nulls=True)
    ]
    assert bag(reduce_groups(rows, ["key"], "value", aggs, keep_nulls=True)) == bag(
        expected
    )
    assert collect_rows(reduce_groups(rows.limit(0), [], "value", aggs)) == [(0, 0)]
    assert collect_rows(
        reduce_groups(rows.limit(0), [], "value", {"n": PythonReducer(len)})
    ) == [(0,)]


def test_combiner_partially_aggregates_hot_key_in_every_task(spark):
    num_rows, num_tasks = 240_000, 12
    df = spark.range(num_rows, numPartitions=num_tasks).selectExpr(
        "if(id % 3 = 0, 0, id % 7) k", "id"
    )
    aggs = {
        "squares": Combiner(lambda vals: sum(n * n for n in vals), operator.add, str),
        "most_at_once": Combiner(len, max),
        "tasks": Combiner(
            lambda _: {TaskContext.get().partitionId()}, operator.or_, len, "int"
        ),
    }
    actual = []
    metrics = collect_total_metrics(
        spark, lambda: actual.extend(collect_rows(reduce_groups(df, ["k"], "id", aggs)))
    )
    hot_key_values = [n for n in range(num_rows) if n % 3 == 0 or n % 7 == 0]
    _, sum_of_squares, max_batch_size, tasks_used = min(actual)
    assert (sum_of_squares, tasks_used) == (
        str(sum(n * n for n in hot_key_values)),
        num_tasks,
    )
    assert max_batch_size < 1.01 * len(hot_key_values) / num_tasks
    assert metrics.rows_shuffled <= 2 * 7 * num_tasks


def test_pandas_combiner_partially_aggregates_hot_key_across_tasks(spark):
    num_rows, num_tasks = 180_000, 6
    df = spark.range(num_rows, numPartitions=num_tasks).selectExpr(
        "least(id % 3, 1) k", "id % 1000 v"
    )

    def merge_counts(left, right):
        return left.add(right, fill_value=0)

    aggs = {
        "distinct": Combiner(
            lambda vals: vals.value_counts(), merge_counts, len, takes_series=True
        ),
        "most_at_once": Combiner(lambda vals: vals.size, max, takes_series=True),
    }
    third_of_partition = num_rows // 3 // num_tasks
    assert bag(reduce_groups(df, ["k"], "v", aggs)) == bag(
        [(0, 1000, third_of_partition), (1, 1000, 2 * third_of_partition)]
    )
    assert collect_rows(reduce_groups(df.limit(0), [], "v", aggs)) == [(0, 0)]


def test_series_with_nulls_preserves_large_integer_precision(spark):
    df = spark.createDataFrame([(2**60 + 1,), (None,)], "v long").coalesce(1)
    aggs = {
        "total": Combiner(
            lambda vals: int(vals.sum()), operator.add, takes_series=True
        ),
        "nulls": Combiner(
            lambda vals: int(vals.isna().sum()), operator.add, takes_series=True
        ),
    }
    assert collect_rows(reduce_groups(df, [], "v", aggs, keep_nulls=True)) == [
        (2**60 + 1, 1)
    ]


def test_combiner_supports_nested_keys_and_values(rows, values):
    pair_expr = "if(value IS NULL, NULL, struct(value, 3 AS weight)) AS pair"
    nested_df = rows.selectExpr(
        "struct(key) AS boxed", "array(key, 0) AS listed", pair_expr
    )
    weighted_sum = Combiner(
        lambda vals: sum(row["value"] * row["weight"] for row in vals),
        operator.add,
        returns="long",
    )
    actual = reduce_groups(
        nested_df, ["boxed", "listed"], "pair", {"weighted": weighted_sum}
    )
    assert bag(actual.selectExpr("boxed.key", "listed[0]", "weighted")) == bag(
        (key, key, 3 * sum(vals)) for key, vals in group_values(values)
    )


def test_combiner_flushes_large_values_to_bound_task_memory(spark):
    df = spark.range(800, numPartitions=1).selectExpr(
        "lpad(string(id), 100000) AS text"
    )
    aggs = {"n": Combiner(len, operator.add), "most_at_once": Combiner(len, max)}
    arrow_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    }
    with session_settings(spark, arrow_batch_conf):
        assert collect_rows(reduce_groups(df, [], "text", aggs)) == [(800, 350)]


def test_python_function_receives_large_group_as_value_counts(spark):
    num_rows = 3 * reducers.MAX_LIST_LENGTH
    df = spark.range(num_rows).selectExpr("1 AS k", "nullif(id % 6, 5) AS v")
    aggs = {"n": len, "median": lower_median}
    actual = []
    reduced_df = reduce_groups(df, ["k"], "v", aggs, keep_nulls=True)
    assert (
        collect_total_metrics(
            spark, lambda: actual.extend(collect_rows(reduced_df))
        ).rows_shuffled
        < 100
    )
    assert actual == [(1, num_rows, 2)]


def test_run_length_list_behaves_like_list():
    encoded = RunLengthList([2, 5, None], [1, 3, 2])
    expected = [2, 5, 5, 5, None, None]
    assert (list(encoded), len(encoded), encoded.count(5)) == (expected, 6, 3)
    assert [encoded[i] for i in range(-6, 6)] == expected + expected
    assert encoded[1:5:2] == expected[1:5:2]
    with pytest.raises(IndexError):
        encoded[6]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_paged_values_behave_like_list(tmp_path, is_mounted):
    paged = PagedValues(str(tmp_path) if is_mounted else None, runs_per_page=3)
    expected = []
    for value in range(0, 22, 2):
        paged.extend([value, value + 1], [1, value % 3])
        expected += [value] + [value + 1] * (value % 3)
        assert (list(paged), len(paged), paged[-1]) == (
            expected,
            len(expected),
            expected[-1],
        )
    assert (paged[::-3], paged.count(3), paged.index(8)) == (
        expected[::-3],
        2,
        expected.index(8),
    )
    assert list(zip(paged, reversed(paged))) == list(zip(expected, reversed(expected)))
    assert not list(tmp_path.iterdir())


def test_paged_values_use_bounded_memory(tmp_path):
    size, page_size = 200_000, 500
    tracemalloc.start()
    paged = PagedValues(str(tmp_path), page_size)
    for start in range(0, size, page_size):
        paged.extend(range(start, start + page_size), [1] * page_size)
    assert (sum(paged), paged[size // 2]) == (sum(range(size)), size // 2)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * size


def test_high_cardinality_group_is_streamed_without_collect_list(spark):
    group_size = reducers.MAX_LIST_LENGTH + 999
    df = spark.range(-3, group_size).selectExpr("least(id, 0) AS k", "id")
    aggs = {"median": lower_median, "handed_as": lambda vals: type(vals).__name__}
    reduced_df = reduce_groups(df, ["k"], "id", aggs)
    expected = [(k, k, "list") for k in (-3, -2, -1)] + [
        (0, group_size // 2, "PagedValues")
    ]
    assert bag(reduced_df) == bag(expected)
    assert "collect_list" not in get_physical_plan(reduced_df)


def test_groups_can_span_arrow_batches(spark, rows, values):
    aggs = {"all": PythonReducer(list, "array<long>")}
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = dict(collect_rows(reduce_groups(rows, ["key"], "value", aggs)))
    assert actual == {key: sorted(vals) for key, vals in group_values(values)}


@pytest.mark.parametrize("kind", ["long", "double"])
def test_common_functions_run_natively_and_match_python(spark, kind):
    stat_names = "mean fmean median median_low median_high variance stdev pvariance pstdev".split()
    functions = [len, sum, np.sum, min, max, np.mean, np.median, np.var, np.std]
    functions += [getattr(statistics, name) for name in stat_names]
    rng = random.Random(2)
    scale = 1 if kind == "long" else 0.25
    keys = [0] * 40 + [1, 1, 2, 2, 2] + [None] * 9
    data = [(key, scale * rng.randint(-9, 9)) for key in keys] + [(0, None), (3, None)]
    df = spark.createDataFrame(data, f"key long, value {kind}")
    aggs = {f"rule_{i}": function for i, function in enumerate(functions)}
    reduced_df = reduce_groups(df, ["key"], "value", aggs, piece_width=2)
    actual = {key: results for key, *results in reduced_df.collect()}
    assert actual.pop(3) == [0, 0, 0] + [None] * (len(functions) - 3)
    assert actual == {
        key: pytest.approx([function(vals) for function in functions])
        for key, vals in group_values(data)
        if vals
    }
    assert "MapInArrow" not in get_physical_plan(reduced_df)


def test_nan_sorts_last_and_propagates_to_numpy_median(spark):
    df = spark.createDataFrame(
        [(v,) for v in (1.0, 9.0, 20.0, 30.0, float("nan"))], "v double"
    )
    aggs = {"low": statistics.median_low, "median": np.median}
    assert bag(reduce_groups(df, [], "v", aggs, piece_width=2)) == bag(
        [(20.0, float("nan"))]
    )


def test_return_type_is_inferred_or_declared(spark):
    data = [("b", date(2020, 1, 3), 2**60), ("a", date(2020, 1, 1), 0)]
    df = spark.createDataFrame(data, "t string, d date, n long")
    numeric_aggs = {"median": np.median, "mean": statistics.mean}
    assert collect_rows(reduce_groups(df, [], "n", numeric_aggs)) == [
        (2.0**59, 2.0**59)
    ]
    string_aggs = {
        "joined": "+".join,
        "listed": PythonReducer(list, returns="array<string>"),
    }
    assert collect_rows(reduce_groups(df, [], "t", string_aggs)) == [
        ("a+b", ["a", "b"])
    ]
    assert collect_rows(reduce_groups(df, [], "d", {"last": max})) == [
        (date(2020, 1, 3),)
    ]


def test_reducer_errors_are_propagated(rows):
    with pytest.raises(TypeError, match="tenth"):
        reduce_groups(rows, ["key"], "value", {"tenth": lambda vals: sorted(vals)[9]})
    mixed_type_aggs = {"odd": lambda vals: 0.5 if len(vals) > 9 else 1}
    with pytest.raises(PySparkException, match="truncated"):
        reduce_groups(rows, ["key"], "value", mixed_type_aggs).collect()


def test_vote_ages_use_calendar_days_and_support_custom_grouping(spark):
    post_ts = datetime(2020, 3, 1, 23)
    vote_ts = datetime(2020, 3, 2, 1)
    posts = table(
        spark, "posts", "id post_type_id creation_date", (1, 1, post_ts), (2, 2, None)
    )
    data = [
        (1, vote_ts),
        (1, vote_ts),
        (1, datetime(2020, 2, 26)),
        (1, None),
        (2, vote_ts),
        (3, vote_ts),
    ]
    votes = table(spark, "votes", "post_id creation_date", *data)
    aggs = {"votes": len, "half_life": lower_median, "mean": NON_NULL_MEAN}
    actual = aggregate_vote_ages(posts, votes, ["post_type_id", "vote_type_id"], aggs)
    assert bag(actual) == bag([(1, None, 4, 1, -2 / 3), (2, None, 1, None, None)])
