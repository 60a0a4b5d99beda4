"""Tests for the generic operators against brute-force or plain Spark reference implementations."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, floor, lit, pandas_udf

from tests.support import bag, get_physical_plan, collect_rows
from threadlens.operators import columns, compare, groups, ranking, tallies
from threadlens.operators.joins import lookup, suffix_conflicting_columns
from threadlens.operators.running import compute_running_totals
from threadlens.operators.skew import find_hot_keys
from threadlens.operators.sql import run_sql
from threadlens.session import session_settings


@pytest.fixture(scope="module")
def values():
    rng = random.Random(0)
    keys = [1] * 150 + [None] * 40 + [rng.randint(2, 60) for _ in range(200)]
    return [
        (row_id, key, rng.choice([None, *range(1, 40)]))
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def skewed(spark, values):
    return spark.createDataFrame(values, "id long, key long, value long").checkpoint()


def test_select_positions_handles_duplicate_column_names(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS `b.c`, 3 AS a")
    assert columns.select_positions(df, [2]).columns == ["b.c"]
    selected_df = columns.select_positions(df, [3, 1], ["last", "first"])
    assert selected_df.first().asDict() == {"last": 3, "first": 1}


@pytest.mark.parametrize("position", [0, -1, 4])
def test_select_positions_rejects_out_of_range_position(skewed, position):
    with pytest.raises(IndexError, match=str(position)):
        columns.select_positions(skewed, [1, position])


def test_reorders_and_renames_columns(skewed):
    assert columns.move_after(skewed, "id", "value").columns == ["key", "value", "id"]
    assert columns.move_after(skewed, "value", "id").columns == ["id", "value", "key"]
    assert columns.rename(skewed, {"id": "key", "key": "id"}).columns == [
        "key",
        "id",
        "value",
    ]


def test_unknown_column_is_named_in_error(skewed):
    with pytest.raises(ValueError, match="vlaue"):
        columns.without(skewed, "id", "vlaue")


def test_only_conflicting_columns_are_suffixed(spark):
    left = spark.sql("SELECT 1 k, 2 score, 3 title")
    right = spark.sql("SELECT 1 k, 2 score")
    renamed = suffix_conflicting_columns({"one": left, "two": right}, keep=["k"])
    assert [df.columns for df in renamed] == [
        ["k", "score_one", "title"],
        ["k", "score_two"],
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how, match_nulls):
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (1L, 'hot'), (1, 'twice'), (NULL, 'none'), (7, 'cold') t(code, name)"
    )
    join_condition = expr("key <=> code" if match_nulls else "key = code")
    joined_df = lookup(skewed, lookup_df, {"key": "code"}, how, match_nulls=match_nulls)
    assert bag(joined_df) == bag(
        skewed.join(lookup_df, join_condition, how).drop("code")
    )


def test_lookup_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="key bigint with key int"):
        lookup(skewed, spark.sql("SELECT 1 AS key"), ["key"])


def test_group_aggregates_match_window_aggregates(skewed, as_if_large):
    expected = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    actual = groups.with_group_aggregates(skewed, ["key"], {"total": F.sum("value")})
    assert bag(actual) == bag(expected)


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_rows_per_group(spark, skewed, values, threshold):
    by_key = defaultdict(list)
    for row in sorted(values, key=lambda row: (-(row[2] or 0), row[0])):
        by_key[row[1]].append((*row, len(by_key[row[1]]) + 1))
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = ranking.top_per_group(skewed, ["key"], [desc("value"), "id"], 3)
        assert bag(top_df) == bag(row for rows in by_key.values() for row in rows[:3])


def test_rows_are_numbered_and_sorted_across_partitions(spark, skewed, values):
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, multi_partition_conf):
        numbered_df = ranking.number_rows(skewed, [desc("value"), "id"])
    sorted_rows = sorted(values, key=lambda row: (-(row[2] or 0), row[0]))
    assert numbered_df.rdd.getNumPartitions() == 13
    assert collect_rows(numbered_df) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("only_hot", [False, True])
def test_bucketed_running_totals_match_brute_force(
    skewed, values, as_if_large, only_hot
):
    actual = compute_running_totals(
        skewed,
        ["key"],
        "id",
        floor(col("id") / 7),
        sums_before={"before": col("value")},
        totals={"size": lit(1)},
        next_order="next",
        hot=find_hot_keys(skewed, ["key"]) if only_hot else None,
    )
    expected = []
    for row_id, key, value in values:
        group = [row for row in values if row[1] == key]
        preceding_sum = sum(row[2] or 0 for row in group if row[0] < row_id)
        next_id = min((row[0] for row in group if row[0] > row_id), default=None)
        expected.append((row_id, key, value, preceding_sum, len(group), next_id))
    assert bag(actual) == bag(expected)


def test_frequency_reducers_match_brute_force(skewed, values):
    aggs = {
        "size": tallies.size,
        "total": tallies.total,
        "h": tallies.h_index,
        "p90": tallies.quantile(Fraction(9, 10)),
        "top": tallies.top_k_share(3),
        "half": tallies.fewest_for_half,
        "gini": tallies.gini,
    }
    expected = []
    for key in {key for _, key, value in values if value}:
        vals = sorted(
            (value for _, k, value in values if k == key and value), reverse=True
        )
        size, total = len(vals), sum(vals)
        expected.append(
            (
                key,
                size,
                total,
                sum(value >= rank for rank, value in enumerate(vals, 1)),
                sorted(vals)[math.ceil(Fraction(9, 10) * size) - 1],
                sum(vals[:3]) / total,
                1 + sum(2 * running_sum < total for running_sum in accumulate(vals)),
                sum(a - b for a, b in combinations(vals, 2)) / (size * total),
            )
        )
    null_df = skewed.sparkSession.sql("SELECT 0L, 99L, NULL")
    all_null_keys = {99, *(key for _, key, _ in values)} - {key for key, *_ in expected}
    expected += [(key, 0, None, 0, None, None, 0, None) for key in all_null_keys]
    actual = tallies.reduce_groups(
        skewed.union(null_df), ["key"], "value", aggs, piece_width=4
    )
    assert bag(actual) == bag(expected)


def test_column_aggregates_receive_all_values_and_builtins_shuffle_once(spark):
    @pandas_udf("long")
    def product(values: pd.Series) -> int:
        return values.prod()

    df = spark.createDataFrame(
        [(None, 5), (None, 5), (None, 2), (None, None)], "k long, v long"
    )
    native_aggs = {
        "sum": F.sum,
        "max": F.max,
        "n": F.count,
        "range": lambda v: F.max(v) - F.min(v),
    }
    assert (
        get_physical_plan(tallies.reduce_groups(df, ["k"], "v", native_aggs)).count(
            "Exchange"
        )
        == 1
    )
    mixed_aggs = {"h": tallies.h_index, "product": product, **native_aggs}
    assert collect_rows(tallies.reduce_groups(df, ["k"], "v", mixed_aggs)) == [
        (None, 2, 50, 12, 5, 3, 3)
    ]


def test_frequency_reducer_supports_pandas_udf(skewed):
    @pandas_udf("double")
    def weighted_mean(value: pd.Series, count: pd.Series) -> float:
        return (value * count).sum() / count.sum()

    aggs = {
        "mean": tallies.FrequencyReducer(
            lambda freq: weighted_mean(freq.value, freq.rows)
        )
    }
    expected = skewed.groupBy("key").agg(avg("value").alias("mean"))
    assert bag(tallies.reduce_groups(skewed, ["key"], "value", aggs)) == bag(expected)


def test_tables_equal_ignores_row_and_column_order(skewed):
    assert compare.tables_equal(
        skewed, skewed.orderBy("value").select("value", "id", "key")
    )
    assert not compare.tables_equal(skewed, skewed.union(skewed.where("id = 160")))


def test_numeric_types_differ_unless_coerced(skewed):
    cast_df = skewed.selectExpr(
        "int(id) AS id", "key", "coalesce(value, double('NaN')) AS value"
    )
    assert not compare.tables_equal(skewed, cast_df)
    assert compare.tables_equal(skewed, cast_df, coerce=True)


def test_diff_rows_reports_all_schema_mismatches(spark):
    left = spark.sql("SELECT 1 a, 2 b, 3 c")
    right = spark.sql("SELECT '2' b, 3D c, 4 d")
    with pytest.raises(compare.IncomparableColumns) as exc_info:
        compare.diff_rows(left, right, coerce=True)
    assert exc_info.value.problems == [
        "a is only on the left",
        "d is only on the right",
        "b is int on the left and string on the right",
    ]


def test_run_sql_scopes_table_bindings_to_one_call(spark):
    spark.range(100).createOrReplaceTempView("numbers")
    views = spark.catalog.listTables()
    query = """
        WITH high AS (SELECT id, '{x}' AS braces FROM numbers WHERE id >= :low)
        SELECT * FROM high ORDER BY id DESC;
    """
    result = run_sql(
        query, {"numbers": spark.range(3), "unused": spark.range(1)}, {"low": 1}
    )
    assert spark.catalog.listTables() == views
    assert collect_rows(result) == [(2, "{x}"), (1, "{x}")]
    assert spark.table("numbers").count() == 100
    spark.catalog.dropTempView("numbers")


def test_run_sql_does_not_unpersist_cached_input(spark):
    cached_df = spark.range(17).cache()
    run_sql("SELECT count(*) FROM numbers", {"numbers": cached_df}).collect()
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
