"""Helpers for comparing results against expected rows and DuckDB reference queries."""

import math
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.sites import ALL_TABLES, to_arrow_table
from threadlens.schemas import schema_of


def table(spark: SparkSession, name: str, columns: str, *rows: tuple) -> DataFrame:
    """Create a site table with the space-separated ``columns`` populated and the rest null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(to_arrow_table(name, records), schema_of(name))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def bag(rows) -> Counter:
    """Return rows as a multiset, with doubles rounded to 11 significant digits and NaNs equal."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_duckdb(sql: str, site_dir: str) -> pa.Table:
    """Run a DuckDB query over a site's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.read_parquet(f"{site_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def duckdb_rows(sql: str, site_dir: str) -> list[tuple]:
    """Run a DuckDB query over a site's tables and return the rows as tuples."""
    return _to_tuples(run_duckdb(sql, site_dir))


def assert_matches_sql(result_df: DataFrame, sql: str, site_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_duckdb(sql, site_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert bag(_to_tuples(actual)) == bag(_to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class StageMetrics(NamedTuple):
    """Task metrics aggregated over one stage."""

    tasks: int
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return the metrics of each stage it triggers.

    Uses a dedicated status store because the session's store evicts stages once it is full.
    """
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for kind in ("Jobs", "Stages"):
        conf.set(f"spark.ui.retained{kind}", str(2**30))
    store_class = getattr(jvm, "org.apache.spark.status.AppStatusStore")
    store = store_class.createLiveStore(conf, jvm.scala.Option.empty())
    sc.listenerBus().waitUntilEmpty(60_000)
    first_stage_id = sc.dagScheduler().nextStageId()
    listener = store.listener().get()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
    stages = map(
        store.lastStageAttempt, range(first_stage_id, sc.dagScheduler().nextStageId())
    )
    metric_names = (
        "numCompleteTasks",
        "inputRecords",
        "shuffleWriteRecords",
        "shuffleWriteBytes",
    )
    return [
        StageMetrics(*(getattr(stage, name)() for name in metric_names))
        for stage in stages
    ]


def collect_total_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run ``action`` and return its metrics summed over all stages."""
    return StageMetrics(
        *map(sum, zip(StageMetrics(0, 0, 0, 0), *collect_stage_metrics(spark, action)))
    )


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _normalize_value(value):
    if not isinstance(value, float):
        return value
    return "NaN" if math.isnan(value) else float(f"{value:.11g}")
