"""Check that the SQL and DataFrame implementations of each report analysis are equivalent."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    struct,
    to_json,
    when,
)

from threadlens.functions.numbers import null_as_zero
from threadlens.operators.columns import union_by_name
from threadlens.operators.compare import find_schema_mismatches, count_rows_per_side
from threadlens.operators.sql import run_sql
from threadlens.plans.report import (
    DEFAULT_SETTINGS,
    ReportSettings,
    to_published_result,
    run_analyses,
)
from threadlens.plans.report_sql import analyses_sql
from threadlens.sources.scratch import materialize_and_measure
from threadlens.sources.tables import read_site_tables

logger = logging.getLogger(__name__)

# Compare vote counts by value, since an implementation that fills in zeros may return doubles.
_COMPARED_BY_VALUE = {"top_posts_by_period_votes"}


def compare_results(
    expected: DataFrame, actual: DataFrame, coerce: bool = False
) -> DataFrame:
    """Return one row reporting whether two results are ``equivalent`` and any ``difference``.

    Schemas are compared first. If they differ, all rows count as unmatched and the schema
    mismatches are reported. Otherwise, one unmatched row per side is included as an example; use
    ``diff_rows`` to list them all.
    """
    left = col("left_rows")
    right = col("right_rows")
    if mismatches := find_schema_mismatches(expected, actual, coerce):
        counts = expected.selectExpr("1 AS left_rows", "0 AS right_rows").union(
            actual.selectExpr("0", "1")
        )
        difference = lit("; ".join(mismatches))
    else:
        counts = count_rows_per_side(expected, actual, coerce)
        row_json = to_json(struct(*expected.columns), {"ignoreNullFields": "false"})
        difference = concat_ws(
            "; ",
            F.min(when(left > right, concat(lit("only expected: "), row_json))),
            F.min(when(left < right, concat(lit("only actual: "), row_json))),
        )
    return counts.agg(
        null_as_zero(F.sum(left)).alias("expected_rows"),
        null_as_zero(F.sum(right)).alias("actual_rows"),
        null_as_zero(F.sum(when(left > right, left - right))).alias("only_expected"),
        null_as_zero(F.sum(when(left < right, right - left))).alias("only_actual"),
        (difference == "").alias("equivalent"),
        difference.alias("difference"),
    )


def check_report_equivalence(
    tables: Mapping[str, DataFrame],
    settings: ReportSettings = DEFAULT_SETTINGS,
    results: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Compare the SQL output on ``tables`` with ``results``, returning one row per ``analysis``.

    If ``results`` is omitted, it is computed with the DataFrame implementations.
    """
    results = results or run_analyses(tables, settings)
    return union_by_name(
        compare_results(
            run_sql(query, tables),
            to_published_result(name, results[name]),
            name in _COMPARED_BY_VALUE,
        ).select(lit(name).alias("analysis"), "*")
        for name, query in analyses_sql(settings).items()
    )


def report_equivalence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the SQL and DataFrame results of each analysis and log any differences."""
    tables = read_site_tables(spark, data_dir)
    failure = when(
        ~col("equivalent"), concat_ws(" differs: ", "analysis", "difference")
    )
    comparisons, metrics = materialize_and_measure(
        check_report_equivalence(tables), "equivalence", failures=collect_set(failure)
    )
    for message in sorted(metrics["failures"]):
        logger.warning(message)
    return comparisons.drop("difference")
