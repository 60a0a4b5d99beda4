"""End-to-end report pipeline, from an export's gzipped CSV files to the five published analyses."""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)

from threadlens.functions.forum import Periods
from threadlens.ingest.files import restore_files
from threadlens.ingest.loader import LoadedExport, load_export
from threadlens.ingest.publish import find_invalid_ids, drop_invalid_ids
from threadlens.ingest.records import LOADED
from threadlens.operators.columns import union_by_name
from threadlens.plans.equivalence import check_report_equivalence
from threadlens.plans.report import (
    DEFAULT_SETTINGS,
    ReportSettings,
    to_published_result,
    run_analyses,
)
from threadlens.schemas import DOWN_VOTE, SITE_TABLES, SPAM_VOTE, export_name
from threadlens.session import run_together
from threadlens.sources.publishing import replacing
from threadlens.sources.scratch import materialize, new_scratch_path
from threadlens.sources.tables import read_table

logger = logging.getLogger(__name__)

# Longer rankings using down and spam votes, for the two full pandemic years and the following two.
LONG_REPORT = ReportSettings(
    top_users=50,
    top_questions=50,
    top_posts=50,
    vote_types=(DOWN_VOTE, SPAM_VOTE),
    periods=Periods(during=(2020, 2021), after=(2022, 2023)),
)

# The columns of each analysis that become the overview's label and amount.
_OVERVIEW_COLUMNS = {
    "posts_per_year": ("year", "total_number"),
    "top_users_by_question_views": ("display_name", "total_views"),
    "top_badge_per_year": ("name", "max_percentage"),
    "top_questions_by_comment_score": ("title", "comments_total_score"),
    "top_posts_by_period_votes": ("title", "during_covid_votes"),
}

# Of these columns, each analysis contains only its own sort keys, so all five can share one list.
_SORT_KEYS = {
    "year": asc_nulls_last,
    "total_views": desc_nulls_last,
    "comments_total_score": desc_nulls_last,
    "during_covid_votes": desc,
    "votes": desc,
    "id": asc,
    "post_id": asc,
}


class ReportMismatchError(RuntimeError):
    """Raised when the DataFrame and SQL implementations of an analysis return different results."""


def run_report(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    check: bool = False,
) -> dict[str, DataFrame]:
    """Load an export, publish the five analyses, and return them keyed by name.

    ``output_dir`` holds ``tables``, which later runs reuse, and one plain Parquet directory per
    analysis, which they replace; previous versions are kept under ``history``. Posts and users with
    a null or duplicate id are excluded and listed in ``left_out``. With ``check``, the materialized
    results are first validated against their SQL equivalents, and a mismatch fails the run before
    anything is replaced.
    """
    loaded = load_export(spark, export_dir, f"{output_dir}/tables")
    invalid_ids = materialize(find_invalid_ids(loaded), "left-out")
    tables = drop_invalid_ids(loaded, invalid_ids)
    analyses = run_analyses(tables, settings)
    *materialized_dfs, _ = run_together(
        spark,
        *(partial(materialize, df, name) for name, df in analyses.items()),
        partial(_log_omissions, loaded, invalid_ids),
    )
    results = dict(zip(analyses, materialized_dfs))
    comparisons = (
        check_report_equivalence(tables, settings, results).collect() if check else []
    )
    if mismatches := [
        comparison for comparison in comparisons if not comparison.equivalent
    ]:
        raise ReportMismatchError(
            "\n".join(f"{row.analysis} differs: {row.difference}" for row in mismatches)
        )
    # Each analysis has one row per year or a top-N limit, so it fits in a single sorted file.
    outputs = {
        name: to_published_result(
            name, df.coalesce(1).sortWithinPartitions(*report_order(df.columns))
        )
        for name, df in results.items()
    }
    _publish(spark, outputs | {"left_out": invalid_ids}, output_dir)
    return results


def report_order(columns: Collection[str]) -> list[Column]:
    """Return the sort keys for an analysis with the given columns."""
    return [
        direction(name) for name, direction in _SORT_KEYS.items() if name in columns
    ]


def build_overview(
    results: Mapping[str, DataFrame], *extra_columns: Column
) -> DataFrame:
    """Union the five analyses into one DataFrame with a position, label and amount per row."""
    combined_df = union_by_name(
        results[name].selectExpr(
            "*",
            f"'{name}' AS analysis",
            f"{label} AS label",
            f"double({amount}) AS amount",
        )
        for name, (label, amount) in _OVERVIEW_COLUMNS.items()
    )
    analysis_window = Window.partitionBy("analysis").orderBy(
        *report_order(combined_df.columns)
    )
    position = row_number().over(analysis_window)
    return combined_df.select(
        "analysis", position.alias("position"), "label", "amount", *extra_columns
    )


def full_report_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived export to files, run the full report, and return its overview."""
    export_dir = restore_files(read_table(spark, data_dir, "dump_records"))
    return build_overview(
        run_report(spark, export_dir, new_scratch_path(spark, "report"))
    )


def checked_report_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the long report on the archived export, publishing only if it matches the SQL version."""
    export_dir = restore_files(read_table(spark, data_dir, "dump_records"))
    output_dir = new_scratch_path(spark, "report")
    return build_overview(
        run_report(spark, export_dir, output_dir, LONG_REPORT, check=True),
        col("before_covid_votes").alias("before_votes"),
        col("after_covid_votes").alias("after_votes"),
        # Always true here, because run_report raises on a mismatch.
        lit(True).alias("equivalent"),
    )


def _publish(
    spark: SparkSession, results: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Stage all results, then swap each into place and archive its previous version."""
    with replacing(spark, output_dir, results, f"{output_dir}/history") as staging_dir:
        writes = (
            partial(df.write.parquet, f"{staging_dir}/{name}")
            for name, df in results.items()
        )
        run_together(spark, *writes)


def _log_omissions(loaded: LoadedExport, left_out: DataFrame) -> None:
    omitted_df = loaded.quarantine().selectExpr(
        "lower(table_name) AS table", "outcome", "1 AS rows"
    )
    omitted_df = omitted_df.union(
        left_out.selectExpr("table_name", "'null or repeated id'", "rows")
    )
    for table, reason, row_count in sorted(
        omitted_df.groupBy("table", "outcome").sum("rows").collect()
    ):
        logger.info(
            "the report leaves out %d records of %s: %s", row_count, table, reason
        )
    loaded_tables = (
        loaded.files().filter(col("status") == LOADED).select("table_name").distinct()
    )
    for table in sorted(
        {*map(export_name, SITE_TABLES)} - {name for (name,) in loaded_tables.collect()}
    ):
        logger.warning("the export has no loadable file of %s", table)
