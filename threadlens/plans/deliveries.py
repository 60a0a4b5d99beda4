"""Run the report analyses that a data delivery supports when some of its columns are missing."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from threadlens.operators.columns import union_by_name
from threadlens.plans.report import (
    DEFAULT_SETTINGS,
    ANALYSIS_REQUIRED_COLUMNS,
    ReportSettings,
    find_missing_columns,
    to_published_result,
    run_analysis,
)
from threadlens.schemas import SITE_TABLES
from threadlens.session import run_together
from threadlens.sources.folders import literal_path
from threadlens.sources.footers import find_schema_gaps
from threadlens.sources.tables import read_site_tables, scan_table

_COLUMN_GAPS_SCHEMA = (
    "table_name string, column_name string, files long, rows long, example_file string, "
    "refused_analyses string, stored_as string"
)


def find_column_gaps(
    spark: SparkSession, delivery_dir: str, tables: Sequence[str] = SITE_TABLES
) -> DataFrame:
    """Scan all Parquet footers in a delivery for declared columns missing from any file.

    Reports the number of affected ``files`` and ``rows``, an ``example_file``, and the
    comma-separated ``refused_analyses`` that require the column. A column stored with an
    incompatible type also counts as missing and gets one row per ``stored_as`` type.
    """
    gaps = []
    for table in tables:
        for gap in find_schema_gaps(scan_table(spark, delivery_dir, table)):
            blocked = [
                name
                for name, required in ANALYSIS_REQUIRED_COLUMNS.items()
                if gap.column in required.get(table, ())
            ]
            gap_details = gap.files, gap.rows, gap.example
            gaps.append(
                (table, gap.column, *gap_details, ",".join(blocked), gap.stored_as)
            )
    return spark.createDataFrame(gaps, _COLUMN_GAPS_SCHEMA)


def run_delivery_report(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Call :func:`run_supported_analyses` on the tables in ``delivery_dir``.

    A column missing from any one file is treated as missing from the whole table.
    """
    return run_supported_analyses(
        read_site_tables(spark, delivery_dir, needed=()), output_dir, settings
    )


def run_supported_analyses(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each analysis to a new directory, skipping those with missing required columns.

    Returns one row per ``analysis`` with its ``status`` (``done`` or ``refused``), comma-separated
    ``missing_columns`` in table.column format, and the number of ``result_rows`` written, if any.
    """
    spark = next(iter(tables.values())).sparkSession

    def run_if_supported(name: str) -> DataFrame:
        if missing_columns := find_missing_columns(name, tables):
            row_count_df = spark.sql("SELECT CAST(NULL AS BIGINT) AS result_rows")
        else:
            output_path = f"{output_dir}/{name}"
            result = to_published_result(name, run_analysis(name, tables, settings))
            result.write.parquet(output_path)
            written_df = spark.read.schema(result.schema).parquet(
                literal_path(output_path)
            )
            row_count_df = written_df.agg(count("*").alias("result_rows"))
        return row_count_df.select(
            lit(name).alias("analysis"),
            lit("refused" if missing_columns else "done").alias("status"),
            lit(",".join(missing_columns)).alias("missing_columns"),
            "result_rows",
        )

    return union_by_name(
        run_together(
            spark,
            *(partial(run_if_supported, name) for name in ANALYSIS_REQUIRED_COLUMNS),
        )
    )
