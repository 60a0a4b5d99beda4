"""Read and write the site's Parquet tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from threadlens.schemas import (
    REQUIRED_COLUMNS,
    SITE_TABLES,
    MissingColumnsError,
    schema_of,
)
from threadlens.sources.buckets import BucketedTable, read_bucketed
from threadlens.sources.footers import find_schema_gaps


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, without validation. Missing columns read as null."""
    return spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table))


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    needed: Collection[str] | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (file or directory) with the table's declared schema.

    Columns are resolved by name and extra columns are ignored. A column that is missing or has an
    incompatible type in any file raises ``MissingColumnsError`` if it is in ``needed``, and is
    dropped otherwise. ``needed`` defaults to the columns required by the report.
    """
    df = scan_table(spark, data_dir, table)
    gaps = find_schema_gaps(df)
    needed = REQUIRED_COLUMNS.get(table, ()) if needed is None else needed
    if errors := [gap.describe(table) for gap in gaps if gap.column in needed]:
        raise MissingColumnsError(errors)
    invalid_columns = {gap.column for gap in gaps}
    valid_columns = [
        name for name in schema_of(table).names if name not in invalid_columns
    ]
    return df if df.columns == valid_columns else df.select(valid_columns)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_site_tables(
    spark: SparkSession, data_dir: str, needed: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Read the five site tables, keyed by name. An empty ``needed`` makes all columns optional."""
    return {table: read_table(spark, data_dir, table, needed) for table in SITE_TABLES}


def read_site_tables_strict(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Like :func:`read_site_tables`, but require every declared column."""
    return {
        name: read_table(spark, data_dir, name, schema_of(name).names)
        for name in SITE_TABLES
    }


def read_bucketed_table(
    spark: SparkSession, data_dir: str, table: str, key: str
) -> BucketedTable | None:
    """Return the bucketed table, or ``None`` if it is not bucketed by ``key``."""
    bucketed = read_bucketed(spark, table_path(data_dir, table))
    return bucketed if bucketed and bucketed.key == key else None


def write_table(rows: DataFrame, data_dir: str, table: str) -> None:
    """Write the table's declared columns to ``data_dir``. The table must not already exist."""
    rows.select(schema_of(table).names).write.parquet(table_path(data_dir, table))
