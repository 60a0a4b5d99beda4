"""Parse the raw CSV records of an export into typed rows.

A *records* DataFrame has one row per CSV record: ``table_name``, ``file_id``, ``record_id`` and
``csv_text``. The record with the lowest id in each file is its header. Records come either from an
archive table or from :func:`threadlens.ingest.files.read_records`.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    count,
    expr,
    get,
    min_by,
    size,
    sort_array,
    split,
    transform,
    when,
)

from threadlens.functions.csv_text import (
    is_valid_record,
    split_raw_fields,
    parse_value,
    unquote,
)
from threadlens.operators.joins import lookup
from threadlens.schemas import REQUIRED_COLUMNS, SITE_TABLES, export_name, schema_of

FILE_KEY = ("table_name", "file_id")

# Possible outcomes for a data record.
LOADED = "loaded"
MALFORMED = "malformed"
MISSING_COLUMN = "missing_column"


def filter_known_tables(records: DataFrame) -> DataFrame:
    """Keep only the records of the five known tables."""
    return records.filter(col("table_name").isin(*map(export_name, SITE_TABLES)))


def split_records(records: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with a ``valid`` flag and an array of raw ``fields``.

    An invalid record is kept as a single field, so joining the fields always restores the text.
    """
    fields = when(col("valid"), split_raw_fields("csv_text")).otherwise(
        array("csv_text")
    )
    validated = records.withColumn("valid", is_valid_record("csv_text"))
    return validated.withColumn("fields", fields).drop("csv_text")


def read_headers(records: DataFrame) -> DataFrame:
    """Return one row per file with its ``data_records`` count and header metadata."""
    header_records = records.groupBy(*FILE_KEY).agg(
        F.min("record_id").alias("record_id"),
        min_by("csv_text", "record_id").alias("csv_text"),
        (count("*") - 1).alias("data_records"),
    )
    return describe_headers(split_records(header_records))


def describe_headers(header_records: DataFrame) -> DataFrame:
    """Match each file's split header record to its table's declared schema.

    ``names`` holds the header's fields (empty if invalid). ``positions`` gives the 1-based index
    of each declared column (0 if absent), and ``missing_columns`` lists absent required columns.
    """
    names = when(col("valid"), transform("fields", unquote)).otherwise(array())
    required = sort_array(_column_names_by_table(REQUIRED_COLUMNS.get))
    declared = _column_names_by_table(lambda table: schema_of(table).names)
    return (
        header_records.withColumn("names", names)
        .withColumns(
            {
                "column_count": size("names"),
                "missing_columns": array_join(array_except(required, "names"), ","),
                "positions": transform(
                    declared, lambda name: array_position("names", name)
                ),
            }
        )
        .withColumnRenamed("record_id", "header_id")
        .drop("valid", "fields")
    )


def classify_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Join split data records to their header metadata and assign each an ``outcome``."""
    outcome = (
        when(col("missing_columns") != "", MISSING_COLUMN)
        .when(matches_header(), LOADED)
        .otherwise(MALFORMED)
    )
    data_records = lookup(records, headers, FILE_KEY).filter(
        col("record_id") != col("header_id")
    )
    return data_records.withColumn("outcome", outcome)


def matches_header() -> Column:
    """Return whether a classified record is valid and has as many fields as its header."""
    return when(col("valid"), size("fields")).eqNullSafe(col("column_count"))


def select_loadable_records(classified: DataFrame) -> DataFrame:
    """Return the loadable records, with their unquoted ``values`` in schema order."""
    fields = transform(
        "positions", lambda position: get("fields", position.cast("int") - 1)
    )
    loaded = classified.filter(col("outcome") == LOADED)
    return loaded.withColumn("values", transform(fields, unquote))


def to_typed_rows(classified: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Parse one table's loadable records into its declared schema, keeping ``extra_columns``.

    Unparseable values and columns missing from the file become null.
    """
    columns = [
        parse_value(get("values", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema_of(table))
    ]
    table_records = classified.filter(col("table_name") == export_name(table))
    return select_loadable_records(table_records).select(*columns, *extra_columns)


def _column_names_by_table(get_columns: Callable[[str], Iterable[str]]) -> Column:
    """Return an array with the export names of the given columns for each row's table."""
    cases = (
        f"WHEN '{export_name(table)}' THEN '{','.join(map(export_name, get_columns(table)))}'"
        for table in SITE_TABLES
    )
    return split(expr(f"CASE table_name {' '.join(cases)} END"), ",")
