"""Data quality checks that report what loading an export would reject or parse as null."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType

from threadlens.functions.base import posexplode_outer_once
from threadlens.functions.csv_text import (
    infer_narrowest_type,
    is_missing,
    parse_value,
    unquote,
)
from threadlens.ingest.records import (
    FILE_KEY,
    classify_records,
    matches_header,
    select_loadable_records,
    filter_known_tables,
    read_headers,
    split_records,
)
from threadlens.operators.sizing import repartition_small_input
from threadlens.schemas import REQUIRED_COLUMNS, SITE_TABLES, export_name, schema_of
from threadlens.sources.scratch import materialize
from threadlens.sources.tables import read_table

# Column positions (1-based) and column counts that positional readers expect.
EXPECTED_POSITIONS = {
    "Posts": {
        "Id": 1,
        "CreationDate": 4,
        "ViewCount": 6,
        "OwnerUserId": 8,
        "Title": 12,
        "CommentCount": 15,
    },
    "Badges": {"Date": 4},
    "Votes": {"CreationDate": 4},
}
EXPECTED_WIDTHS = {"Posts": 22}


def check_headers(records: DataFrame) -> DataFrame:
    """Report each file's missing required columns and whether positional readers can use it."""
    table = col("table_name")
    column_count = col("column_count")
    checks = [
        (table != name) | (column_count == width)
        for name, width in EXPECTED_WIDTHS.items()
    ]
    checks += [
        (table != name) | get("names", position - 1).eqNullSafe(column)
        for name, positions in EXPECTED_POSITIONS.items()
        for column, position in positions.items()
    ]
    return read_headers(filter_known_tables(records)).select(
        *FILE_KEY,
        "column_count",
        "missing_columns",
        reduce(operator.and_, checks).alias("positions_ok"),
        "data_records",
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each file."""
    headers = materialize(read_headers(records), "export-headers")
    values = (
        classify_records(split_records(repartition_small_input(records)), headers)
        .filter(matches_header())
        .select(*FILE_KEY, posexplode_outer_once("fields").alias("index", "field"))
        .withColumn("value", unquote(col("field")))
    )
    column_stats = values.groupBy(*FILE_KEY, "index").agg(
        infer_narrowest_type("value").alias("inferred_type"),
        count_if(is_missing("value")).alias("missing_values"),
    )
    return (
        headers.select(*FILE_KEY, posexplode("names").alias("index", "column_name"))
        .join(column_stats, [*FILE_KEY, "index"], "left")
        .fillna({"inferred_type": "boolean", "missing_values": 0})
        .withColumn("index", col("index") + 1)
        .withColumnRenamed("index", "position")
    )


def find_unparseable_values(records: DataFrame) -> DataFrame:
    """Count the ``records`` containing each malformed number or timestamp in a required column."""
    records = filter_known_tables(records)
    headers = materialize(read_headers(records), "export-headers")
    cells = coalesce(*map(_typed_cells, SITE_TABLES))
    return (
        select_loadable_records(
            classify_records(split_records(repartition_small_input(records)), headers)
        )
        .select("table_name", inline(cells))
        .filter(col("reads_as_null") & ~is_missing("raw_value"))
        .groupBy("table_name", "column_name", "raw_value")
        .agg(count("*").alias("records"))
    )


def check_dump_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the required columns and column positions of each file in the archived export."""
    return check_headers(read_table(spark, data_dir, "dump_records"))


def infer_dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column types that schema inference would assign to the archived export."""
    return infer_types(read_table(spark, data_dir, "dump_records"))


def dump_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the archived export that a load would silently parse as null."""
    return find_unparseable_values(read_table(spark, data_dir, "dump_records"))


def _typed_cells(table: str) -> Column:
    """Build an array of parse results for a table's required non-string columns.

    Applies to loadable records and evaluates to null for records of other tables.
    """
    cells = [
        struct(
            lit(export_name(field.name)).alias("column_name"),
            get("values", index).alias("raw_value"),
            isnull(parse_value(get("values", index), field.dataType)).alias(
                "reads_as_null"
            ),
        )
        for index, field in enumerate(schema_of(table))
        if field.name in REQUIRED_COLUMNS[table]
        and not isinstance(field.dataType, StringType)
    ]
    return when(col("table_name") == export_name(table), array(*cells))
