"""List and read the gzipped CSV files of an export, or restore them from archived records.

A file's path prefix determines its table, as in ``Posts.csv.gz``, ``Posts.002.csv.gz`` or
``Posts/2023/07.csv.gz``. Each file has its own header.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    struct,
    unhex,
    when,
    xxhash64,
)

from threadlens.functions.csv_text import is_valid_record
from threadlens.ingest.lines import assemble_records
from threadlens.ingest.records import FILE_KEY, filter_known_tables
from threadlens.operators.columns import union_by_name
from threadlens.operators.joins import lookup
from threadlens.schemas import SITE_TABLES, export_name
from threadlens.session import session_settings
from threadlens.sources.folders import folder_depth, literal_path
from threadlens.sources.scratch import materialize, new_scratch_path

# A restored file's directory encodes the archived file id and the data record offset in that file.
_RESTORED_PATH_PATTERN = r"^table_name=\w+/file=(-?[0-9]+)\.([0-9]+)/"
_BYTE_ORDER_MARK = "\ufeff"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """List the files of the five tables without opening them.

    ``source_file`` is relative to the export root, so it stays the same if the export is moved.
    """
    with _limit_listing_parallelism(spark):
        reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.gz")
        files_df = reader.format("binaryFile").load(literal_path(export_dir))
    root_pattern = rf"^[^:]+:(//[^/]*)?(/[^/]+){{{folder_depth(spark, export_dir)}}}/"
    source_file = regexp_replace("_metadata.file_path", root_pattern, "")
    table_pattern = rf"^(?:table_name=)?({'|'.join(map(export_name, SITE_TABLES))})[./]"
    return filter_known_tables(
        files_df.select(
            regexp_extract(source_file, table_pattern, 1).alias("table_name"),
            _file_id(),
            source_file.alias("source_file"),
            "path",
        )
    )


def read_records(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """Read the listed files into records, using :func:`~threadlens.ingest.lines.assemble_records`.

    No file is held in memory, and each is decompressed once. A leading byte-order mark is treated
    as an encoding marker, not as data. Invalid UTF-8 bytes become the replacement character.
    """
    paths_by_table: dict[str, list[str]] = {}
    for file in files:
        paths_by_table.setdefault(file.table_name, []).append(literal_path(file.path))
    with _limit_listing_parallelism(spark):
        scans = {
            table: spark.read.text(paths, lineSep="\n")
            for table, paths in paths_by_table.items()
        }
    # Gzip is not splittable, so the lines of a file get consecutive ids.
    line_columns = monotonically_increasing_id().alias("line"), make_valid_utf8(
        "value"
    ).alias("text")
    lines = union_by_name(
        scan.select(lit(table).alias("table_name"), _file_id(), *line_columns)
        for table, scan in scans.items()
    )
    return assemble_records(materialize(lines, "export-lines"))


def restore_files(
    records: DataFrame, export_dir: str | None = None, records_per_part: int = 250_000
) -> str:
    """Write archived records to a new directory of gzipped CSV files and return its path.

    A gzipped file is written and read by a single task, so large files are split into consecutive
    parts of fewer than twice ``records_per_part`` records, each repeating the header. Invalid
    records are hex-encoded so that they cannot be split or merged with the next record on read.
    """
    export_dir = export_dir or new_scratch_path(records.sparkSession, "export")
    id_range = expr(f"record_id div {records_per_part}")
    records = filter_known_tables(records).withColumn("stretch", id_range)
    parts = materialize(_plan_parts(records, records_per_part), "export-parts")
    records_with_parts = lookup(records, parts.drop("header"), [*FILE_KEY, "stretch"])
    # Readers strip a leading byte-order mark, so double it if the header itself starts with one.
    header = regexp_replace("header", f"^{_BYTE_ORDER_MARK}", 2 * _BYTE_ORDER_MARK)
    headers = parts.select(*FILE_KEY, "earlier", "header_id", header).distinct()
    text = col("csv_text")
    partition_columns = ["table_name", "file"]
    escaped = concat(lit('?"'), F.hex(text), lit('"'))
    (
        records_with_parts.filter("record_id <> header_id")
        .select(*FILE_KEY, "earlier", "record_id", "csv_text")
        .union(headers)
        .withColumn("file", concat_ws(".", "file_id", "earlier"))
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "record_id")
        .select(
            *partition_columns, when(is_valid_record(text), text).otherwise(escaped)
        )
        .write.partitionBy(*partition_columns)
        .option("maxRecordsPerFile", 0)
        .text(export_dir, compression="gzip", lineSep="\n")
    )
    return export_dir


def restored_file_id() -> Column:
    """Extract the archived ``file_id`` from ``source_file``, or null if it is not a restored file."""
    return regexp_extract("source_file", _RESTORED_PATH_PATTERN, 1).try_cast("long")


def record_offset() -> Column:
    """Return the data record offset of ``source_file`` in its archived file, or 0 if unsplit."""
    return coalesce(
        regexp_extract("source_file", _RESTORED_PATH_PATTERN, 2).try_cast("long"),
        lit(0),
    )


def unescape_record(text: Column) -> Column:
    """Decode a record of ``source_file`` if :func:`restore_files` hex-encoded it."""
    was_escaped = restored_file_id().isNotNull() & text.startswith('?"')
    return when(was_escaped, unhex(btrim(text, lit('?"'))).cast("string")).otherwise(
        text
    )


def _plan_parts(records: DataFrame, records_per_part: int) -> DataFrame:
    """Map each id range (``stretch``) to its file's header and its part's offset (``earlier``)."""
    range_stats = records.groupBy(*FILE_KEY, "stretch").agg(
        count("*").alias("records"),
        F.min(struct("record_id", "csv_text")).alias("first"),
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("stretch")
    range_offset = greatest(
        F.sum("records").over(file_window) - col("records") - 1, lit(0)
    )
    part_window = Window.partitionBy(*FILE_KEY, expr(f"before div {records_per_part}"))
    return range_stats.withColumns(
        {"before": range_offset, "first": F.min("first").over(file_window)}
    ).select(
        *FILE_KEY,
        "stretch",
        F.min("before").over(part_window).alias("earlier"),
        col("first.record_id").alias("header_id"),
        col("first.csv_text").alias("header"),
    )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Cap the number of file listing tasks, since Spark otherwise launches one per path."""
    max_tasks = str(spark.sparkContext.defaultParallelism)
    return session_settings(spark, {_LISTING_PARALLELISM_KEY: max_tasks})


def _file_id() -> Column:
    return xxhash64("_metadata.file_path").alias("file_id")
