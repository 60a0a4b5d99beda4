"""Validate a Parquet table against its declared schema using only the file footers.

Spark reads a column missing from a file as null, and schema merging only gives the union of all
columns. Spark also accepts some incompatible types: read as an integer, the decimal 7.00 becomes
700 and a date becomes its epoch day. Every footer is therefore checked. Small file sets are read on
the driver, which is faster than launching a job; larger ones are read on executors with Arrow.
Files that only Hadoop can access fall back to driver threads.
"""

import json
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from threadlens.sources.folders import list_input_files, partition_columns
from threadlens.workers import ship_library

MAX_DRIVER_FILES = 16
_FILES_PER_TASK = 256
_DRIVER_THREADS = 16
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# A Parquet file ends with its footer, the four-byte footer length and these magic bytes.
_PARQUET_MAGIC = b"PAR1"
_TRAILER_BYTES = 8

# For each declared Spark type, a pattern matching the stored Arrow types that it reads correctly.
_SMALL_INT_TYPES_PATTERN = "null|u?int8|u?int16|int32"
_COMPATIBLE_ARROW_TYPES = {
    "boolean": "bool",
    "int": rf"{_SMALL_INT_TYPES_PATTERN}|decimal\d+\(\d, 0\)",
    "bigint": rf"{_SMALL_INT_TYPES_PATTERN}|uint32|int64|decimal\d+\((\d|1[0-8]), 0\)",
    "double": f"{_SMALL_INT_TYPES_PATTERN}|float|double",
    "string": "(large_)?(string|binary)(_view)?",
    "timestamp_ntz": r"date\d+\[\w+\]|timestamp\[[mu]s.*\]|int96",
}


class ColumnGap(NamedTuple):
    """A column that is missing, or ``stored_as`` an incompatible type, in some ``files``."""

    column: str
    stored_as: str | None
    files: int
    all_files: int
    rows: int
    example: str

    def describe(self, table: str) -> str:
        """Return ``table.column``, with mismatch details unless it is missing from every file."""
        if self.stored_as is None and self.files == self.all_files:
            return f"{table}.{self.column}"
        reason = f"stored as {self.stored_as} in" if self.stored_as else "absent from"
        affected_files = (
            f"{self.files} of {self.all_files} files, such as {self.example}"
        )
        return f"{table}.{self.column} ({reason} {affected_files})"


class _FileGroup(NamedTuple):
    """Files that share a schema. ``layout`` is a JSON map of lowercase column names to types."""

    layout: str
    files: int
    rows: int
    example: str


def find_schema_gaps(scan: DataFrame) -> list[ColumnGap]:
    """Find missing or incompatible columns in a Parquet scan's files, in schema order.

    Partition columns, as in ``post_type_id=1/``, are never reported. Truncated files raise an
    error, and zero-byte files are skipped, as they are by the scan.
    """
    groups = _group_files_by_schema(scan)
    partition_cols = set(map(str.lower, partition_columns(scan)))
    file_schemas = [json.loads(g.layout) for g in groups]
    total_files = sum(g.files for g in groups)
    groups_by_mismatch = defaultdict(list)
    for column, declared_type in scan.dtypes:
        for group, file_schema in zip(groups, file_schemas):
            stored_type = file_schema.get(column.lower())
            is_compatible = stored_type and re.fullmatch(
                _COMPATIBLE_ARROW_TYPES[declared_type], stored_type
            )
            if not is_compatible and column.lower() not in partition_cols:
                groups_by_mismatch[column, stored_type].append(group)
    gaps = []
    for mismatch, affected_groups in groups_by_mismatch.items():
        _, file_counts, row_counts, examples = zip(*affected_groups)
        gaps.append(
            ColumnGap(
                *mismatch, sum(file_counts), total_files, sum(row_counts), min(examples)
            )
        )
    return gaps


def _group_files_by_schema(scan: DataFrame) -> list[_FileGroup]:
    spark = scan.sparkSession
    files = list_input_files(scan)
    groups = []
    if len(files) > MAX_DRIVER_FILES:
        groups, files = _read_footers_on_executors(spark, files)
    return sorted(
        [*groups, *_read_on_driver(spark, files)], key=lambda group: group.example
    )


def _read_footers_on_executors(
    spark: SparkSession, files: Sequence[str]
) -> tuple[list[_FileGroup], list[str]]:
    """Read footers on executors, returning the files grouped by schema and any unreadable files."""
    ship_library(spark)
    num_partitions = max(
        len(files) // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        num_partitions, "file"
    )
    footers_df = files_df.mapInArrow(
        _read_footers, "file string, layout string, rows long"
    )
    unreadable_file = when(isnull("layout"), col("file"))
    groups_df = footers_df.groupBy("layout", unreadable_file).agg(
        count("*"), F.sum("rows"), F.min("file")
    )
    group_rows = groups_df.collect()
    return (
        [
            _FileGroup(layout, *stats)
            for layout, failed_file, *stats in group_rows
            if not failed_file
        ],
        [failed_file for _, failed_file, *_ in group_rows if failed_file],
    )


def _read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"file": pa.string(), "layout": pa.string(), "rows": pa.int64()})
    for batch in batches:
        footers = [
            {"file": file} | _read_footer(file) for file in batch["file"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(footers, schema)


def _read_footer(file: str) -> dict:
    uri = urlsplit(file)
    if not (fs_and_root := _open_file_system(uri.scheme, uri.netloc)):
        return {}
    file_system, root = fs_and_root
    try:
        path = posixpath.join(root, unquote(uri.path).lstrip("/"))
        footer = pq.read_metadata(path, filesystem=file_system)
    except (OSError, pa.ArrowException):
        return {}
    return {"layout": _serialize_footer_schema(footer), "rows": footer.num_rows}


@cache
def _open_file_system(
    scheme: str, host: str
) -> tuple[pyarrow.fs.FileSystem, str] | None:
    try:
        return pyarrow.fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
        )
    except (OSError, pa.ArrowException):
        return None


def _read_on_driver(spark: SparkSession, files: Sequence[str]) -> list[_FileGroup]:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    class_names = "java.net.URI", "org.apache.hadoop.fs.Path"
    uri_class, path_class = (getattr(spark._jvm, name) for name in class_names)

    def read_file_metadata(file: str) -> _FileGroup | None:
        path = path_class(uri_class(file))
        file_system = path.getFileSystem(hadoop_conf)
        if not (size := file_system.getFileStatus(path).getLen()):
            return None
        stream = file_system.open(path)
        try:
            footer = _read_footer_from_stream(stream, size, file)
        finally:
            stream.close()
        return _FileGroup(_serialize_footer_schema(footer), 1, footer.num_rows, file)

    if len(files) <= MAX_DRIVER_FILES:
        return list(filter(None, map(read_file_metadata, files)))
    with ThreadPoolExecutor(_DRIVER_THREADS) as pool:
        return list(filter(None, pool.map(read_file_metadata, files)))


def _read_footer_from_stream(stream, size: int, file: str) -> pq.FileMetaData:
    def read_tail(num_bytes: int) -> bytes:
        stream.seek(max(size - num_bytes, 0))
        return bytes(stream.readAllBytes())

    if not (trailer := read_tail(_TRAILER_BYTES)).endswith(_PARQUET_MAGIC):
        raise ValueError(
            f"{file} does not end in a plain Parquet footer; is it cut short?"
        )
    footer = read_tail(
        int.from_bytes(trailer.removesuffix(_PARQUET_MAGIC), "little") + _TRAILER_BYTES
    )
    return pq.read_metadata(pa.BufferReader(_PARQUET_MAGIC + footer))


def _serialize_footer_schema(footer: pq.FileMetaData) -> str:
    types = {
        field.name: (
            field.type.value_type if pa.types.is_dictionary(field.type) else field.type
        )
        for field in footer.schema.to_arrow_schema()
    }
    # Arrow reports INT96 as timestamp[ns], but Spark can read it, unlike other ns timestamps.
    types |= {
        column.path: "int96"
        for column in footer.schema
        if column.physical_type == "INT96"
    }
    return json.dumps(
        {name.lower(): str(dtype) for name, dtype in types.items()}, sort_keys=True
    )
