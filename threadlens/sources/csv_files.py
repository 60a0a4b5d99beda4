"""Read and write gzipped or uncompressed CSV files with a header.

All files must share the same header. For exports with mixed headers or malformed records, use
:mod:`threadlens.ingest.loader`, which quarantines bad input instead of failing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, initcap, lit, when
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from threadlens.functions.base import quoted
from threadlens.functions.csv_text import (
    NA_VALUE,
    infer_narrowest_type,
    is_missing,
    parse_value,
)
from threadlens.functions.dates import format_iso_timestamp
from threadlens.operators.columns import require_columns
from threadlens.session import session_settings
from threadlens.sources.csv_splits import read_in_splits
from threadlens.sources.folders import list_input_files, literal_path, path_of

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COMPRESSED_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 128 * 2**20


def write_csv(
    rows: DataFrame,
    folder: str,
    records_per_file: int = 1_000_000,
    gzipped: bool = True,
) -> None:
    """Write CSV files to a new directory, with nulls as ``NA`` and timestamps in ISO format.

    Gzip is not splittable, so each file is limited to ``records_per_file`` rows. Uncompressed
    files do not need the limit; pass 0 to disable it.
    """
    formatted_df = rows.select(
        *(_parse_field(field).alias(field.name) for field in rows.schema)
    )
    writer = formatted_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=records_per_file
    )
    compression = "gzip" if gzipped else "none"
    writer.csv(
        folder, compression=compression, quoteAll=True, nullValue=NA_VALUE, lineSep="\n"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read gzipped or uncompressed CSV files, distinguishing empty strings from nulls.

    If ``schema`` is given, columns are matched by header name, missing columns raise an error and
    unparseable values become null. Otherwise, each column's type is inferred from all its values.
    Mismatched headers fail the read rather than produce incorrect rows.

    Uncompressed files larger than ``split_bytes`` are read in parallel splits, yielding the same
    rows as a sequential read.
    """
    raw_df = _read_as_strings(spark, path, split_bytes)
    # Spark reads empty fields as null, but in this dialect only NA means null.
    string_cols = {name: coalesce(quoted(name), lit("")) for name in raw_df.columns}
    if schema is not None:
        require_columns(raw_df, schema.names)
        return raw_df.select(
            *(
                parse_value(string_cols[f.name], f.dataType).alias(f.name)
                for f in schema
            )
        )
    types = raw_df.agg(
        *(infer_narrowest_type(col).alias(name) for name, col in string_cols.items())
    ).first()
    return raw_df.select(
        *(
            _cast_to_inferred_type(col, types[name]).alias(name)
            for name, col in string_cols.items()
        )
    )


def _read_as_strings(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Read all fields as strings, using Spark's built-in reader for files that are not split."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    unsplit_df = reader.csv(path)
    files = list_input_files(unsplit_df)
    if all(file.endswith(_COMPRESSED_EXTENSIONS) for file in files):
        return unsplit_df
    files_df = spark.read.format("binaryFile").load(path)
    large_files = (
        files_df.filter(F.col("length") > split_bytes)
        .select("_metadata.file_path")
        .collect()
    )
    files_to_split = [
        file for (file,) in large_files if not file.endswith(_COMPRESSED_EXTENSIONS)
    ]
    if not files_to_split:
        return unsplit_df
    with session_settings(spark, {_MAX_PARTITION_BYTES_CONF: str(split_bytes)}):
        split_df, unsplittable_files = read_in_splits(
            spark, files_to_split, unsplit_df.columns
        )
    if fallback_paths := set(map(path_of, files)) - set(
        map(path_of, files_to_split)
    ) | set(map(path_of, unsplittable_files)):
        if len(fallback_paths) == len(files):
            return unsplit_df
        return split_df.union(
            reader.csv(sorted(map(literal_path, fallback_paths)), unsplit_df.schema)
        )
    return split_df


def _parse_field(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, TimestampNTZType):
        return format_iso_timestamp(value)
    if isinstance(field.dataType, BooleanType):
        return initcap(value.cast("string"))
    return value


def _cast_to_inferred_type(text: Column, type_name: str) -> Column:
    if type_name == "string":
        return parse_value(text, StringType())
    return when(
        ~is_missing(text), text.cast("long" if type_name == "integer" else type_name)
    )
