"""Export posts as CSV and read them back."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators.sizing import estimated_bytes, repartition_small_input
from threadlens.schemas import schema_of
from threadlens.sources.csv_files import SPLIT_BYTES, read_csv, write_csv
from threadlens.sources.scratch import new_scratch_path
from threadlens.sources.tables import read_table

# Expected round-trip result, in DuckDB SQL. The format cannot distinguish the string NA from null.
SCAN_CSV_GZ_SQL = """
SELECT id, post_type_id, creation_date, view_count, nullif(body, 'NA') AS body, owner_user_id,
       nullif(title, 'NA') AS title, comment_count
FROM posts
"""

_MIN_SPLIT_BYTES = 4096
_READ_BACK_SCHEMA = schema_of(
    "posts",
    "id",
    "post_type_id",
    "creation_date",
    "view_count",
    "body",
    "owner_user_id",
    "title",
    "comment_count",
)


def scan_csv_gz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all posts as gzipped CSV, then read the report's columns and the body back by name."""
    csv_dir = new_scratch_path(spark, "posts-csv")
    write_csv(repartition_small_input(read_table(spark, data_dir, "posts")), csv_dir)
    return read_csv(spark, csv_dir, _READ_BACK_SCHEMA)


def scan_large_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all posts as uncompressed CSV files of any size, then read them in parallel splits."""
    posts = read_table(spark, data_dir, "posts")
    csv_dir = new_scratch_path(spark, "posts-csv")
    write_csv(posts, csv_dir, records_per_file=0, gzipped=False)
    bytes_per_core = estimated_bytes(posts) // spark.sparkContext.defaultParallelism
    split_bytes = min(max(bytes_per_core, _MIN_SPLIT_BYTES), SPLIT_BYTES)
    return read_csv(spark, csv_dir, _READ_BACK_SCHEMA, split_bytes)
