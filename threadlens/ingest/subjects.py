"""Extract a site's threads on selected subjects as a self-contained export."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    count,
    explode,
    lit,
    lower,
    transform,
)
from pyspark.sql.types import StructField, StructType

from threadlens.functions.forum import is_answer, is_question, parse_tags
from threadlens.operators.bloom import selective_lookup
from threadlens.operators.columns import union_by_name
from threadlens.schemas import SITE_TABLES, export_name, schema_of
from threadlens.session import run_together
from threadlens.sources.csv_files import read_csv, write_csv
from threadlens.sources.folders import literal_path
from threadlens.sources.publishing import replacing
from threadlens.sources.scratch import materialize, new_scratch_path
from threadlens.sources.tables import read_site_tables_strict

TRAVEL_SUBJECTS = ("flying", "rail-trips")

_USER_COLUMNS = {
    "posts": ["owner_user_id", "last_editor_user_id"],
    "comments": ["user_id"],
    "votes": ["user_id"],
}


class IncompleteExportError(RuntimeError):
    """Raised when the exported record count does not match the source row count."""


def select_subjects(
    tables: Mapping[str, DataFrame], tags: Collection[str]
) -> dict[str, DataFrame]:
    """Filter each table to rows related to questions with any of the tags (case-insensitive).

    Selects those questions and their answers, the comments and votes on them, the known users who
    wrote, edited, commented or voted, and those users' badges. A row with multiple matches is
    selected once, and source duplicates are preserved. Unrelated rows are not shuffled.
    """
    posts = tables["posts"]
    spark = tables["posts"].sparkSession
    target_tags = transform(lit(list(tags)).cast("array<string>"), lower)
    questions = materialize(
        posts.filter(is_question() & arrays_overlap(parse_tags(), target_tags)), "asked"
    )

    def semi_join(df: DataFrame, join_key: str, parents: DataFrame) -> DataFrame:
        matched = selective_lookup(df, parents.select("id"), {join_key: "id"}, "semi")
        return materialize(matched, "subject-rows")

    def select_related(names: list[str], join_key: str, parents: DataFrame) -> None:
        jobs = (partial(semi_join, tables[name], join_key, parents) for name in names)
        selected.update(zip(names, run_together(spark, *jobs)))

    selected = {
        "posts": questions.union(
            semi_join(posts.filter(is_answer()), "parent_id", questions)
        )
    }
    select_related(["comments", "votes"], "post_id", selected["posts"])
    user_ids = union_by_name(
        selected[name].select(explode(array(*columns)).alias("id"))
        for name, columns in _USER_COLUMNS.items()
    )
    select_related(
        ["users"], "id", materialize(user_ids.dropna().distinct(), "named-users")
    )
    select_related(["badges"], "user_id", selected["users"])
    return selected


def export_subjects(
    spark: SparkSession, tags: Collection[str], input_dir: str, export_dir: str
) -> dict[str, int]:
    """Export the :func:`select_subjects` subset of a data folder, replacing any previous export.

    Each table gets a folder of gzipped CSV files, header-only if it is empty. The files are read
    back to verify row counts before anything is replaced. Returns the record count per table.
    """
    selected = select_subjects(read_site_tables_strict(spark, input_dir), tags)
    with replacing(
        spark, export_dir, [export_name(name) for name in SITE_TABLES]
    ) as staging_dir:

        def write_and_verify(name: str) -> int:
            df = selected[name]
            export_df = df.toDF(*map(export_name, df.columns)).hint("rebalance")
            write_csv(export_df, f"{staging_dir}/{export_name(name)}")
            expected = df.count()
            actual = read_exported_table(spark, staging_dir, name).count()
            if actual != expected:
                raise IncompleteExportError(
                    f"{name} has {expected} rows, but its files hold {actual}"
                )
            return actual

        counts = run_together(
            spark, *(partial(write_and_verify, name) for name in SITE_TABLES)
        )
    return dict(zip(SITE_TABLES, counts))


def read_exported_table(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read an exported table with its declared column names and types."""
    schema = schema_of(table)
    export_schema = StructType(
        [StructField(export_name(f.name), f.dataType) for f in schema]
    )
    table_dir = literal_path(f"{export_dir}/{export_name(table)}")
    return read_csv(spark, table_dir, export_schema).toDF(*schema.names)


def export_subject_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all data on flying and rail trips, and count the exported records per table and id."""
    export_dir = new_scratch_path(spark, "subjects")
    export_subjects(spark, TRAVEL_SUBJECTS, data_dir, export_dir)
    tables = {
        export_name(name): read_exported_table(spark, export_dir, name)
        for name in SITE_TABLES
    }
    ids = union_by_name(
        df.select(lit(name).alias("table_name"), "id") for name, df in tables.items()
    )
    return ids.groupBy("table_name", "id").agg(count("*").alias("records"))
