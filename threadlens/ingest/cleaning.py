"""Deduplicate a site's tables and enforce referential integrity, accounting for every input row.

One row is selected per id. It is an *orphan* if its required parent is missing: an answer's
question, the post of a comment or vote, or a badge's user. Any other dangling foreign key is set
to null (*mended*). Orphans, duplicates and rows with a null id are quarantined unchanged.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from threadlens.functions.forum import is_question
from threadlens.operators.columns import union_by_name
from threadlens.operators.joins import lookup
from threadlens.operators.skew import SALT, find_hot_keys
from threadlens.schemas import ANSWER, SITE_TABLES, schema_of
from threadlens.session import run_together
from threadlens.sources.publishing import replacing
from threadlens.sources.scratch import materialize, new_scratch_path
from threadlens.sources.tables import read_table, read_site_tables_strict, write_table

UNCHANGED = "unchanged"
MENDED = "mended"
ORPHAN = "orphan"
COPY = "copy"
NO_ID = "no id"


class ForeignKey(NamedTuple):
    """A column that references an id in ``target``, for rows matching the ``applies`` predicate."""

    column: str
    target: str
    is_essential: bool = False
    applies: str = "true"


_IS_ANSWER = f"post_type_id <=> {ANSWER}"
_POST = ForeignKey("post_id", "posts", is_essential=True)
_USER = ForeignKey("user_id", "users")
FOREIGN_KEYS = {
    "users": [],
    "posts": [
        ForeignKey("parent_id", "questions", is_essential=True, applies=_IS_ANSWER),
        ForeignKey("parent_id", "posts"),
        ForeignKey("accepted_answer_id", "posts"),
        ForeignKey("owner_user_id", "users"),
        ForeignKey("last_editor_user_id", "users"),
    ],
    "comments": [_POST, _USER],
    "votes": [_POST, _USER],
    "badges": [_USER._replace(is_essential=True)],
}

_QUARANTINE, _MENDS = "quarantine", "mends"


class SiteIntegrityError(RuntimeError):
    """Raised when the staged tables contain duplicate ids or dangling foreign keys."""


class CleanSite:
    """A published, cleaned site. Its folder can be used as the data directory of any named job."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def table(self, name: str) -> DataFrame:
        """Return the cleaned rows of a table."""
        return read_table(self._spark, self._folder, name)

    def quarantine(self, name: str) -> DataFrame:
        """Return a table's quarantined rows, with all original columns plus a ``reason``."""
        reader = self._spark.read.schema(schema_of(name).add("reason", "string"))
        return reader.parquet(f"{self._folder}/{_QUARANTINE}/{name}")

    def mends(self, name: str) -> DataFrame:
        """Return the row ``id``, ``column`` and original value (``was``) of each nullified key."""
        reader = self._spark.read.schema("id long, column string, was long")
        return reader.parquet(f"{self._folder}/{_MENDS}/{name}")

    def account(self) -> DataFrame:
        """Return the input row count (``copies``) and cleaning ``outcome`` per table and id.

        ``user_id`` (the owner, for posts) and ``score`` are the selected row's stored values.
        """

        def build_audit_rows(name: str) -> DataFrame:
            stored_df = union_by_name([self.table(name), self.quarantine(name)])
            stored_df = stored_df.withColumnRenamed("owner_user_id", "user_id")
            detail_columns = [
                column for column in ("user_id", "score") if column in stored_df.columns
            ]
            status_df = stored_df.select(
                "id", *detail_columns, coalesce("reason", lit(UNCHANGED)).alias("fate")
            )
            # Each nullified key adds a row whose `fate` is null.
            audit_df = union_by_name([status_df, self.mends(name).select("id")])
            return audit_df.withColumn("table_name", lit(name))

        def selected_row_value(column: str) -> Column:
            return F.max(when(col("fate") != COPY, col(column)))

        outcome = (
            when(bool_or(isnull("fate")), MENDED)
            .when(bool_or(col("fate") == ORPHAN), ORPHAN)
            .when(isnull("id"), NO_ID)
            .otherwise(UNCHANGED)
        )
        return (
            union_by_name(map(build_audit_rows, SITE_TABLES))
            .groupBy("table_name", "id")
            .agg(
                count("fate").alias("copies"),
                outcome.alias("outcome"),
                selected_row_value("user_id").alias("user_id"),
                selected_row_value("score").alias("score"),
            )
        )


def clean_site(spark: SparkSession, input_dir: str, output_dir: str) -> CleanSite:
    """Clean the five tables in a data directory and publish them, replacing any previous output.

    The staged tables are validated first; on failure, nothing is replaced. Duplicate comments are
    resolved by highest score, then lowest post id and user id, with nulls last.
    """
    tables = read_site_tables_strict(spark, input_dir)
    targets = _get_referenced_keys(tables)
    posts = tables["posts"].select("id", "post_type_id", "parent_id")
    valid_posts = _flag_broken_references(
        posts, FOREIGN_KEYS["posts"][:1], targets
    ).filter("NOT _broken_0")
    targets["posts"] = materialize(valid_posts.select("id"), "kept-posts")
    output_names = [*(f"{name}.parquet" for name in SITE_TABLES), _QUARANTINE, _MENDS]
    with replacing(spark, output_dir, output_names) as staging_dir:
        cleaning_tasks = (
            partial(_clean_table, *table, targets, staging_dir)
            for table in tables.items()
        )
        run_together(spark, *cleaning_tasks)
        if violations := sorted(
            find_integrity_violations(
                read_site_tables_strict(spark, staging_dir)
            ).collect()
        ):
            raise SiteIntegrityError(
                "; ".join(
                    f"{n} {violation} in {location}"
                    for location, violation, n in violations
                )
            )
    return CleanSite(spark, output_dir)


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the invalid ``values`` per table.column (``place``) and violation type (``fault``)."""
    targets = _get_referenced_keys(tables)
    violation_dfs = []

    def add_violations(invalid_df: DataFrame, location: str, violation: str) -> None:
        violation_dfs.append(
            invalid_df.select(
                lit(location).alias("place"), lit(violation).alias("fault")
            )
        )

    for name, foreign_keys in FOREIGN_KEYS.items():
        id_counts = tables[name].groupBy("id").count()
        add_violations(
            id_counts.filter("count > 1 OR id IS NULL"),
            f"{name}.id",
            "null or repeated ids",
        )
        for foreign_key in foreign_keys:
            dangling_keys = _find_dangling_keys(tables[name], foreign_key, targets)
            add_violations(
                dangling_keys,
                f"{name}.{foreign_key.column}",
                f"unknown {foreign_key.target}",
            )
    return (
        union_by_name(violation_dfs)
        .groupBy("place", "fault")
        .agg(count("*").alias("values"))
    )


def flag_preferred_rows(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add an ``_is_chosen`` flag that is true for the first row per id, sorted by ``order``.

    Hot ids are salted to avoid skew, so only the first row per salt is ranked in a single task.
    """

    def flag_first_row(
        candidates: DataFrame, *extra_partition_keys: Column | str
    ) -> DataFrame:
        is_first = (
            row_number().over(
                Window.partitionBy("id", *extra_partition_keys).orderBy(*order)
            )
            == 1
        )
        return candidates.withColumn("_is_chosen", col("_is_chosen") & is_first)

    hot_keys = find_hot_keys(rows, ["id"])
    flagged_df = rows.withColumn("_is_chosen", lit(True))
    if not hot_keys:
        return flag_first_row(flagged_df)
    salted_df = flag_first_row(hot_keys.spread(flagged_df, ["id"]), SALT)
    return flag_first_row(salted_df, when(~col("_is_chosen"), col(SALT))).drop(SALT)


def clean_site_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cleaned copy of the five tables and return the outcome for every id."""
    return clean_site(spark, data_dir, new_scratch_path(spark, "clean")).account()


def _get_referenced_keys(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the valid ids for each foreign key target."""
    posts = tables["posts"]
    target_dfs = {
        "users": tables["users"],
        "posts": posts,
        "questions": posts.filter(is_question()),
    }
    return {target: df.select("id") for target, df in target_dfs.items()}


def _find_dangling_keys(
    rows: DataFrame, foreign_key: ForeignKey, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct keys missing from the target. Null counts only if the key is required."""
    keys = rows.filter(foreign_key.applies).select(col(foreign_key.column).alias("id"))
    keys = keys if foreign_key.is_essential else keys.dropna()
    return keys.distinct().join(targets[foreign_key.target], "id", "anti")


def _flag_broken_references(
    rows: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    targets: Mapping[str, DataFrame],
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``_broken_<n>`` flag for each foreign key.

    ``source_df`` holds the same rows but is cheaper to compute. Only the keys are joined to the
    targets. The full rows are joined to just the few dangling keys, usually by broadcast.
    """
    source_df = rows if source_df is None else source_df
    for index, foreign_key in enumerate(foreign_keys):
        flag_column = f"_broken_{index}"
        key_column = foreign_key.column
        dangling_keys = materialize(
            _find_dangling_keys(source_df, foreign_key, targets).toDF(key_column),
            "dangling",
        )
        flagged_keys = dangling_keys.withColumn(flag_column, lit(True))
        rows = lookup(
            rows,
            flagged_keys,
            [key_column],
            "left",
            match_nulls=True,
            sample_from=source_df,
        )
        rows = rows.withColumn(
            flag_column, isnotnull(flag_column) & expr(foreign_key.applies)
        )
    return rows


def _clean_table(
    name: str, rows: DataFrame, targets: Mapping[str, DataFrame], folder: str
) -> None:
    foreign_keys = FOREIGN_KEYS[name]
    flagged_df = _flag_broken_references(
        flag_preferred_rows(rows, _dedup_order(name)), foreign_keys, targets, rows
    )
    is_orphan, nullify_when = lit(False), {}
    for index, foreign_key in enumerate(foreign_keys):
        if foreign_key.is_essential:
            is_orphan |= col(f"_broken_{index}")
        else:
            nullify_when[foreign_key.column] = col(f"_broken_{index}")
    reason = (
        when(isnull("id"), NO_ID).when(~col("_is_chosen"), COPY).when(is_orphan, ORPHAN)
    )
    classified_df = materialize(
        flagged_df.withColumn("reason", reason), f"judged-{name}"
    )

    valid_df = classified_df.filter("reason IS NULL")
    quarantined_df = classified_df.filter("reason IS NOT NULL")
    cleaned_columns = {
        column: when(~is_broken, col(column))
        for column, is_broken in nullify_when.items()
    }
    write_table(valid_df.withColumns(cleaned_columns), folder, name)
    quarantined_df.select(*rows.columns, "reason").write.parquet(
        f"{folder}/{_QUARANTINE}/{name}"
    )
    original_values = [
        when(is_broken, col(column)).alias(column)
        for column, is_broken in nullify_when.items()
    ]
    audit_df = valid_df.select(
        "id", *original_values, lit(None).cast("long").alias("none")
    )
    audit_df.unpivot("id", None, "column", "was").dropna().write.parquet(
        f"{folder}/{_MENDS}/{name}"
    )


def _dedup_order(name: str) -> list[Column]:
    """Return the sort keys for deduplication, ending in a hash as a deterministic tiebreaker."""
    sort_keys_by_table = {
        "comments": [
            desc_nulls_last("score"),
            *map(asc_nulls_last, ["post_id", "user_id"]),
        ],
        "posts": [desc_nulls_last(is_question())],
    }
    return [*sort_keys_by_table.get(name, []), xxhash64(*schema_of(name).names)]
