"""Incremental updates to stored tables, without recomputing or rewriting existing data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct

from threadlens.functions.dates import before_year, in_years
from threadlens.operators.columns import union_by_name
from threadlens.operators.groups import sum_by
from threadlens.operators.ranking import first_per_group
from threadlens.operators.running import compute_running_totals
from threadlens.operators.skew import find_hot_keys
from threadlens.plans.report import PERIOD_COLUMNS, count_period_votes
from threadlens.schemas import schema_of
from threadlens.sources.scratch import materialize, new_scratch_path
from threadlens.sources.stored_table import StoredTable
from threadlens.sources.tables import read_table, read_tables

# An update overwrites all of these post columns together, even with nulls.
POST_STATE_COLUMNS = (
    "post_type_id",
    "creation_date",
    "score",
    "view_count",
    "owner_user_id",
    "title",
    "comment_count",
)


def recency_key() -> Column:
    """Return a sort key for post states: exported row, undated updates, then by time and id."""
    return struct("changed_at", "update_id")


def is_not_deleted() -> Column:
    """Check that a row is not a tombstone, treating a null ``is_deleted`` as false."""
    return ~col("is_deleted").eqNullSafe(True)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each post."""
    return first_per_group(updates, ["post_id"], [recency_key().desc()])


class PostStore:
    """The posts table, maintained by upserting batches of updates.

    A merge writes only the latest state of each affected post. Deletes are stored as tombstones, so
    a late-arriving older update cannot restore a post and batches can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, schema_of("post_updates"), _get_latest_states
        )

    def start(self, posts: DataFrame) -> None:
        """Store the exported posts as the initial snapshot."""
        self._table.add(
            "export", posts.select(col("id").alias("post_id"), *POST_STATE_COLUMNS)
        )

    def merge(self, batch_id: str, updates: DataFrame) -> None:
        """Merge a batch of inserts, updates and deletes."""
        self._table.add(f"batch-{batch_id}", get_latest_updates(updates))

    def read(self) -> DataFrame:
        """Return the current state of all non-deleted posts."""
        return (
            self._table.read()
            .filter(is_not_deleted())
            .select(col("post_id").alias("id"), *POST_STATE_COLUMNS)
        )


class PeriodVoteStore:
    """Negative vote counts per post and pandemic period, updated incrementally per vote export."""

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            f"{name} long" for name in ["post_id", *PERIOD_COLUMNS, "votes"]
        )
        self._table = StoredTable(spark, path, schema, lambda df: sum_by(df, "post_id"))

    def merge(self, export_id: str, votes: DataFrame) -> None:
        """Add an export's vote counts. Idempotent: an already merged ``export_id`` is skipped."""
        self._table.add(export_id, count_period_votes(votes))

    def read(self) -> DataFrame:
        """Return the total counts across all merged exports."""
        return self._table.read()


def build_history(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per post ``version`` and its validity interval.

    The exported row has a null ``valid_from`` and the current version a null ``valid_to``. A delete
    closes a version without opening a new one. Updates without a timestamp are ignored, and those
    with the same timestamp are deduplicated by keeping the highest ``update_id``.
    """
    tracked_columns = ["title", "owner_user_id", "score", "view_count"]
    dated_updates = updates.filter(isnotnull("changed_at"))
    changes = first_per_group(
        dated_updates, ["post_id", "changed_at"], [desc("update_id")]
    )
    states = compute_running_totals(
        union_by_name(
            [changes, posts.select(col("id").alias("post_id"), *tracked_columns)]
        ),
        ["post_id"],
        "changed_at",
        col("changed_at").cast("date"),
        sums_before={"earlier_versions": is_not_deleted().cast("int")},
        next_order="valid_to",
        hot=find_hot_keys(dated_updates, ["post_id"]),
    )
    return states.filter(is_not_deleted()).select(
        "post_id",
        (col("earlier_versions") + 1).cast("int").alias("version"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        *tracked_columns,
    )


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the posts, merge all their updates in two batches, and return the resulting table."""
    posts, updates = read_tables(spark, data_dir, "posts", "post_updates")
    store = PostStore(spark, new_scratch_path(spark, "posts"))
    store.start(posts)
    for batch_id, batch in enumerate(updates.randomSplit([1.0, 1.0], seed=0)):
        store.merge(str(batch_id), batch)
    return store.read()


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the post version history for point-in-time queries."""
    history = build_history(*read_tables(spark, data_dir, "posts", "post_updates"))
    return materialize(history, "post-history")


def refresh_period_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored vote counts from three exports: up to 2020, 2021, and all the rest."""
    votes = read_table(spark, data_dir, "votes")
    voted_at = col("creation_date")
    store = PeriodVoteStore(spark, new_scratch_path(spark, "period-votes"))
    store.merge("up-to-2020", votes.filter(before_year(voted_at, 2021)))
    store.merge("2021", votes.filter(in_years(voted_at, [2021])))
    store.merge("rest", votes.filter(~before_year(voted_at, 2022) | voted_at.isNull()))
    return store.read()


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per post. Only updates are ranked; they supersede exported rows."""
    updated = get_latest_updates(states.filter(isnotnull("update_id")))
    unchanged = states.filter(isnull("update_id")).join(updated, "post_id", "anti")
    return unchanged.unionByName(updated)
