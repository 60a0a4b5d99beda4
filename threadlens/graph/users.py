"""Per-user metrics from the interaction graph of questions, answers and comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from threadlens.functions.forum import is_answer, is_question
from threadlens.graph.communities import find_communities
from threadlens.graph.cores import core_numbers
from threadlens.graph.edges import to_undirected
from threadlens.graph.page_rank import page_rank
from threadlens.graph.reach import multi_source_bfs, label_components
from threadlens.operators.groups import with_group_aggregates
from threadlens.operators.joins import lookup
from threadlens.operators.sizing import shuffle_if_large
from threadlens.plans.report import rank_users_by_question_views
from threadlens.sources.scratch import materialize
from threadlens.sources.tables import read_tables


def build_interaction_edges(
    users: DataFrame, posts: DataFrame, comments: DataFrame | None = None
) -> DataFrame:
    """Build and materialize asker-to-answerer edges between known users, excluding self-loops.

    The weight is the number of answers. If ``comments`` is given, each distinct comment id also
    adds 1 to the edge from the post's owner to the commenter.
    """

    def join_post_owners(parent_posts: DataFrame, replies: DataFrame) -> DataFrame:
        owners = parent_posts.selectExpr("id AS post_id", "owner_user_id AS src")
        return lookup(replies, owners, ["post_id"], packed=True).filter("src <> dst")

    answers = posts.filter(is_answer()).selectExpr(
        "parent_id AS post_id", "owner_user_id AS dst"
    )
    pairs = join_post_owners(posts.filter(is_question()), answers)
    authors = posts.select("owner_user_id")
    if comments is not None:
        comment_replies = comments.selectExpr("post_id", "user_id AS dst", "id")
        pairs = pairs.unionByName(
            join_post_owners(posts, comment_replies).distinct().drop("id")
        )
        authors = authors.union(comments.select("user_id"))
    edges = pairs.groupBy("src", "dst").agg(count("*").alias("weight"))
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            _nodes(users),
            {endpoint: "node"},
            "semi",
            sample_from=authors.toDF(endpoint),
            packed=True,
        )
    return materialize(edges, "interactions")


def rank_expertise(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each user's PageRank, with rank flowing from askers to answerers."""
    ranks = page_rank(_nodes(users), build_interaction_edges(users, posts))
    return ranks.toDF("user_id", "expertise")


def group_connected_users(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each user's connected component, identified by its lowest user id, and its size."""
    return _assign_group_ids(
        users, label_components(build_interaction_edges(users, posts)), "component"
    )


def compute_user_hops(
    users: DataFrame, posts: DataFrame, num_sources: int = 10
) -> DataFrame:
    """Compute each user's distance to the nearest top asker by views, or null if unreachable."""
    top_askers = _nodes(rank_users_by_question_views(users, posts, num_sources))
    distances = multi_source_bfs(
        materialize(top_askers, "top-askers"), build_interaction_edges(users, posts)
    )
    return (
        _nodes(users)
        .join(distances, "node", "left")
        .toDF("user_id", "hops", "nearest_source_id")
    )


def find_user_cores(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each user's degree (``partners``) and core number, both 0 for isolated users."""
    edges = build_interaction_edges(users, posts)
    degrees = to_undirected(edges).groupBy(col("src").alias("node")).count()
    return (
        _nodes(users)
        .join(degrees, "node", "left")
        .join(core_numbers(edges), "node", "left")
        .selectExpr("node AS user_id", "count AS partners", "int(core) AS core_number")
        .fillna(0)
    )


def group_users_by_community(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return each user's community, its size, and their total and intra-community interactions."""
    members = find_communities(build_interaction_edges(users, posts, comments))
    renamed = members.toDF("node", "label", "interactions", "inside_interactions")
    return _assign_group_ids(users, renamed, "community").fillna(0)


def user_expertise_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's expertise with PageRank, normalized to a mean of 1."""
    return rank_expertise(*read_tables(spark, data_dir, "users", "posts"))


def user_interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the asker-answerer graph."""
    return group_connected_users(*read_tables(spark, data_dir, "users", "posts"))


def hops_from_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distance to the nearest of the ten most viewed askers."""
    return compute_user_hops(*read_tables(spark, data_dir, "users", "posts"))


def user_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the asker-answerer graph."""
    return find_user_cores(*read_tables(spark, data_dir, "users", "posts"))


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly answer and comment on each other's posts."""
    return group_users_by_community(
        *read_tables(spark, data_dir, "users", "posts", "comments")
    )


def _nodes(users: DataFrame) -> DataFrame:
    return users.select(col("id").alias("node"))


def _assign_group_ids(users: DataFrame, labels: DataFrame, prefix: str) -> DataFrame:
    """Return each user's group id (its lowest user id) and size. Unlabelled users are singletons."""
    all_users = _nodes(users).join(shuffle_if_large(labels), "node", "left")
    members = materialize(
        all_users.withColumn("label", coalesce("label", "node")), "members"
    )
    aggregates = {f"{prefix}_id": F.min("node"), f"{prefix}_size": count("*")}
    extra_columns = [name for name in labels.columns if name not in ("node", "label")]
    with_group_stats = with_group_aggregates(
        members, ["label"], aggregates, packed=True
    )
    return with_group_stats.select(
        col("node").alias("user_id"), *aggregates, *extra_columns
    )
