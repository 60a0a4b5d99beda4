"""Test correctness, shuffle size and skew of joins and diffs above the broadcast threshold."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from tests.support import (
    assert_matches_sql,
    bag,
    collect_total_metrics,
    get_physical_plan,
    collect_rows,
)
from threadlens.cli import main
from threadlens.operators import bloom, skew
from threadlens.operators.balanced_join import balanced_join
from threadlens.operators.colocated import lookup_in_buckets, with_key_aggregates
from threadlens.operators.compare import count_rows_per_side, diff_by_key, diff_rows
from threadlens.operators.fingerprints import (
    differing_buckets,
    hash_buckets,
    range_buckets,
    prune_equal_rows,
)
from threadlens.plans import (
    merges,
    merges_sql,
    ordering,
    ordering_sql,
    report,
    report_sql,
)
from threadlens.session import session_settings
from threadlens.sources.buckets import read_bucketed, write_bucketed

ROWS, PARTITIONS = 120_000, 16


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
    }
    with session_settings(spark, settings):
        yield


def rows_per_task(df):
    with_partition_id = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("row")
    )
    return [
        n
        for _, n, _ in collect_rows(
            with_partition_id.groupBy("task").agg(count("*"), F.max("row"))
        )
    ]


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", get_physical_plan(df)))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(ROWS).selectExpr("id", "string(id % 10) AS digit")
    bloom_filter = bloom.build_filter(
        df.filter("id % 20 = 0"), ["id", "digit"], ROWS // 20
    )
    filtered = bloom_filter.keep_likely(df, ["id", "digit"])
    assert filtered.filter("id % 20 = 0").count() == ROWS // 20
    assert filtered.filter("id % 20 <> 0").count() < ROWS / 300


@pytest.mark.parametrize(
    "most_blocks", [bloom.MOST_BLOCKS, 1], ids=["filtered", "too many"]
)
def test_ranking_shuffles_few_titles_of_posts_without_votes(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", most_blocks)
    date_expr = "TIMESTAMP_NTZ '2020-01-01' AS creation_date"
    title_bytes = 128
    title_expr = "if(id = 0, '', sha2(string(id), 512)) AS title"
    posts = spark.range(ROWS).selectExpr("id", title_expr, date_expr)
    votes = spark.range(1500).selectExpr(
        "id % 1200 * 100 AS post_id", "3 AS vote_type_id", date_expr
    )
    top_posts = []

    def run_ranking():
        top_posts.extend(report.rank_posts_by_period_votes(posts, votes, k=3).collect())

    metrics = collect_total_metrics(spark, run_ranking)
    assert [(row.post_id, row.votes) for row in top_posts] == [
        (100, 2),
        (200, 2),
        (300, 2),
    ]
    assert metrics.bytes_shuffled < ROWS * title_bytes / 10
    assert most_blocks == 1 or metrics.rows_shuffled < ROWS / 25


@pytest.mark.parametrize("by_range", [False, True])
def test_diff_of_nearly_equal_tables_shuffles_only_differing_buckets(spark, by_range):
    text_expr = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS text"
    left = spark.range(3 * ROWS, numPartitions=2).selectExpr("id", text_expr)
    right = left.filter("id <> 5").union(left.filter("id = 777")).replace(9, None, "id")
    buckets = (lambda _: range_buckets("id", 256)) if by_range else hash_buckets
    diffs = []
    metrics = collect_total_metrics(
        spark, lambda: diffs.extend(diff_rows(left, right, buckets=buckets).collect())
    )
    assert bag((row.id, row.side, row.surplus) for row in diffs) == bag(
        [(5, "left", 1), (9, "left", 1), (None, "right", 1), (777, "right", 1)]
    )
    baseline = collect_total_metrics(
        spark,
        count_rows_per_side(left, right).filter("left_rows <> right_rows").collect,
    )
    assert metrics.bytes_shuffled < baseline.bytes_shuffled / (50 if by_range else 10)


def test_diff_uses_row_hashes_when_many_buckets_differ(spark):
    hash_exprs = ", ".join(f"sha2(string(id * 4 + {part}), 512)" for part in range(4))
    left = spark.range(ROWS, numPartitions=2).selectExpr(
        "id", f"concat({hash_exprs}) AS text"
    )
    right, diff_counts = left.filter("id % 4 > 0"), []

    def measure_shuffle_bytes(buckets):
        def run_diff():
            diff_df = diff_rows(left, right, buckets=buckets)
            diff_counts.extend(
                collect_rows(diff_df.groupBy(expr("id % 4"), "side", "surplus").count())
            )

        return collect_total_metrics(spark, run_diff).bytes_shuffled

    assert measure_shuffle_bytes(None) < 0.6 * measure_shuffle_bytes(hash_buckets)
    assert diff_counts == [(0, "left", 1, ROWS // 4)] * 2


@pytest.mark.parametrize("buckets", [1, 4096], ids=["by row", "by bucket"])
def test_pruning_equal_rows_keeps_all_duplicates_of_differing_rows(spark, buckets):
    common = [(n, str(n % 7)) for n in range(200)] + [(None, None)] * 2
    left_extra = [(300, "a")] * 3 + [(None, "b")]
    right_extra = [(300, "a")] * 2 + [(301, None)]
    dfs = (
        spark.createDataFrame(common + extra, "id long, text string")
        for extra in (left_extra, right_extra)
    )
    left, right = map(bag, prune_equal_rows(*dfs, buckets))
    assert left >= bag(left_extra) and right >= bag(right_extra)
    assert left - bag(left_extra) == right - bag(right_extra)
    assert left.total() < 10


def test_diff_by_key_joins_only_differing_buckets(spark):
    source = spark.range(ROWS, numPartitions=2).selectExpr("id", "string(id) AS text")
    target = (
        source.replace(5, -1, "id")
        .replace("9", "x", "text")
        .union(source.filter("id = 777"))
    )
    diffs = []

    def run_diff():
        diffs.extend(
            collect_rows(
                diff_by_key(source, target, "id", lambda _: range_buckets("id", 256))
            )
        )

    assert collect_total_metrics(spark, run_diff).rows_shuffled < ROWS / 25
    assert sorted(diffs) == [
        (-1, "extra", 1, None),
        (5, "missing", 0, None),
        (9, "changed", 1, "text"),
        (777, "repeated", 2, None),
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ("(1, NULL), (2, 2)", "(NULL, 1), (2, 2)"),
        ("(1, 1), (1, 1)", "(2, 2), (2, 2)"),
        ("(1, 2), (3, 4)", "(1, 4), (3, 2)"),
        ("('ab', '')", "('a', 'b')"),
        ("(array(1, 2), array(3))", "(array(1), array(2, 3))"),
    ],
)
def test_fingerprints_avoid_naive_checksum_collisions(spark, one, other):
    left, right = (
        spark.sql(f"SELECT * FROM VALUES {rows} t(a, b)") for rows in (one, other)
    )
    assert differing_buckets(left, right, lit("all")).count() == 1


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_balanced_join_matches_standard_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
    rng = random.Random(2)
    # Hot keys: skewed on both sides, matching a single row, unmatched, and null on both sides.
    key_counts = {
        1: (40, 30),
        2: (300, 1),
        3: (1, 300),
        4: (300, 0),
        5: (0, 300),
        None: (200, 200),
    }
    key_counts |= {key: (rng.randint(0, 2), rng.randint(0, 2)) for key in range(6, 80)}

    def build_side(side_index, schema):
        keys = [
            key for key, counts in key_counts.items() for _ in range(counts[side_index])
        ]
        rows = [(key, "k", rng.choice([n, 0, None])) for n, key in enumerate(keys)]
        return spark.createDataFrame(rows, schema).checkpoint()

    left = build_side(0, "key long, kind string, a long")
    right = build_side(1, "k long, kind string, b long")
    joined = balanced_join(left, right, {"key": "k", "kind": "kind"}, how)
    expected = left.join(right.withColumnRenamed("k", "key"), ["key", "kind"], how)
    assert "_cell" in get_physical_plan(joined)
    assert (joined.columns, bag(joined)) == (expected.columns, bag(expected))


@pytest.mark.parametrize(
    "hot", ["1", "-1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_full_join_spreads_one_sided_hot_key_across_partitions(spark, hot):
    left = spark.range(ROWS).selectExpr(f"if(id % 3 = 0, {hot}, id) AS key", "id AS a")
    right = spark.range(1, ROWS, 2).selectExpr("id AS key", "id AS b")
    sizes = rows_per_task(balanced_join(left, right, ["key"], "full"))
    baseline_sizes = rows_per_task(left.join(right, "key", "full"))
    assert sum(sizes) == sum(baseline_sizes)
    assert max(sizes) < 1.7 * sum(sizes) / PARTITIONS < max(baseline_sizes) / 2


def test_two_sided_hot_key_is_spread_without_full_replication(spark):
    num_rows = 6000
    left = spark.range(num_rows).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS a")
    right, sizes = left.toDF("key", "b"), []
    metrics = collect_total_metrics(
        spark, lambda: sizes.extend(rows_per_task(balanced_join(left, right, ["key"])))
    )
    assert sum(sizes) == (num_rows // 3) ** 2 + num_rows * 2 // 3
    assert max(sizes) < 2.2 * sum(sizes) / PARTITIONS
    assert metrics.rows_shuffled < 12 * num_rows


@pytest.fixture
def stored(spark, tmp_path):
    def write_and_read(name, df, key, buckets=PARTITIONS):
        write_bucketed(df, str(tmp_path / name), key, buckets)
        return read_bucketed(spark, str(tmp_path / name))

    return write_and_read


def test_bucketed_aggregation_and_join_avoid_exchange_and_sort(spark, stored):
    tables_before = spark.catalog.listTables()
    facts = stored(
        "it's here", spark.range(ROWS).selectExpr("id div 7 AS key", "id"), "key"
    )
    names = stored(
        "names", spark.range(9000).selectExpr("id", "string(id) AS name"), "id"
    )
    aggregated = with_key_aggregates(facts, {"n": count("*")})
    joined = lookup_in_buckets(facts, names)
    assert not re.search(
        "Exchange|Sort ", get_physical_plan(aggregated) + get_physical_plan(joined)
    )
    assert aggregated.filter("n = 7").count() == ROWS // 7 * 7
    assert joined.filter("name = string(id div 7)").count() == 63_000
    assert spark.catalog.listTables() == tables_before
    with pytest.raises(FileExistsError):
        stored("names", spark.range(1), "id")
    with pytest.raises(ValueError, match="as many buckets"):
        lookup_in_buckets(facts, stored("fewer", spark.range(9), "id", buckets=2))


@pytest.mark.parametrize("hot", ["1", "NULL"])
def test_hot_key_is_stored_outside_buckets_and_does_not_skew_partitions(
    spark, stored, hot
):
    skewed = spark.range(ROWS).selectExpr(f"if(id % 3 = 0, {hot}, id + 1) AS key", "id")
    facts = stored("rows", skewed, "key")
    names = stored("names", spark.range(ROWS + 1).selectExpr("id", "id AS name"), "id")
    aggregated = with_key_aggregates(facts, {"n": count("*")})
    joined = lookup_in_buckets(facts, names, "left")
    for result in (aggregated, joined):
        sizes = rows_per_task(result)
        assert sum(sizes) == ROWS and max(sizes) < ROWS / 8
        assert (
            collect_total_metrics(
                spark, result.write.format("noop").mode("append").save
            ).rows_shuffled
            < 10
        )
    assert bag(aggregated.groupBy("n").count()) == bag(
        [(ROWS // 3,) * 2, (1, ROWS * 2 // 3)]
    )
    assert joined.filter("key <=> name").count() == ROWS


def test_bucketed_site_avoids_shuffles_without_changing_job_results(
    spark, usual_site, tmp_path
):
    site = str(tmp_path / "bucketed")
    main(["bucket", usual_site, site, "--buckets", "4"])
    assert count_shuffles(ordering.window_sum(spark, site)) == 0
    # Only the join with users may need a shuffle, since users are not co-located with posts.
    joined = merges.join_multiway(spark, site)
    assert not re.search(
        r"partitioning\((post_id|id_posts)#", get_physical_plan(joined)
    )
    for job, sql in [
        (ordering.window_sum, ordering_sql.WINDOW_SUM_SQL),
        (merges.join_multiway, merges_sql.JOIN_MULTIWAY_SQL),
        (report.top_posts_by_period_votes, report_sql.TOP_POSTS_BY_PERIOD_VOTES_SQL),
    ]:
        assert_matches_sql(job(spark, site), sql, usual_site)
