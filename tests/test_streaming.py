"""Tests for streaming jobs: incremental runs, late data and recovery from mid-batch failures."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import bag, collect_total_metrics, collect_rows, table
from threadlens.plans.report import ReportSettings
from threadlens.sources.stored_table import StoredTable
from threadlens.streaming import comments, posts, votes, yearly
from threadlens.streaming.feeds import StreamConfig, replay

START = datetime(2020, 3, 1)


def at_minute(minutes):
    return START + timedelta(minutes=minutes)


def at_day(days):
    return START + timedelta(days=days)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamConfig(spark, str(tmp_path / "input"), str(tmp_path / "output"))


def deliver(feed, update, name, columns, *rows):
    """Append one file to the stream's input directory and run the job."""
    table(feed.spark, name, columns, *rows).coalesce(1).write.mode("append").parquet(
        feed.input_dir
    )
    return update(feed)


def with_one_failure(update, failing_table):
    """Wrap a job so that it fails once right after writing to `failing_table`, then restarts."""

    def run(feed):
        original_add = StoredTable.add

        def add_then_fail(self, label, rows):
            original_add(self, label, rows)
            if self.folder.endswith(failing_table) and label.startswith("batch"):
                raise ConnectionError("made-up failure")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoredTable, "add", add_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                update(feed)
        return update(feed)

    return run


def test_backlog_is_processed_exactly_once_in_bounded_batches(spark, tmp_path):
    feed = StreamConfig(
        spark, str(tmp_path / "input"), str(tmp_path / "output"), batch_bytes=1
    )
    for timestamp in [START, None, START]:
        deliver(feed, lambda _: None, "posts", "creation_date", (timestamp,))
    for _ in range(2):
        assert bag(yearly.update_posts_per_year(feed)) == bag([("2020", 2), (None, 1)])
    assert len(list((tmp_path / "output" / "posts_per_year").iterdir())) == 3


def test_replay_delivers_rows_exactly_once_across_batches_and_restart(spark):
    batch_counts = []

    def update(feed):
        sink = feed.table("rows", "id long")
        feed.for_each_batch(feed.read(sink.read().schema), "append", sink.add)
        batch_counts.append(len(sink.labels()))
        return sink.read()

    assert bag(replay(spark.range(30_000), update)) == bag(spark.range(30_000))
    assert batch_counts == [1, 3]


def keep_unseen_by_join(feed):
    """Deduplicate with an anti join, as a control that the metric detects full history scans."""
    seen_table = feed.table("seen", "id long")

    def write_batch(batch_label, rows):
        seen_table.add(batch_label, rows.join(seen_table.read(), "id", "anti"))

    feed.for_each_batch(feed.read(seen_table.read().schema), "append", write_batch)


@pytest.mark.parametrize(
    "job",
    [
        "vote_tables",
        "bursts",
        "sessions",
        "score_leaders",
        "view_totals",
        "answers",
        "by_join",
    ],
)
def test_batch_with_scattered_keys_does_not_scan_history(spark, feed, job):
    batch_size = 1_000
    questions_df = spark.range(10 * batch_size).selectExpr(
        "*", "1 post_type_id", "1L owner_user_id"
    )
    questions_df = questions_df.unionByName(
        table(spark, "posts", "id"), allowMissingColumns=True
    )
    update = {
        "vote_tables": votes.update_vote_tables,
        "bursts": votes.update_bursts,
        "sessions": comments.update_sessions,
        "score_leaders": partial(
            comments.update_score_leaders,
            posts=questions_df,
            users=table(spark, "users", "id", (1,)),
        ),
        "view_totals": partial(posts.update_view_totals, posts=questions_df),
        "answers": posts.update_quick_answers,
        "by_join": keep_unseen_by_join,
    }[job]

    def measure_rows_read(start, end):
        """Return the rows read for a batch of new ids plus ~2% old ids with negative scores."""
        ids_df = spark.range(start, end).union(
            spark.range(0, start, start * 50 // batch_size + 1)
        )
        timestamp_expr = "timestampadd(DAY, int(id), TIMESTAMP_NTZ '1990-01-01')"
        ids_df.selectExpr(
            f"if(id < {start} AND id % 2 = 1, -id, id) AS id",
            *(f"id AS {name}" for name in ("post_id", "parent_id")),
            *(f"1L AS {name}" for name in ("user_id", "owner_user_id")),
            *(
                f"{timestamp_expr} AS {name}"
                for name in ("creation_date", "changed_at")
            ),
            f"{end}L AS update_id",
            f"if(id < {start}, -1L, 1L) AS score",
            f"if(id < {start}, 2, 1) AS post_type_id",
            "3 AS vote_type_id",
        ).coalesce(1).write.mode("append").parquet(feed.input_dir)
        return collect_total_metrics(spark, partial(update, feed)).rows_read

    boundaries = [0, 2 * batch_size, 3 * batch_size, 9 * batch_size, 10 * batch_size]
    _, early_rows_read, _, late_rows_read = map(
        measure_rows_read, boundaries, boundaries[1:]
    )
    assert (batch_size <= late_rows_read < early_rows_read + batch_size / 4) == (
        job != "by_join"
    )


def test_hot_key_duplicates_and_versions_are_reduced_before_shuffle(spark, feed):
    num_rows = 60_000
    constant_exprs = [
        "7L AS id",
        "7L AS post_id",
        "1 AS post_type_id",
        "1L AS owner_user_id",
    ]
    hot_key_df = spark.range(num_rows).selectExpr(
        "id AS update_id", "id AS view_count", *constant_exprs
    )
    hot_key_df.write.parquet(feed.input_dir)
    update_views = partial(posts.update_view_totals, posts=table(spark, "posts", "id"))
    for name, update in [("votes", votes.update_vote_tables), ("views", update_views)]:
        job_config = StreamConfig(spark, feed.input_dir, f"{feed.output_dir}/{name}")
        assert (
            collect_total_metrics(spark, partial(update, job_config)).rows_shuffled
            < num_rows / 1000
        )
    assert collect_rows(update_views(job_config)) == [(1, 1, num_rows - 1)]


def test_unranked_post_retains_votes_and_can_enter_ranking(spark, feed):
    posts_df = table(spark, "posts", "id title", (1, "one"), (2, "two"))
    settings = ReportSettings(top_posts=1)
    update = partial(votes.update_period_ranking, posts=posts_df, settings=settings)
    send = partial(deliver, feed, update, "votes", "post_id vote_type_id creation_date")
    assert collect_rows(send((1, 3, START), (2, 3, START))) == [
        ("one", None, 1, 0, 1, 0, 1)
    ]
    assert collect_rows(send((2, 12, None))) == [("two", None, 2, 1, 1, 0, 2)]
    assert collect_rows(send((1, 2, START))) == [("two", None, 2, 1, 1, 0, 2)]


@pytest.mark.parametrize("failing_table", ["clean", "quarantine"])
def test_votes_are_stored_exactly_once_despite_duplicates_and_failures(
    feed, failing_table
):
    update = with_one_failure(votes.update_vote_tables, failing_table)
    send = partial(deliver, feed, update, "votes", "id post_id vote_type_id")
    send((1, 7, 2), (1, 7, 2), (2, None, 2))
    stored_df = send((1, 7, 2), (2, None, 2), (3, 7, None)).select("id", "destination")
    assert bag(stored_df) == bag([(1, "clean"), (2, "quarantine"), (3, "quarantine")])


def test_bursts_count_late_votes_and_ignore_duplicates(feed):
    update = with_one_failure(partial(votes.update_bursts, threshold=3), "bursts")
    send = partial(
        deliver, feed, update, "votes", "id post_id vote_type_id creation_date"
    )
    assert (
        collect_rows(
            send((1, 7, 3, at_day(0)), (2, 7, 3, at_day(6)), (2, 7, 3, at_day(6)))
        )
        == []
    )
    assert collect_rows(send((1, 7, 3, at_day(0)), (3, 7, 4, at_day(2)))) == [
        (7, date(2020, 3, 1), 3)
    ]
    assert collect_rows(send((4, 7, 3, at_day(9)))) == [(7, date(2020, 3, 1), 3)]


def test_late_comment_merges_two_sessions(feed):
    update = with_one_failure(comments.update_sessions, "sessions")
    send = partial(deliver, feed, update, "comments", "id user_id creation_date")
    assert (
        send((1, 7, at_minute(0)), (2, 7, at_minute(60)), (3, 7, at_minute(91))).count()
        == 3
    )
    assert bag(send((4, 7, at_minute(30)), (2, 7, at_minute(60)))) == bag(
        [(7, at_minute(0), at_minute(60), 3), (7, at_minute(91), at_minute(91), 1)]
    )
    assert bag(send((5, 7, at_minute(10)), (6, 7, at_minute(121)))) == bag(
        [(7, at_minute(0), at_minute(60), 4), (7, at_minute(91), at_minute(121), 2)]
    )


@pytest.mark.parametrize("reserve", [0, 5])
def test_leaderboard_reflects_increased_scores_and_decreased_totals(
    spark, feed, reserve
):
    questions_df = table(
        spark, "posts", "id post_type_id owner_user_id", (1, 1, 5), (2, 1, 5)
    )
    users_df = table(spark, "users", "id", (5,))
    job = partial(
        comments.update_score_leaders,
        posts=questions_df,
        users=users_df,
        k=1,
        reserve=reserve,
    )
    update = with_one_failure(job, "post_totals")
    send = partial(deliver, feed, update, "comments", "post_id id score")
    assert collect_rows(send((1, 1, 3), (2, 2, None))) == [(1, None, None, 1, 3)]
    assert collect_rows(send((1, 1, 2), (2, 2, 4))) == [(2, None, None, 1, 4)]
    assert collect_rows(send((2, 3, -2))) == [(1, None, None, 1, 3)]


def test_view_totals_reflect_question_owner_change(spark, feed):
    snapshot_df = table(
        spark, "posts", "id post_type_id owner_user_id view_count", (1, 1, 5, 10)
    )
    update = with_one_failure(
        partial(posts.update_view_totals, posts=snapshot_df), "view_totals"
    )
    columns = (
        "update_id post_id changed_at is_deleted post_type_id owner_user_id view_count"
    )
    send = partial(deliver, feed, update, "post_updates", columns)
    assert collect_rows(send((1, 1, at_day(2), None, 1, 6, None))) == [(6, 1, None)]
    assert collect_rows(send((2, 1, at_day(1), False, 1, 5, 99))) == [(6, 1, None)]
    assert collect_rows(send((3, 1, at_day(3), True, 1, 6, 20))) == []


@pytest.mark.parametrize("failing_table", ["quick_answers", "waiting_answers"])
def test_out_of_order_answer_is_buffered_until_question_arrives(feed, failing_table):
    columns = "id post_type_id parent_id creation_date owner_user_id"
    update = with_one_failure(posts.update_quick_answers, failing_table)
    send = partial(deliver, feed, update, "posts", columns)
    after_cutoff = at_day(1) + timedelta(microseconds=1)
    assert collect_rows(send((2, 2, 1, at_day(1), 5), (3, 2, 1, after_cutoff, 5))) == []
    assert collect_rows(send((1, 1, None, START, 5))) == [(2, 1, 86_400, True)]
    assert bag(send((4, 2, 1, START, None), (5, 2, 1, at_minute(-1), 6))) == bag(
        [(2, 1, 86_400, True), (4, 1, 0, False)]
    )
    pending_deltas_df = feed.table(
        "waiting_answers", "answer_id long, waits long"
    ).read()
    assert bag(pending_deltas_df) == bag([(2, 1), (3, 1), (2, -1), (3, -1)])
