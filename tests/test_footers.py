"""Tests for Parquet footer validation: a column must be in every file, with a compatible type."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import sites
from tests.support import collect_rows, collect_stage_metrics
from threadlens.cli import main
from threadlens.plans import report
from threadlens.plans.deliveries import find_column_gaps, run_delivery_report
from threadlens.schemas import SITE_TABLES, MissingColumnsError
from threadlens.session import session_settings
from threadlens.sources import footers
from threadlens.sources.tables import read_table

MANY_FILES = 3 * footers.MAX_DRIVER_FILES


def write_multi_file_site(site_dir, num_files, missing_columns):
    """Write a site with two posts per file. ``missing_columns`` maps file index to a column to drop."""
    (site_dir / "posts.parquet").mkdir(parents=True)
    for name in set(SITE_TABLES) - {"posts"}:
        pq.write_table(sites.to_arrow_table(name, []), site_dir / f"{name}.parquet")
    for file_index in range(num_files):
        posts = sites.to_arrow_table(
            "posts", [{"id": 2 * file_index + n} for n in (0, 1)]
        )
        columns = [
            name
            for name in posts.column_names
            if name != missing_columns.get(file_index)
        ]
        pq.write_table(
            posts.select(columns),
            site_dir / "posts.parquet" / f"part {file_index:03d}%.parquet",
        )
    return str(site_dir)


@pytest.mark.parametrize(
    "files, flawed",
    [(3, 0), (3, 1), (3, 2), (MANY_FILES, 29), (MANY_FILES, MANY_FILES - 1)],
)
def test_column_missing_from_any_file_is_rejected(spark, tmp_path, files, flawed):
    site_dir = write_multi_file_site(tmp_path, files, {flawed: "view_count"})
    expected_error = (
        rf"posts.view_count \(absent from 1 of {files} files, such as .*{flawed:03d}"
    )
    with pytest.raises(MissingColumnsError, match=expected_error):
        report.top_users_by_question_views(spark, site_dir)
    assert collect_rows(report.posts_per_year(spark, site_dir)) == [(None, 2 * files)]


def test_footers_are_read_on_driver_for_few_files_and_executors_for_many(
    spark, tmp_path, monkeypatch
):
    small_site = write_multi_file_site(tmp_path / "few", 3, {})
    large_site = write_multi_file_site(tmp_path / "many", MANY_FILES, {})
    assert (
        collect_stage_metrics(spark, lambda: read_table(spark, small_site, "posts"))
        == []
    )
    driver_files = []
    monkeypatch.setattr(
        footers, "_read_on_driver", lambda _, f: driver_files.extend(f) or []
    )
    stages = collect_stage_metrics(
        spark, lambda: read_table(spark, large_site, "posts")
    )
    assert max(stage.tasks for stage in stages) > 1
    assert driver_files == []


def test_files_on_hadoop_only_filesystem_are_validated(spark, tmp_path):
    site_dir = write_multi_file_site(tmp_path, MANY_FILES, {7: "title"})
    with session_settings(
        spark, {"fs.viewfs.mounttable.store.link./site": f"file://{site_dir}"}
    ):
        with pytest.raises(MissingColumnsError, match="posts.title"):
            read_table(spark, "viewfs://store/site", "posts")


def test_partition_columns_and_case_insensitive_matches_count_as_present(
    spark, tmp_path
):
    posts = spark.range(MANY_FILES).selectExpr("id AS ID", "int(id) AS post_type_id")
    posts.write.partitionBy("post_type_id").parquet(
        str(tmp_path / "title=x" / "posts.parquet")
    )
    result_df = read_table(spark, str(tmp_path / "title=x"), "posts", needed=())
    assert (result_df.columns, result_df.filter("id = post_type_id").count()) == (
        ["id", "post_type_id"],
        MANY_FILES,
    )


def test_delivery_audit_lists_missing_columns_and_report_skips_affected_analyses(
    spark, tmp_path, capsys
):
    site_dir = write_multi_file_site(
        tmp_path / "site",
        MANY_FILES,
        {3: "comment_count", 9: "comment_count", 4: "tags"},
    )
    assert collect_rows(find_column_gaps(spark, site_dir).drop("example_file")) == [
        ("posts", "tags", 1, 2, "", None),
        ("posts", "comment_count", 2, 4, "top_questions_by_comment_score", None),
    ]
    refused_df = run_delivery_report(spark, site_dir, str(tmp_path / "out")).filter(
        "status = 'refused'"
    )
    assert collect_rows(refused_df.select("analysis", "missing_columns")) == [
        ("top_questions_by_comment_score", "posts.comment_count")
    ]
    main(["inspect", site_dir])
    assert "comment_count" in capsys.readouterr().out


@pytest.mark.parametrize("first_api_sources", ["parquet", ""])
def test_parent_directory_is_not_treated_as_partition_column(
    spark, tmp_path, first_api_sources
):
    (site_dir := tmp_path / "date=2024-01-01").mkdir()
    pq.write_table(pa.table({"name": ["Teacher"]}), site_dir / "badges.parquet")
    with session_settings(
        spark, {"spark.sql.sources.useV1SourceList": first_api_sources}
    ):
        with pytest.raises(MissingColumnsError, match="badges.date$"):
            read_table(spark, str(site_dir), "badges")


@pytest.mark.parametrize("files", [2, MANY_FILES])
def test_incompatible_column_type_is_rejected(spark, tmp_path, files):
    site_dir = write_multi_file_site(tmp_path, files, {0: "view_count"})
    posts = sites.to_arrow_table("posts", [{"id": -1}]).drop_columns(
        ["view_count", "score"]
    )
    posts = posts.append_column(
        "view_count", pa.array([Decimal("7.00")], pa.decimal128(12, 2))
    )
    posts = posts.append_column("score", pa.array([date(2020, 1, 2)]))
    pq.write_table(
        posts,
        f"{site_dir}/posts.parquet/retyped.parquet",
        store_decimal_as_integer=True,
    )
    expected_error = rf"view_count \(stored as decimal128\(12, 2\) in 1 of {files + 1} files, .*retyped"
    with pytest.raises(MissingColumnsError, match=expected_error):
        report.top_users_by_question_views(spark, site_dir)
    assert collect_rows(report.posts_per_year(spark, site_dir)) == [
        (None, 2 * files + 1)
    ]
    assert collect_rows(
        find_column_gaps(spark, site_dir).select("column_name", "stored_as", "rows")
    ) == [
        ("score", "date32[day]", 1),
        ("view_count", None, 2),
        ("view_count", "decimal128(12, 2)", 1),
    ]


@pytest.mark.parametrize("old_times", [False, True])
def test_narrower_and_equivalent_types_are_read_losslessly(spark, tmp_path, old_times):
    timestamp = datetime(2020, 1, 2, 3, 4)
    columns = {
        "id": pa.array([2**32 - 1], pa.uint32()),
        "reputation": pa.array([Decimal(-7)], pa.decimal128(18, 0)),
        "creation_date": pa.array([timestamp], pa.timestamp("ms")),
        "display_name": pa.array(["a"]).dictionary_encode(),
        "last_access_date": pa.array([timestamp.date()]),
        "location": pa.array(["b"], pa.large_string()),
        "views": pa.nulls(1),
        "up_votes": pa.array([-3], pa.int8()),
    }
    options = {
        "store_decimal_as_integer": True,
        "use_deprecated_int96_timestamps": old_times,
    }
    pq.write_table(pa.table(columns), tmp_path / "users.parquet", **options)
    assert collect_rows(read_table(spark, str(tmp_path), "users", columns)) == [
        (2**32 - 1, -7, timestamp, "a", datetime(2020, 1, 2), "b", None, -3)
    ]


@pytest.mark.parametrize("files", [2, MANY_FILES])
def test_empty_file_is_skipped_and_truncated_file_is_named_in_error(
    spark, tmp_path, files
):
    site_dir = write_multi_file_site(tmp_path, files, {})
    posts_dir = tmp_path / "posts.parquet"
    file_bytes = next(posts_dir.iterdir()).read_bytes()
    (posts_dir / "empty.parquet").touch()
    assert read_table(spark, site_dir, "posts").count() == 2 * files
    (posts_dir / "halved.parquet").write_bytes(file_bytes[: len(file_bytes) // 2])
    with pytest.raises(ValueError, match="halved.parquet does not end in"):
        read_table(spark, site_dir, "posts")
