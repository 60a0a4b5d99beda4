import gzip
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, collect_rows
from threadlens.catalog import find_jobs
from threadlens.cli import main
from threadlens.ingest.files import restore_files
from threadlens.plans.report_sql import POSTS_PER_YEAR_SQL
from threadlens.sources.tables import read_table


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_jobs().keys()
    assert descriptions["posts_per_year"] == "How many posts each year brought."


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in find_jobs() if f"[`{name}`]" not in readme] == []


def test_run_writes_output_and_refuses_to_overwrite(spark, awkward_site, tmp_path):
    command = ["run", "posts_per_year", awkward_site, "--output", str(tmp_path / "out")]
    main(command)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), POSTS_PER_YEAR_SQL, awkward_site
    )
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_sql_runs_query_file_and_writes_csv(spark, awkward_site, tmp_path):
    query_file = tmp_path / "query.sql"
    output_dir = tmp_path / "out"
    query_file.write_text("SELECT count(*) AS users FROM users;\n")
    main(
        [
            "sql",
            str(query_file),
            awkward_site,
            "--output",
            str(output_dir),
            "--format",
            "csv",
        ]
    )
    (part_file,) = output_dir.glob("part-*.csv.gz")
    assert gzip.decompress(part_file.read_bytes()) == b'"users"\n"30"\n'


def test_diff_rejects_type_mismatch_unless_coerced(spark, tmp_path):
    left, right, output_dir = (
        str(tmp_path / name) for name in ("left", "right", "out")
    )
    spark.range(3).write.parquet(left)
    spark.range(2).selectExpr("double(id) AS id").write.parquet(right)
    with pytest.raises(
        SystemExit, match="id is bigint on the left and double on the right"
    ):
        main(["diff", left, right])
    main(["diff", left, right, "--coerce", "--output", output_dir])
    assert collect_rows(spark.read.parquet(output_dir)) == [(2.0, "left", 1)]


def test_report_applies_limits_from_options(spark, usual_site, tmp_path, capsys):
    export_dir = restore_files(read_table(spark, usual_site, "dump_records"))
    main(
        [
            "report",
            export_dir,
            str(tmp_path),
            "--top-users",
            "2",
            "--during",
            "1999",
            "--after",
        ]
    )
    tables = [
        table.splitlines() for table in capsys.readouterr().out.strip().split("\n\n")
    ]
    # Each printed table has five non-data lines: its name, the header and three borders.
    row_counts = {lines[0]: len(lines) - 5 for lines in tables}
    assert row_counts["top_users_by_question_views"] == 2
    assert row_counts["top_questions_by_comment_score"] == 10
    assert row_counts["top_posts_by_period_votes"] == 0


def test_export_can_be_loaded_published_and_queried(spark, tmp_path):
    export_dir, loaded_dir, data_dir = (
        tmp_path / name for name in ("export", "loaded", "data")
    )
    export_dir.mkdir()
    # Synthetic file with a duplicate id, a null id and an invalid UTF-8 byte.
    users_csv = b"Id,DisplayName,Reputation,Location\n1,Ann\xff,5,\n2,Bo,1,\n2,Bo,1,\nNA,Cy,1,\n"
    (export_dir / "Users.csv.gz").write_bytes(gzip.compress(users_csv))
    main(["load", str(export_dir), str(loaded_dir)])
    main(["publish", str(loaded_dir), str(data_dir)])
    users_df = find_jobs()["select_by_name"](spark, str(data_dir))
    assert collect_rows(users_df) == [(1, "Ann\N{REPLACEMENT CHARACTER}", 5, "")]
    assert read_table(spark, str(data_dir), "votes").isEmpty()


def test_stream_from_directory_matches_batch_output(
    spark, usual_site, tmp_path, capsys
):
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    read_table(spark, usual_site, "votes").write.parquet(feed_dir)
    main(["stream", "period_ranking", feed_dir, output_dir, "--data-dir", usual_site])
    stream_output = capsys.readouterr().out
    main(["run", "top_posts_by_period_votes", usual_site])
    assert stream_output == capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["run", "nothing", "."], "no job nothing"),
        (["stream", "view_totals", ".", "."], "needs --data-dir for posts"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments)
