"""Test export loading and change merging. All input files, even malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime
from itertools import permutations, product
from pathlib import Path

import pytest

from tests import sites
from tests.support import (
    assert_matches_sql,
    bag,
    get_physical_plan,
    collect_rows,
    table,
)
from threadlens.functions.forum import Periods
from threadlens.ingest import audits, lines, loader
from threadlens.ingest.changes import PeriodVoteStore, PostStore
from threadlens.ingest.export_sql import LOAD_DUMP_SQL, REPLAY_QUARANTINE_SQL
from threadlens.ingest.files import (
    list_files,
    read_records,
    restore_files,
    restored_file_id,
)
from threadlens.ingest.full_report import ReportMismatchError, run_report
from threadlens.ingest.loader import LoadedExport, load_export
from threadlens.plans import report
from threadlens.plans.report import ReportSettings
from threadlens.sources.tables import read_table

EXPORT = {
    "Users.csv.gz": 'Id,DisplayName,Reputation,Location\r\n1,"Ann\r\nB",5,\r\n2,Bo,x,NA\r\n',
    "Posts.001.csv.gz": (
        "Title,Id,PostTypeId,CreationDate,ViewCount,OwnerUserId,CommentCount,Title\n"
        '"a, ""b""\nc",10,1,2020-01-02T03:04:05.678,7,1,0,ignored\n'
        '"never closed,11,1,2020-01-01,1,1,0,\n'
        '"fine",12,1,2020-01-01,9,2,0,\n'
        "twice,13,1,2020-01-01,500,1,0,\n"
        "twice,13,1,2020-01-01,500,1,0,\n"
        "short,14\n"
    ),
    "Comments/2020 [a]/one.csv.gz": "Score,PostId\n3,10\n",
    "Comments/2021/two.csv.gz": "PostId,Text\n10,no score\n",
    "Votes.csv.gz": "",
    "Tags.csv.gz": "Id\n1\n",
}


@pytest.fixture
def export(tmp_path):
    for name, text in EXPORT.items():
        path = tmp_path / "export dir" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()))
    return str(tmp_path / "export dir")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def list_paths(directory):
    return sorted(Path(directory).rglob("*"))


def write_then_fail(_, *writes):
    for write in writes:
        write()
    raise ConnectionError("stopped before the batch was recorded")


def assert_fully_loaded(loaded):
    assert bag(loaded.summary()) == bag(
        [
            ("Users", "loaded", 2),
            ("Posts", "loaded", 4),
            ("Posts", "malformed", 2),
            ("Comments", "loaded", 1),
            ("Comments", "missing_column", 1),
        ]
    )


def joined(spark, files):
    """Return the assembled CSV records of each file, given the files as lists of lines."""
    rows = [
        ("Posts", n, *line)
        for n, file in enumerate(files)
        for line in enumerate(file, 7)
    ]
    df = spark.createDataFrame(
        rows, "table_name string, file_id long, line long, text string"
    )
    records = [[] for _ in files]
    for row in lines.assemble_records(df).orderBy("record_id").collect():
        records[row.file_id].append(row.csv_text)
    return records


def test_lines_are_reassembled_into_original_records(spark, as_if_large):
    rng = random.Random(0)
    values = [
        "".join(parts) for size in range(5) for parts in product('a,"\n\r', repeat=size)
    ]

    def make_record():
        csv.writer(buffer := io.StringIO()).writerow(
            rng.choices(values, k=rng.randint(1, 3))
        )
        return buffer.getvalue().removesuffix("\r\n")

    files = [[make_record() for _ in range(6)] for _ in range(1500)]
    texts = (
        "".join(text + rng.choice(["\n", "\r\n"]) for text in file) for file in files
    )
    assert joined(spark, [text.split("\n")[:-1] for text in texts]) == files


def test_unbalanced_quote_affects_only_its_own_line(spark):
    files = [
        ['1,"x', "2,y", '3,"a', 'b"'],
        ['1,"x', '2,"y"', '3"'],
        ['"', '"', '"'],
        ['a"', 'b"'],
    ]
    assert joined(spark, files) == [
        ['1,"x', "2,y", '3,"a\nb"'],
        files[1],
        ['"\n"', '"'],
        files[3],
    ]


def test_long_multiline_record_is_not_split(spark):
    record_lines = ['1,"opens', *["2,inside"] * 50_000, 'closes"']
    assert joined(spark, [[*record_lines, "3,next"]]) == [
        ["\n".join(record_lines), "3,next"]
    ]


def test_records_are_read_without_python_udfs(spark, export, monkeypatch):
    monkeypatch.setattr(lines, "materialize", lambda df, _: df)
    monkeypatch.setattr("threadlens.ingest.files.materialize", lambda df, _: df)
    plan = get_physical_plan(read_records(spark, list_files(spark, export).collect()))
    assert "FileScan text" in plan
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_every_record_is_loaded_or_quarantined(spark, export, output):
    loaded = load_export(spark, export, output)
    assert_fully_loaded(loaded)
    users = loaded.table("users").select(
        "id", "display_name", "reputation", "location", "views"
    )
    assert bag(users) == bag(
        [(1, "Ann\r\nB", 5, "", None), (2, "Bo", None, None, None)]
    )
    first_post = (
        loaded.table("posts")
        .where("id = 10")
        .select("title", "creation_date", "source_file")
    )
    created_at = datetime(2020, 1, 2, 3, 4, 5, 678_000)
    assert collect_rows(first_post) == [('a, "b"\nc', created_at, "Posts.001.csv.gz")]
    assert bag(
        loaded.quarantine().select("record_number", "reason", "csv_text")
    ) == bag(
        [
            (2, "invalid CSV", '"never closed,11,1,2020-01-01,1,1,0,'),
            (6, "2 fields under a header of 8", "short,14"),
            (1, "header lacks Score", "10,no score"),
        ]
    )
    rejected = (
        loaded.files()
        .where("status = 'refused'")
        .select("source_file", "missing_columns")
    )
    assert bag(rejected) == bag(
        [
            ("Comments/2021/two.csv.gz", "Score"),
            ("Votes.csv.gz", "CreationDate,PostId,VoteTypeId"),
        ]
    )


def test_restart_skips_completed_files(spark, export, output):
    partial_load = load_export(spark, export, output, stop_after=3)
    completed_files = [row.source_file for row in partial_load.files().collect()]
    assert len(completed_files) == 3 and "Posts.001.csv.gz" in completed_files
    Path(export, "Posts.001.csv.gz").write_bytes(b"not gzip: reading this would fail")
    assert_fully_loaded(load_export(spark, export, output, files_per_batch=1))
    paths_before = list_paths(output)
    assert_fully_loaded(load_export(spark, export, output))
    assert list_paths(output) == paths_before


def test_rows_from_uncommitted_batch_are_ignored(spark, export, output, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(loader, "run_together", write_then_fail)
        load_export(spark, export, output)
    assert list_paths(f"{output}/posts")
    assert collect_rows(LoadedExport(spark, output).summary()) == []
    assert_fully_loaded(load_export(spark, export, output))


def test_restored_files_preserve_record_order(spark):
    records = [(9, "Votes", 4, '"b\nc"'), (5, "Votes", 4, "a"), (2, "Votes", 4, "Id")]
    archive = table(
        spark, "dump_records", "record_id table_name file_id csv_text", *records
    )
    (path,) = Path(restore_files(archive).removeprefix("file:")).rglob("part-*.gz")
    assert gzip.decompress(path.read_bytes()) == b'Id\na\n"b\nc"\n'


def test_large_files_are_restored_in_parts_and_load_identically(
    spark, awkward_site, tmp_path
):
    archive = read_table(spark, awkward_site, "dump_records")
    export = restore_files(archive, str(tmp_path / "export"), records_per_part=50)
    part_sizes = [
        len(list(csv.reader(gzip.open(path, "rt", newline=""))))
        for path in Path(export).glob("table_name=Votes/file=*/*.gz")
    ]
    assert max(part_sizes) <= 100 and sum(part_sizes) > 700
    loaded = load_export(spark, export, str(tmp_path / "output"))
    assert_matches_sql(loaded.summary(), LOAD_DUMP_SQL, awkward_site)
    columns = ["table_name", "file_id", "record_number", "csv_text"]
    quarantined = (
        loaded.quarantine().withColumn("file_id", restored_file_id()).select(columns)
    )
    expected_sql = f"SELECT {', '.join(columns)} FROM ({REPLAY_QUARANTINE_SQL})"
    assert_matches_sql(quarantined, expected_sql, awkward_site)


def test_header_check_matches_loader_and_quarantine_preserves_raw_text(spark, tmp_path):
    texts = ["\ufeffPostId,Score", '1,"x\ny', '1,"x\\ny', '?"41"', "\ufeff1,2"]
    file_metadata = {"table_name": "Comments", "file_id": 1}
    records = [
        file_metadata | {"record_id": n, "csv_text": text}
        for n, text in enumerate(texts)
    ]
    site = sites.write_site(tmp_path, dump_records=records)
    assert audits.check_dump_headers(spark, site).first().missing_columns == "PostId"
    assert bag(loader.replay_quarantine(spark, site)) == bag(
        ("Comments", 1, n, texts[n], "missing_column", False) for n in range(1, 5)
    )


def test_short_record_recovery_is_atomic_and_idempotent(
    spark, export, output, monkeypatch
):
    loaded = load_export(spark, export, output)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(loader, "run_together", write_then_fail)
        loaded.recover_short_records()
    assert_fully_loaded(loaded)
    for _ in range(2):
        loaded.recover_short_records()
        recovered = (
            loaded.table("posts").where("id = 14").select("title", "post_type_id")
        )
        assert collect_rows(recovered) == [("short", None)]
        assert bag(loaded.quarantine().select("record_number")) == bag([(2,), (1,)])


def test_report_rerun_reuses_tables_and_overwrites_results(
    spark, export, output, caplog
):
    caplog.set_level("INFO", "threadlens")
    first_run = run_report(spark, export, output)
    assert bag(first_run["top_users_by_question_views"]) == bag(
        [(2, "Bo", 9), (1, "Ann\r\nB", 7)]
    )
    assert "leaves out 2 records of posts: null or repeated id" in caplog.text
    assert "no loadable file of Votes" in caplog.text
    table_paths = list_paths(f"{output}/tables")
    second_run = run_report(spark, export, output, ReportSettings(top_users=1))
    assert collect_rows(second_run["top_users_by_question_views"]) == [(2, "Bo", 9)]
    assert list_paths(f"{output}/tables") == table_paths
    output_dirs = {path.name for path in Path(output).iterdir()}
    assert output_dirs == {*second_run, "tables", "left_out", "history"}
    for name, result in second_run.items():
        published = spark.read.parquet(f"{output}/{name}")
        expected = report.to_published_result(name, result)
        assert (published.dtypes, bag(published)) == (expected.dtypes, bag(expected))
    assert (
        "post_id"
        not in spark.read.parquet(f"{output}/top_questions_by_comment_score").columns
    )


def test_failed_report_validation_keeps_previous_results(
    spark, export, output, monkeypatch
):
    settings = ReportSettings(top_users=1, periods=Periods(during=(2020,), after=()))
    run_report(spark, export, output, settings, check=True)
    original_rank = report.rank_users_by_question_views
    monkeypatch.setattr(
        report, "rank_users_by_question_views", lambda *args: original_rank(*args[:2])
    )
    with pytest.raises(
        ReportMismatchError, match='question_views differs: only actual: {"id":1'
    ):
        run_report(spark, export, output, settings, check=True)
    assert collect_rows(
        spark.read.parquet(f"{output}/top_users_by_question_views")
    ) == [(2, "Bo", 9)]


@pytest.mark.parametrize("order", list(permutations(range(3))), ids=str)
def test_merging_update_batches_is_order_independent(spark, output, order):
    early = datetime(2023, 7, 1)
    late = datetime(2023, 8, 1)
    batches = [
        [(1, 1, early, False, "revived too late"), (2, 2, late, None, "loses the tie")],
        [
            (3, 1, late, True, None),
            (4, 2, late, False, None),
            (5, 9, None, False, "new"),
        ],
        [(6, 2, None, True, "undated"), (7, 8, late, True, "never existed")],
    ]
    store = PostStore(spark, output)
    store.start(table(spark, "posts", "id title", (1, "one"), (2, "two"), (3, "three")))
    columns = "update_id post_id changed_at is_deleted title"
    for batch_id, batch_index in enumerate([*order, order[0]]):
        store.merge(
            str(batch_id), table(spark, "post_updates", columns, *batches[batch_index])
        )
    assert bag(store.read().select("id", "title")) == bag(
        [(2, None), (3, "three"), (9, "new")]
    )


def test_replayed_vote_export_is_not_double_counted(spark, output):
    vote = (1, 3, datetime(2020, 1, 1))
    votes = table(spark, "votes", "post_id vote_type_id creation_date", vote, vote)
    for export_name in ["january", "february", "january"]:
        PeriodVoteStore(spark, output).merge(export_name, votes)
    assert collect_rows(PeriodVoteStore(spark, output).read()) == [(1, 0, 4, 0, 4)]
