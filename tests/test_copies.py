"""Tests for site cleaning and subject (tag) exports, using a synthetic site."""

import gzip
from datetime import datetime

import pytest

from tests import sites
from tests.support import bag, collect_rows
from threadlens.cli import main
from threadlens.ingest import cleaning, subjects
from threadlens.ingest.loader import load_export
from threadlens.schemas import SITE_TABLES
from threadlens.sources.tables import read_site_tables

SITE = {
    "users": [{"id": n, "display_name": f'"user",\n{n}\\'} for n in (1, 2, 3, 4)],
    "posts": [
        {
            "id": 10,
            "post_type_id": 1,
            "tags": "<Sea><air>",
            "accepted_answer_id": 12,
            "title": "",
        },
        {"id": 11, "post_type_id": 2, "parent_id": 10, "owner_user_id": 9}
        | {"last_editor_user_id": 2},
        {
            "id": 12,
            "post_type_id": 2,
            "parent_id": 11,
            "owner_user_id": 9,
            "tags": "<sea>",
        },
        {
            "id": 13,
            "post_type_id": 1,
            "tags": "< sea>",
            "owner_user_id": 4,
            "parent_id": 11,
        },
    ],
    "comments": [
        {"id": 1, "post_id": 10, "score": 1, "user_id": 1},
        {"id": 1, "post_id": 10, "score": 5, "user_id": 9},
        {"id": 2, "post_id": 12, "score": 3, "user_id": 9},
        {"id": 2, "post_id": 13, "score": None, "user_id": 4},
    ],
    "votes": [
        {"id": 1, "post_id": 11, "user_id": 1, "creation_date": datetime(2017, 10, 15)}
    ]
    * 3
    + [{"id": 2}],
    "badges": [{"id": 1, "user_id": 2, "tag_based": True}] * 2
    + [{"id": 2}, {"user_id": 3}],
}


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return sites.write_site(tmp_path_factory.mktemp("site"), **SITE)


def test_cleaning_keeps_or_quarantines_every_row_and_is_idempotent(
    spark, site, tmp_path
):
    output_dir = str(tmp_path / "clean")
    cleaned = cleaning.clean_site(spark, site, output_dir)
    source_tables = read_site_tables(spark, site)
    assert bag(cleaned.account().filter("outcome <> 'unchanged' OR copies > 1")) == bag(
        [
            ("posts", 10, 1, "mended", None, None),
            ("posts", 11, 1, "mended", None, None),
            ("posts", 12, 1, "orphan", 9, None),
            ("comments", 1, 2, "mended", None, 5),
            ("comments", 2, 2, "orphan", 9, 3),
            ("votes", 1, 3, "unchanged", 1, None),
            ("votes", 2, 1, "orphan", None, None),
            ("badges", 1, 2, "unchanged", 2, None),
            ("badges", 2, 1, "orphan", None, None),
            ("badges", None, 1, "no id", 3, None),
        ]
    )
    expected_repairs = [(10, "accepted_answer_id", 12), (11, "owner_user_id", 9)]
    assert bag(cleaned.mends("posts")) == bag(expected_repairs)
    for name in ("votes", "badges"):
        quarantined_df = cleaned.quarantine(name).drop("reason")
        assert bag(cleaned.table(name)) + bag(quarantined_df) == bag(
            source_tables[name]
        )

    before_rerun = {name: bag(cleaned.table(name)) for name in SITE_TABLES}
    main(["clean", output_dir, output_dir])
    assert {name: bag(cleaned.table(name)) for name in SITE_TABLES} == before_rerun
    assert collect_rows(cleaned.account().select("copies", "outcome").distinct()) == [
        (1, "unchanged")
    ]


def test_tables_that_fail_validation_are_not_published(
    spark, site, tmp_path, monkeypatch
):
    def write_without_cleaning(name, df, _, output_dir):
        cleaning.write_table(df, output_dir, name)

    monkeypatch.setattr(cleaning, "_clean_table", write_without_cleaning)
    expected_error = (
        "1 unknown questions in posts.parent_id; 1 null or repeated ids in votes.id"
    )
    with pytest.raises(cleaning.SiteIntegrityError, match=expected_error):
        cleaning.clean_site(spark, site, str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_subject_export_round_trips_and_rerun_overwrites_it(spark, site, tmp_path):
    export_dir = tmp_path / "export"
    main(["export", site, str(export_dir), "SEA", "air"])
    loaded = load_export(spark, str(export_dir), str(tmp_path / "loaded"))
    expected_filters = {
        "posts": "id IN (10, 11)",
        "comments": "id = 1",
        "votes": "id = 1",
        "users": "id IN (1, 2)",
        "badges": "id = 1",
    }
    for name, df in read_site_tables(spark, site).items():
        assert bag(loaded.table(name).drop("source_file")) == bag(
            df.filter(expected_filters[name])
        )

    assert set(
        subjects.export_subjects(spark, ["rail"], site, str(export_dir)).values()
    ) == {0}
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in export_dir.rglob("*.gz")
    ]
    assert [(content[:5], content.count(b"\n")) for content in file_contents] == [
        (b'"Id",', 1)
    ] * 5


def test_export_with_missing_rows_is_not_published(spark, site, tmp_path, monkeypatch):
    original_write_csv = subjects.write_csv
    monkeypatch.setattr(
        subjects,
        "write_csv",
        lambda df, path: original_write_csv(df.filter("Id <> 11"), path),
    )
    with pytest.raises(
        subjects.IncompleteExportError, match="posts has 2 rows, but its files hold 1"
    ):
        subjects.export_subjects(spark, ["sea"], site, str(tmp_path / "export"))
    assert not (tmp_path / "export").exists()
