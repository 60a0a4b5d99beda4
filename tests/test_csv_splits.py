"""Tests that reading a large CSV file in splits matches a single-task read. All data is synthetic."""

import gzip
import random

import pytest

from tests import sites
from tests.support import bag, collect_stage_metrics
from threadlens.schemas import schema_of
from threadlens.session import session_settings
from threadlens.sources import csv_splits
from threadlens.sources.csv_files import read_csv
from threadlens.sources.csv_splits import read_in_splits

SCHEMA = schema_of("posts", "id", "title", "body")
# Includes fields that look like complete records and one that spans several splits.
TEXTS = [
    *sites.TEXTS,
    "\n",
    '"\n"',
    '\n7,"a","b"\n',
    "\n8,c,d\n",
    '""\n\n',
    "line\n" * 900,
]


def records(count, seed=0):
    rng = random.Random(seed)

    def random_field():
        text = rng.choices(TEXTS, [20] * (len(TEXTS) - 1) + [1])[0]
        is_unquoted = not set(text) & set('",\r\n') and rng.random() < 0.5
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    return [f"{row_id},{random_field()},{random_field()}" for row_id in range(count)]


def write(path, lines, end="\n", start=""):
    path.write_bytes((start + end.join(["id,title,body", *lines])).encode())
    return str(path)


def test_single_file_is_read_in_parallel_with_minimal_shuffle(spark, tmp_path):
    path = write(tmp_path / "posts.csv", records(3000))
    split_results = []
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        stages = collect_stage_metrics(
            spark,
            lambda: split_results.append(bag(read_csv(spark, path, SCHEMA, 4096))),
        )
    assert split_results == [bag(read_csv(spark, path, SCHEMA))]
    assert split_results[0].total() == 3000
    assert max(stage.tasks for stage in stages) > 20
    assert sum(stage.rows_shuffled for stage in stages) < 300


def test_edge_case_and_unsplittable_files_match_unsplit_read(spark, tmp_path):
    ragged_lines = ["", "1", "2,a,b,surplus", "", *records(40, 1), ""]
    splittable_by_path = {
        write(tmp_path / "odd name %20.csv", ragged_lines, start="﻿"): True,
        write(
            tmp_path / "returns.csv", [*records(60, 2), '9,a,"b\r\nc"', ""], end="\r\n"
        ): True,
        write(
            tmp_path / "stray.csv", ['1,5" disk,x', *records(60, 3), '2,3" disk,y']
        ): True,
        write(tmp_path / "after_a_quote.csv", [*records(60, 5), '1,"a"b,c']): False,
        write(tmp_path / "unclosed.csv", [*records(60, 4), '1,a,"never closed']): False,
    }
    write(tmp_path / "small.csv", ["1,a,b"])
    (tmp_path / "zipped.csv.gz").write_bytes(
        gzip.compress((tmp_path / "stray.csv").read_bytes())
    )
    input_dir = str(tmp_path)
    assert bag(read_csv(spark, input_dir, SCHEMA, 512)) == bag(
        read_csv(spark, input_dir, SCHEMA)
    )

    splittable_by_uri = {
        (tmp_path / path).as_uri(): is_splittable
        for path, is_splittable in splittable_by_path.items()
    }
    _, unsplit_uris = read_in_splits(spark, list(splittable_by_uri), SCHEMA.names)
    assert unsplit_uris == [
        uri for uri, is_splittable in splittable_by_uri.items() if not is_splittable
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quotes_in_unquoted_fields_do_not_prevent_splitting(spark, tmp_path, end):
    rng = random.Random(6)
    fields = [
        '5" disk',
        'a""b',
        ' "x"',
        'c"',
        'd"""',
        "",
        '""',
        "e",
        f'"{end}"',
        f'",{end},"',
    ]
    fields += [
        f'"f""{end}""g"',
        f'"{end}1,5"" disk,x{end}"',
        '"' + f"line{end}" * 99 + '"',
    ]
    lines = [
        ",".join([str(n), *rng.choices(fields, [30] * 12 + [1], k=2)])
        for n in range(500)
    ]
    path = write(tmp_path / "posts.csv", lines, end)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        split_df = read_csv(spark, path, SCHEMA, 400)
    assert not any(file.endswith(".csv") for file in split_df.inputFiles())
    assert bag(split_df) == bag(read_csv(spark, path, SCHEMA))


def patch_conf_between_passes(spark, monkeypatch, key, value):
    original_materialize = csv_splits.materialize_and_measure

    def materialize_and_set_conf(*args, **kwargs):
        result = original_materialize(*args, **kwargs)
        spark.conf.set(key, value)
        return result

    monkeypatch.setattr(csv_splits, "materialize_and_measure", materialize_and_set_conf)


def test_no_records_are_lost_when_cluster_scales_down_between_passes(
    spark, tmp_path, monkeypatch
):
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    path = write(tmp_path / "posts.csv", records(900))
    split_bytes = (tmp_path / "posts.csv").stat().st_size // 2
    patch_conf_between_passes(spark, monkeypatch, parallelism_key, "6")
    with session_settings(
        spark, {parallelism_key: "8", "spark.sql.files.openCostInBytes": "1"}
    ):
        split_df = read_csv(spark, path, SCHEMA, split_bytes)
    assert not any(file.endswith(".csv") for file in split_df.inputFiles())
    assert bag(split_df) == bag(read_csv(spark, path, SCHEMA))


def test_read_fails_when_splits_change_between_passes(spark, tmp_path, monkeypatch):
    patch_conf_between_passes(
        spark, monkeypatch, "spark.sql.files.maxPartitionBytes", "1500"
    )
    with pytest.raises(RuntimeError, match="2001 lines were surveyed"):
        read_csv(spark, write(tmp_path / "posts.csv", ["1,a,b"] * 2000), SCHEMA, 4000)


def test_split_file_with_mismatched_header_is_rejected(spark, tmp_path):
    write(tmp_path / "a.csv", ["1,a,b"] * 300)
    (tmp_path / "b.csv").write_text("title,id,body\n" + "a,1,b\n" * 200)
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), SCHEMA, 1000).collect()
