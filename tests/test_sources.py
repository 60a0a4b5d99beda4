import gzip
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests import sites
from tests.support import bag, collect_rows, table
from threadlens.operators.groups import sum_by
from threadlens.schemas import schema_of
from threadlens.sources import scratch
from threadlens.sources.csv_files import read_csv, write_csv
from threadlens.sources.stored_table import StoredTable


def write_gzip(path, text):
    path.write_bytes(gzip.compress(text.encode()))
    return str(path)


def test_csv_round_trip_preserves_strings_except_null_marker(spark, tmp_path):
    # Synthetic strings that CSV readers tend to corrupt.
    edge_cases = [
        "\r",
        "\n",
        "\r\n",
        '\\"',
        '""',
        '","',
        "#",
        "\x00",
        "\ufeff",
        "\x85",
        "x" * 300_000,
    ]
    texts = [None, *sites.TEXTS, *edge_cases]
    timestamp = datetime(2017, 10, 15, 0, 0, 0, 1)
    rows = [(text, i, timestamp, i % 2 == 0) for i, text in enumerate(texts)]
    badges_df = table(spark, "badges", "name id date tag_based", *rows)
    source_df = badges_df.select("name", "id", "date", "tag_based")
    write_csv(source_df, str(tmp_path / "out"), records_per_file=3)
    assert len(list((tmp_path / "out").glob("*.csv.gz"))) >= len(rows) / 3
    expected = [(None if text == "NA" else text, *rest) for text, *rest in rows]
    assert bag(read_csv(spark, str(tmp_path / "out"), source_df.schema)) == bag(
        expected
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = write_gzip(
        tmp_path / "a.csv.gz", 'extra,name,id\nx,,1\nx,"",\nx,NA,junk\nx,"a\\",4\n'
    )
    df = read_csv(spark, path, schema_of("badges", "id", "name"))
    assert collect_rows(df) == [(1, ""), (None, ""), (None, None), (4, "a\\")]
    with pytest.raises(ValueError, match="missing columns: date"):
        read_csv(spark, path, schema_of("badges", "id", "date"))


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    text = "flag,whole,a.b,word,blank\nT,+1,1,1,\nfalse,NA,.5e1,x,NA\n"
    df = read_csv(spark, write_gzip(tmp_path / "a.csv.gz", text))
    assert [dtype for _, dtype in df.dtypes] == [
        "boolean",
        "bigint",
        "double",
        "string",
        "boolean",
    ]
    assert collect_rows(df) == [
        (True, 1, 1.0, "1", None),
        (False, None, 5.0, "x", None),
    ]


def test_csv_rejects_mismatched_headers(spark, tmp_path):
    write_gzip(tmp_path / "a.csv.gz", "id,name\n1,a\n")
    write_gzip(tmp_path / "b.csv.gz", "name,id\nb,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), schema_of("badges", "id", "name")).collect()


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "odd [name]"), "id long")


def test_new_stored_table_is_empty(stored):
    assert stored.read().dtypes == [("id", "bigint")]
    assert collect_rows(stored.read()) == []


def test_add_is_idempotent_per_label(spark, stored):
    stored.add("a", spark.range(1))
    stored.add("b", spark.range(1, 2))
    stored.add("a", spark.range(50))
    assert bag(stored.read()) == bag([(0,), (1,)])
    assert collect_rows(stored.written(["b"])) == [(1,)]


def test_replace_preserves_earlier_snapshots_and_committed_labels(spark, stored):
    stored.add("a", spark.range(1))
    snapshot_df = stored.read()
    stored.replace("b", spark.range(5, 6))
    stored.add("a", spark.range(1))
    assert (collect_rows(snapshot_df), collect_rows(stored.read())) == ([(0,)], [(5,)])


def test_failed_write_is_not_committed_and_can_be_retried(spark, stored):
    stored.add("a", spark.range(1))
    failing_df = spark.range(8).select(
        expr("if(id = 7, raise_error('lost'), id) AS id")
    )
    with pytest.raises(PySparkException, match="lost"):
        stored.replace("b", failing_df)
    assert collect_rows(stored.read()) == [(0,)]
    stored.replace("b", spark.range(8))
    assert stored.read().count() == 8


def test_compaction_aggregates_accumulated_writes(spark, tmp_path):
    totals_table = StoredTable(
        spark, str(tmp_path), "id long, n long", lambda df: sum_by(df, "id"), 2
    )
    for label in "abcde":
        totals_table.add(label, spark.sql("SELECT 1L AS id, 1L AS n"))
    assert collect_rows(totals_table.read()) == [(1, 5)]
    assert totals_table.written().count() <= 2


def test_compaction_bounds_directory_count_and_write_amplification(spark, tmp_path):
    sorted_table = StoredTable(spark, str(tmp_path), "id long", max_parts=3, order="id")
    for i in range(11):
        sorted_table.add(str(i), spark.range(i, i + 1))
    assert bag(sorted_table.read()) == bag(spark.range(11))
    assert sorted_table.labels() == set(map(str, range(11)))
    assert (
        len({path.rpartition("/")[0] for path in sorted_table.read().inputFiles()}) == 3
    )
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        == 11 + 2 * 9
    )


def test_add_rejects_path_traversal_in_label(spark, stored):
    with pytest.raises(ValueError, match="label"):
        stored.add("../elsewhere", spark.range(1))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_cluster_requires_configured_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_checkpoint_dir(mock_spark)
    mock_spark.conf[scratch.CHECKPOINT_DIR_CONF] = "hdfs:///shared"
    assert scratch.new_scratch_path(mock_spark, "numbers").startswith("hdfs:///shared/")
