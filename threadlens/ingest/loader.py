"""Load an export folder into typed tables, ingesting each file exactly once."""

import uuid
from collections.abc import Collection, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    col,
    concat,
    count,
    expr,
    floor,
    format_string,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from threadlens.ingest.files import (
    record_offset,
    list_files,
    unescape_record,
    read_records,
    restore_files,
    restored_file_id,
)
from threadlens.ingest.records import (
    FILE_KEY,
    LOADED,
    MALFORMED,
    classify_records,
    describe_headers,
    split_records,
    to_typed_rows,
)
from threadlens.operators.columns import union_by_name
from threadlens.operators.running import compute_running_totals
from threadlens.schemas import REQUIRED_COLUMNS, SITE_TABLES, export_name, schema_of
from threadlens.session import run_together
from threadlens.sources.scratch import materialize, new_scratch_path
from threadlens.sources.stored_table import StoredTable
from threadlens.sources.tables import read_table

_MANIFEST_SCHEMA = (
    "table_name string, source_file string, status string, missing_columns string"
)
_QUARANTINE_SCHEMA = (
    "table_name string, source_file string, record_number long, outcome string, reason string, "
    "csv_text string, column_count int, positions array<long>"
)
_RECORD_KEY = ["source_file", "record_number"]
_LINES_PER_CHUNK = 2**20


class LoadedExport:
    """The five typed tables of an export, with its quarantine table and file manifest.

    Files are loaded in batches, and a batch's rows become visible only once the batch is committed
    to the manifest. Partial writes from an interrupted load are therefore never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._manifest = StoredTable(spark, f"{folder}/files", _MANIFEST_SCHEMA)
        self._quarantine = StoredTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )
        recovered_schema = "source_file string, record_number long"
        self._recovered = StoredTable(spark, f"{folder}/recovered", recovered_schema)
        self._tables = {}
        for name in SITE_TABLES:
            schema = schema_of(name).add("source_file", "string")
            self._tables[name] = StoredTable(spark, f"{folder}/{name}", schema)

    def files(self) -> DataFrame:
        """Return all processed files: ``loaded``, or ``refused`` due to ``missing_columns``."""
        return self._manifest.read()

    def table(self, name: str) -> DataFrame:
        """Return the committed rows of a typed table, each with its ``source_file``."""
        return self._tables[name].written(self._manifest.labels())

    def refusals(self) -> DataFrame:
        """Return every rejected record and whether it has since been ``recovered``."""
        batch_ids = self._manifest.labels()
        recovered = self._recovered.written(batch_ids).withColumn(
            "recovered", lit(True)
        )
        return (
            self._quarantine.written(batch_ids)
            .join(recovered, _RECORD_KEY, "left")
            .fillna(False)
        )

    def quarantine(self) -> DataFrame:
        """Return the records still in quarantine, each with its ``reason`` and original text.

        ``record_number`` is the record's 1-based position among the data records of its file.
        """
        return self.refusals().filter("NOT recovered").drop("recovered")

    def outcomes(self) -> DataFrame:
        """Return the ``table_name``, ``source_file`` and ``outcome`` of every stored record."""
        loaded = (
            self.table(name).selectExpr(
                f"'{export_name(name)}' AS table_name",
                "source_file",
                f"'{LOADED}' AS outcome",
            )
            for name in SITE_TABLES
        )
        return union_by_name(
            [*loaded, self.quarantine().select("table_name", "source_file", "outcome")]
        )

    def summary(self) -> DataFrame:
        """Count the stored ``records`` per table and outcome."""
        return (
            self.outcomes()
            .groupBy("table_name", "outcome")
            .agg(count("*").alias("records"))
        )

    def add_files(self, files: Sequence[Row]) -> None:
        """Load one batch of listed files."""
        records = materialize(
            split_records(read_records(self._spark, files)), "export-records"
        )
        files_df = self._spark.createDataFrame(
            pa.Table.from_pylist([f.asDict() for f in files])
        )
        # Small enough to broadcast: one row per file in the batch.
        header_ids = broadcast(
            records.groupBy(*FILE_KEY).agg(F.min("record_id").alias("record_id"))
        )
        header_records = records.join(header_ids, [*FILE_KEY, "record_id"])
        header_info = describe_headers(
            files_df.drop("path").join(header_records, [*FILE_KEY], "left")
        )
        headers = materialize(
            header_info.withColumnRenamed("lines", "header_lines"), "headers"
        )
        classified = classify_records(records, headers)
        status = (
            when(col("missing_columns") == "", LOADED)
            .otherwise("refused")
            .alias("status")
        )
        self._commit(
            classified,
            {file.table_name for file in files},
            (self._quarantine, _get_rejected_records(classified)),
            headers.select("table_name", "source_file", status, "missing_columns"),
        )

    def recover_short_records(self) -> None:
        """Move quarantined records that are only missing trailing fields to their typed tables.

        Missing fields are padded with empty strings. Only the quarantine is read, and the move is
        committed atomically like a batch of files, so it is safe to interrupt and retry.
        """
        malformed = self.quarantine().filter(
            f"outcome = '{MALFORMED}' AND csv_text <> ''"
        )
        missing_count = col("column_count") - size("fields")
        short_records = split_records(malformed).filter(
            col("valid") & (missing_count > 0)
        )
        padded_fields = concat("fields", array_repeat(lit(""), missing_count))
        padded_records = short_records.withColumns(
            {"fields": padded_fields, "outcome": lit(LOADED)}
        )
        recovered = materialize(padded_records, "recovered-records")
        if tables := {
            name for (name,) in recovered.select("table_name").distinct().collect()
        }:
            audit_write = self._recovered, recovered.select(_RECORD_KEY)
            self._commit(recovered, tables, audit_write, self.files().limit(0))

    def _commit(
        self,
        classified: DataFrame,
        tables: Collection[str],
        audit_write: tuple[StoredTable, DataFrame],
        manifest_entries: DataFrame,
    ) -> None:
        """Write a batch's typed rows and audit rows, then commit the batch to the manifest."""
        batch_id, (audit_table, audit_rows) = uuid.uuid4().hex, audit_write

        def write_typed_rows(name: str) -> None:
            self._tables[name].add(
                batch_id, to_typed_rows(classified, name, "source_file")
            )

        run_together(
            self._spark,
            partial(audit_table.add, batch_id, audit_rows),
            *(
                partial(write_typed_rows, name)
                for name in SITE_TABLES
                if export_name(name) in tables
            ),
        )
        self._manifest.add(batch_id, manifest_entries)


def load_export(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    files_per_batch: int = 20_000,
    stop_after: int | None = None,
) -> LoadedExport:
    """Incrementally load an export into ``output_dir``, without reopening processed files.

    ``stop_after`` limits this run to that many files, leaving the rest for the next run.
    """
    loaded = LoadedExport(spark, output_dir)
    pending_files = list_files(spark, export_dir).join(
        loaded.files(), "source_file", "anti"
    )
    # Safe to collect: one row per file, like the listing Spark itself keeps for the scan.
    files = pending_files.toArrow().sort_by("source_file")[:stop_after]
    for start in range(0, len(files), files_per_batch):
        loaded.add_files(
            [Row(**file) for file in files.slice(start, files_per_batch).to_pylist()]
        )
    return loaded


def load_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived export as files, load them, and count records per table and outcome."""
    export_dir = restore_files(read_table(spark, data_dir, "dump_records"))
    return load_export(spark, export_dir, new_scratch_path(spark, "loaded")).summary()


def load_posts_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived export's posts from gzipped files and select the report's columns."""
    records = read_table(spark, data_dir, "dump_records")
    export_dir = restore_files(
        records.filter(col("table_name") == export_name("posts"))
    )
    loaded = load_export(spark, export_dir, new_scratch_path(spark, "loaded"))
    return loaded.table("posts").select(*REQUIRED_COLUMNS["posts"])


def resume_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half the archived export, resume, and return each file's status and loaded count."""
    export_dir = restore_files(read_table(spark, data_dir, "dump_records"))
    output_dir = new_scratch_path(spark, "loaded")
    half_file_count = list_files(spark, export_dir).count() // 2
    load_export(spark, export_dir, output_dir, stop_after=half_file_count)
    loaded = load_export(spark, export_dir, output_dir)
    counts = (
        loaded.outcomes()
        .filter(col("outcome") == LOADED)
        .groupBy("source_file")
        .count()
    )
    return (
        loaded.files()
        .join(counts, "source_file", "left")
        .fillna(0)
        .groupBy("table_name", restored_file_id().alias("file_id"), "status")
        .agg(F.sum("count").alias("loaded_records"))
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived export, recover short records, and report every rejected record."""
    export_dir = restore_files(read_table(spark, data_dir, "dump_records"))
    loaded = load_export(spark, export_dir, new_scratch_path(spark, "loaded"))
    loaded.recover_short_records()
    return loaded.refusals().select(
        "table_name",
        restored_file_id().alias("file_id"),
        "record_number",
        "csv_text",
        col("outcome").alias("reason"),
        "recovered",
    )


def _get_rejected_records(classified: DataFrame) -> DataFrame:
    mismatch_reason = format_string(
        "%d fields under a header of %d", size("fields"), "column_count"
    )
    reason = (
        when(
            col("missing_columns") != "",
            concat(lit("header lacks "), "missing_columns"),
        )
        .when(col("valid"), mismatch_reason)
        .otherwise("invalid CSV")
    )
    text = unescape_record(array_join("fields", ",")).alias("csv_text")
    rejection = struct(
        "outcome", reason.alias("reason"), text, "column_count", "positions"
    )
    is_rejected = col("outcome") != LOADED
    # Record number = line number minus the extra lines of preceding multiline records.
    rejected_or_multiline = classified.filter(is_rejected | (col("lines") > 1)).select(
        "table_name",
        "source_file",
        expr("record_id - header_id - header_lines + 1 AS line"),
        "lines",
        when(is_rejected, rejection).alias("refusal"),
    )
    chunk_id = floor(col("line") / _LINES_PER_CHUNK)
    extra_lines = {"further": col("lines") - 1}
    with_totals = compute_running_totals(
        rejected_or_multiline,
        ["source_file"],
        "line",
        chunk_id,
        sums_before=extra_lines,
    )
    record_number = record_offset() + col("line") - col("further")
    return with_totals.filter(isnotnull("refusal")).select(
        "table_name", "source_file", record_number.alias("record_number"), "refusal.*"
    )
