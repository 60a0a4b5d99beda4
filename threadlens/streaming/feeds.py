"""Run checkpointed streaming queries over a directory of incoming Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from threadlens.operators.sizing import estimated_bytes
from threadlens.session import session_settings, get_shuffle_partitions
from threadlens.sources.folders import literal_path, move_into
from threadlens.sources.scratch import new_scratch_path
from threadlens.sources.stored_table import StoredTable

# Keep unbounded state on disk in RocksDB instead of on the heap, unless the session overrides this.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark rejects some chained stateful operators because a watermark could drop late rows.
# These jobs set no watermark, so the check is safe to disable.
_CHAINED_STATEFUL_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
_PARTITION_BYTES = 32 * 1024**2


@dataclass(frozen=True)
class StreamConfig:
    """The input, output and checkpoint configuration of a streaming job.

    ``partitions`` is the number of state partitions and defaults to the session's shuffle partition
    count. It cannot be changed after the first run.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    batch_bytes: int = 256 * 1024**3
    partitions: int | None = None

    def read(self, schema: StructType) -> DataFrame:
        """Read the input directory as a stream, in micro-batches of up to about ``batch_bytes``."""
        return self._stream(self.input_dir, schema)

    def read_once(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot a static DataFrame on the job's first run and stream its rows exactly once."""
        snapshot = self.table(name, df.schema)
        snapshot.add(name, df)
        return self._stream(literal_path(snapshot.folder_of(name)), df.schema)

    def table(
        self,
        name: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        order: str | None = None,
    ) -> StoredTable:
        """Return the named table in the job's output directory."""
        return StoredTable(
            self.spark, f"{self.output_dir}/{name}", schema, combine, order=order
        )

    def drain(self, writer: DataStreamWriter, small_state: bool = False) -> None:
        """Resume the query from its checkpoint and block until all available input is processed."""
        writer = writer.option("checkpointLocation", f"{self.output_dir}/progress")
        defaults = {} if small_state else _ROCKSDB_STATE_CONF
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with session_settings(self.spark, settings | _CHAINED_STATEFUL_CONF):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[str, DataFrame], None],
    ) -> None:
        """Process all available input, calling ``write_batch`` with each batch's label and rows.

        After a failure, the last batch is retried with the same label. Stored tables skip labels
        they have already written, which makes the retry idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Force evaluation so that state is committed even when the write is skipped.
            batch_df.persist().write.format("noop").mode("append").save()
            try:
                write_batch(f"batch-{batch_id}", batch_df)
            finally:
                batch_df.unpersist()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        self.drain(writer, small_state=output_mode == "complete")

    def _stream(self, path: str, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        return reader.parquet(path, recursiveFileLookup=True)


def replay(
    df: DataFrame, update_fn: Callable[[StreamConfig], DataFrame], num_batches: int = 3
) -> DataFrame:
    """Replay a static DataFrame through a streaming job and return the job's final result.

    Rows are randomly assigned to batches, regardless of event time. The job processes the first
    batch, stops, and restarts from its checkpoint once the remaining batches have arrived.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    batched_df = df.withColumn("batch", floor(rand(seed=0) * num_batches))
    batched_df.write.partitionBy("batch").parquet(staging_dir)
    # Allow 25% headroom so that a slightly larger than average batch is not split.
    avg_bytes = (
        estimated_bytes(spark.read.schema(batched_df.schema).parquet(staging_dir))
        / num_batches
    )
    batch_bytes = min(int(1.25 * avg_bytes) + 1, StreamConfig.batch_bytes)
    max_partitions = (
        spark.sparkContext.defaultParallelism
        + int(avg_bytes * num_batches) // _PARTITION_BYTES
    )
    partitions = min(get_shuffle_partitions(spark), max_partitions)
    feed = StreamConfig(
        spark, f"{scratch_dir}/input", f"{scratch_dir}/output", batch_bytes, partitions
    )
    for batch_ids in ([0], range(1, num_batches)):
        for batch_id in batch_ids:
            move_into(spark, f"{staging_dir}/batch={batch_id}", feed.input_dir)
        result = update_fn(feed)
    return result
