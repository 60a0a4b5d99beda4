"""Sequence packing: concatenate documents' token ids and split them into training sequences."""

import os
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from threadlens.llm.arrays import to_binary_array
from threadlens.llm.tasks import (
    Batches,
    slice_batches,
    map_partitions,
    stored,
    sanitize_text,
)
from threadlens.llm.token_ids import ID_BYTES, Encoder

_TOKENS_SCHEMA = "doc_id long, partition int, place long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the stream into fixed-length sequences.

    The first pass encodes each partition and materializes every document's offset within it, so a
    lost task cannot shift the offsets of any other. A cumulative sum of the partition totals makes
    those offsets global, and the second pass splits at multiples of ``sequence_length``. Token ids
    are never shuffled, and only the last sequence can be short.

    Returns one boundary record per piece: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id`` and ``offset`` (both 0-based), and the ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields only the end id, a long text
    spans multiple sequences, and every row is packed, even if its id is duplicated or null.
    """
    if sequence_length < 1:
        raise ValueError("the sequence length must be positive")
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text("utf-8"))
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    tokens = stored(
        map_partitions(
            texts, partial(_encode_partition, encoder, end_id), _TOKENS_SCHEMA
        ),
        "token-ids",
    )

    # Small enough to collect: one row per first-pass task.
    partition_totals = (
        tokens.groupBy("partition").sum("doc_tokens").toArrow().sort_by("partition")
    )
    base_offsets = pa.array(
        [0, *accumulate(partition_totals[1].to_pylist())][:-1], pa.int64()
    )
    partition_offsets = spark.createDataFrame(
        pa.table({"partition": partition_totals[0], "base": base_offsets})
    )
    doc_spans = tokens.join(broadcast(partition_offsets), "partition").selectExpr(
        "doc_id",
        "doc_tokens",
        "ids",
        "base + place AS first",
        "base + place + doc_tokens AS end",
    )
    sequence_ids_expr = (
        f"sequence(first div {sequence_length}, (end - 1) div {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest("first", sequence_start)
    start = piece_start - col("first")
    length = least("end", sequence_start + sequence_length) - piece_start
    ids = substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return doc_spans.withColumn("sequence_id", explode(expr(sequence_ids_expr))).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``boundaries`` of its pieces.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(
        bit_count("n_tokens") > 1, sequence_length - col("n_tokens")
    ).otherwise(0)
    pad_hex = lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(concatenated_ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _encode_partition(encoder: Broadcast, end_id: int, batches: Batches) -> Batches:
    # Disable tokenizer parallelism by default, since Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    token_count = 0
    for batch in slice_batches(batches):
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "partition": np.full(len(batch), partition_id, np.int32),
                "place": token_count + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        token_count += len(ids)
