"""Vectorize tokens with feature hashing, so the vocabulary never has to be truncated.

Every token is hashed to one of a fixed number of slots, which bounds the model size. Tokens that
collide in a slot share a weight.
"""

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

HASH_WIDTH = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """The hash slots in use. ``words`` holds each slot's top token by document frequency."""

    words: list[str]
    width: int
    marker: CountVectorizerModel

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a binary feature vector that encodes the hash slots of each row's ``tokens``."""
        slots = transform("tokens", lambda token: _slot(token, self.width))
        vectorized = self.marker.transform(df.withColumn("_slots", slots))
        return vectorized.withColumnRenamed("_marks", output_col).drop("_slots")


def fit_vocabulary(
    df: DataFrame, min_doc_count: float, max_doc_count: float, width: int = HASH_WIDTH
) -> Vocabulary:
    """Build a hashed vocabulary from the ``tokens`` whose document count is within the bounds.

    At most ``width`` rows are collected to the driver, and their order is deterministic.
    """
    tokens = df.select(explode(array_distinct("tokens")).alias("token"))
    eligible = (
        tokens.groupBy("token")
        .count()
        .filter(col("count").between(min_doc_count, max_doc_count))
    )
    top_token = F.min(struct((-col("count")).alias("rarity"), "token")).alias("leader")
    slots = eligible.groupBy(_slot(col("token"), width).alias("slot")).agg(top_token)
    used_slots = sorted(slots.select("leader.*", "slot").collect())
    # MLlib rejects an empty vocabulary, so fall back to a placeholder slot that never occurs.
    slot_ids = [row.slot for row in used_slots] or [""]
    vectorizer = CountVectorizerModel.from_vocabulary(
        slot_ids, "_slots", "_marks", binary=True
    )
    return Vocabulary([row.token for row in used_slots], width, vectorizer)


def _slot(token: Column, width: int) -> Column:
    return pmod(xxhash64(token), lit(width)).cast("string")
