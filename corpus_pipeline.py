"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the input schema. The
filters evaluate each row on its full text only, repeated rows are then treated as duplicates, and
empty input produces empty output.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens.llm import queries
from threadlens.llm.jaccard import near_duplicate_groups, deduplicate_by_group
from threadlens.llm.language import UNDETERMINED, identify_languages
from threadlens.llm.mixing import replicate_documents
from threadlens.llm.quality import score_quality
from threadlens.llm.tasks import stored

logger = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those rejected by a classifier trained on the labels table.

    Filtering is skipped unless the training data has both positive and negative examples.
    """
    model = queries.train_quality_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    if not model.has_seen_both_labels:
        logger.warning(
            "quality is not filtered: it takes documents labelled both good and bad"
        )
        return docs
    scored = score_quality(docs, model, with_rows=True)
    return scored.filter(col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose language prediction has low confidence.

    Filtering is skipped if no document has a language label to train on.
    """
    model = queries.train_language_model(docs)
    if model.languages == (UNDETERMINED,):
        logger.warning(
            "languages are not filtered: no document to learn from names its own"
        )
        return docs
    scored = identify_languages(docs, model, with_rows=True)
    return scored.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group; deduplicate null-id rows by text."""
    return deduplicate_by_group(docs, near_duplicate_groups(docs))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each document zero to three times to match the target source weights."""
    return replicate_documents(docs, queries.plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their token ids."""
    return queries.pack_with_checksums(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
