"""Queries that run each operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from threadlens.llm.chat import rotate_perspectives
from threadlens.llm.grid_join import find_near_duplicate_vectors
from threadlens.llm.jaccard import near_duplicate_groups
from threadlens.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from threadlens.llm.main_text import extract_main_text
from threadlens.llm.manifest import build_manifest
from threadlens.llm.mixing import (
    compute_document_stats,
    mix_sources,
    assign_cyclic_weights,
)
from threadlens.llm.neighbours import find_nearest_neighbours
from threadlens.llm.packing import pack_documents
from threadlens.llm.quality import QualityModel, fit_quality_model, score_quality
from threadlens.llm.repeats import remove_repeated_substrings
from threadlens.llm.spelling import extract_spellings, group_variants
from threadlens.llm.toxicity import score_toxicity
from threadlens.llm.vector_index import build_index

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 20
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(0, of=5)
    train_labels = labels.filter(~is_held_out).selectExpr("doc_id", "toxic AS label")
    return _with_prediction(
        score_toxicity(docs, train_labels), is_held_out, TOXICITY_THRESHOLD
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "lang_pred", "score"
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a masked training sample of each conversation from each participant's perspective."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings linked by cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(docs, train_quality_model(docs, labels))
    return _with_prediction(scores, _in_fold(2, of=4), QUALITY_THRESHOLD)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(build_index(embeddings), queries)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 5, 2, 1."""
    mix = plan_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in packed 2,048-token sequences."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicated 200-byte substrings removed."""
    return remove_repeated_substrings(read_corpus_table(spark, data_dir, "documents"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication stats and a checksum of the remaining text."""
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return texts_without_repeats(spark, data_dir).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the most frequent spelling reachable by single edits."""
    return group_variants(
        extract_spellings(read_corpus_table(spark, data_dir, "documents"))
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Merkle root of the documents and an inclusion proof for each one."""
    return build_manifest(read_corpus_table(spark, data_dir, "documents"))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the three quarters of the documents that are not held out."""
    return fit_language_model(docs.filter(~_in_fold(2, of=4)))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the three quarters of the ``quality`` labels that are not held out."""
    train_labels = labels.filter(~_in_fold(2, of=4)).selectExpr(
        "doc_id", "quality AS label"
    )
    return fit_quality_model(docs, train_labels)


def plan_mix(docs: DataFrame) -> DataFrame:
    """Allocate the total corpus size across sources, favouring plain prose within each source."""
    doc_stats = compute_document_stats(docs)
    return mix_sources(doc_stats, assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack with the byte-level tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer_path, END_ID).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _with_prediction(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
