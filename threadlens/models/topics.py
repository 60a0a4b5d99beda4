"""Discover topics in question text with latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from threadlens.functions.dates import year_text
from threadlens.functions.forum import is_question
from threadlens.functions.text import words
from threadlens.models.lda import fit_and_label
from threadlens.models.vocabulary import HASH_WIDTH, fit_vocabulary
from threadlens.operators.sizing import repartition_small_input
from threadlens.sources.scratch import materialize_and_measure
from threadlens.sources.tables import read_table

_TOP_WORD_COUNT = 8

# Words in more than this fraction of the questions are uninformative, unless there are so few
# topics that a single topic could cover that many questions.
_MAX_DOC_FREQUENCY = 0.15

# Every iteration trains on the full dataset, regardless of its size.
_PASSES = 30


def compute_topic_trends(
    posts: DataFrame, topics: int = 12, hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Count the ``questions`` per year and dominant topic, with their ``share`` of the year.

    Each topic is described by its ``top_words``. Questions without any informative word get a null
    topic, and undated questions get a null year.
    """
    tokenized, num_questions = _materialize_tokens(posts.filter(is_question()))
    max_doc_count = num_questions * max(_MAX_DOC_FREQUENCY, 1.5 / topics)
    vocabulary = fit_vocabulary(tokenized, 2, max_doc_count, hash_width)
    if vocabulary.words:
        labelled = _label_topics(
            vocabulary.mark(tokenized, "features"), vocabulary.words, topics
        )
    else:
        labelled = tokenized.selectExpr(
            "year", "int(NULL) AS topic", "string(NULL) AS top_words"
        )
    share = col("questions") / F.sum("questions").over(Window.partitionBy("year"))
    yearly_counts = labelled.groupBy("year", "topic", "top_words").agg(
        count("*").alias("questions")
    )
    return yearly_counts.withColumn("share", share)


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly topic distribution of the site's questions."""
    return compute_topic_trends(read_table(spark, data_dir, "posts"))


def _materialize_tokens(questions: DataFrame) -> tuple[DataFrame, int]:
    """Materialize each question's ``year`` and ``tokens``, and return them with the row count."""
    texts = repartition_small_input(
        questions.select("creation_date", "title", "body")
    ).select(
        year_text("creation_date").alias("year"), words("title", "body").alias("words")
    )
    remover = StopWordsRemover(inputCol="words", outputCol="tokens", caseSensitive=True)
    tokenized, metrics = materialize_and_measure(
        remover.transform(texts).drop("words"), "question-words", questions=count("*")
    )
    return tokenized, metrics["questions"]


def _label_topics(
    vectorized: DataFrame, vocabulary: list[str], topics: int
) -> DataFrame:
    """Fit LDA and label each question with its dominant ``topic`` and the topic's ``top_words``."""
    # On texts this short, a learned or sparse prior lets the model collapse into a single topic.
    lda = LDA(
        k=topics,
        maxIter=_PASSES,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        seed=0,
    )
    weights, labelled = fit_and_label(vectorized.select("year", "features"), lda)
    descriptions = lit(_describe_topics(weights, vocabulary))
    return labelled.withColumn("top_words", get(descriptions, col("topic")))


def _describe_topics(weights: np.ndarray, vocabulary: list[str]) -> list[str]:
    """Describe each topic by the words that are frequent in it and rare in other topics."""
    word_probs = weights / weights.sum(axis=0)
    relevance = word_probs * np.log(word_probs / word_probs.mean(axis=1, keepdims=True))
    top_indices = np.argsort(-relevance, axis=0)[:_TOP_WORD_COUNT]
    return [" ".join(vocabulary[index] for index in topic) for topic in top_indices.T]
