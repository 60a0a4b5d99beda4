"""Small synthetic documents and vectors for tests, plus brute-force reference helpers."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

# Column names that the operators use internally.
_INTERNAL_NAMES = """block copies count digest key kind list part pivot position rank row score
    shares size speaker target vector weight word n_shingles component_id _salt""".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in _INTERNAL_NAMES if name not in df.columns}
    )


def generate_prose(
    rng: random.Random, n_words: int, syllables: str = "ba do ki lu me no ra su"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    syllable_pool, sentences = syllables.split(), []
    while n_words > 0:
        length = min(n_words, rng.randint(4, 12))
        words = (
            "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        n_words -= length
    return " ".join(sentences)


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node id in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
