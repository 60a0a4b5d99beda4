"""Test that the LDA topic model matches MLlib while avoiding costly per-document inference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tests.support import bag, table
from threadlens.models import lda, topics


@pytest.mark.parametrize(
    "lengths", [[0, 1, 2, 5, 9, 40] * 30, [3]], ids=["many", "one"]
)
def test_weights_and_dominant_topics_match_mllib(spark, lengths):
    rng = random.Random(0)
    vectors = [
        Vectors.sparse(50, dict.fromkeys(rng.sample(range(48), n), 1.0))
        for n in lengths
    ]
    df = spark.createDataFrame(list(enumerate(vectors)), ["id", "features"])
    estimator = LDA(
        k=3,
        maxIter=6,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        seed=0,
    )
    model = estimator.fit(df)
    weights, labelled = lda.fit_and_label(df, estimator)
    np.testing.assert_allclose(weights, model.topicsMatrix().toArray(), rtol=1e-8)
    distributions = model.transform(df).select("id", "topicDistribution").collect()
    expected = [
        (n, int(dist.toArray().argmax()) if lengths[n] else None)
        for n, dist in distributions
    ]
    assert bag(labelled) == bag(expected)


def test_all_iterations_use_batched_inference(spark, monkeypatch):
    mllib_iterations, batched_calls = [], []
    original_fit = LDA._fit
    original_counts = lda._expected_counts
    monkeypatch.setattr(
        LDA,
        "_fit",
        lambda self, df: mllib_iterations.append(self.getMaxIter())
        or original_fit(self, df),
    )
    monkeypatch.setattr(
        lda,
        "_expected_counts",
        lambda *args: batched_calls.append(1) or original_counts(*args),
    )
    bodies = [(1, f"word{n % 20} word{n % 7 + 20}") for n in range(100)]
    posts = table(spark, "posts", "post_type_id body", *bodies)
    assert (
        sum(
            row.questions
            for row in topics.compute_topic_trends(posts, topics=2).collect()
        )
        == 100
    )
    assert (sum(mllib_iterations), sum(batched_calls)) == (0, 30)


def test_padded_blocks_batch_short_documents_and_do_not_split_long_ones():
    docs = [list(range(n % 20)) for n in range(2000)] + [list(range(50_000))]
    blocks = list(lda._iter_padded_blocks(pa.array([[7], *docs]).slice(1), topics=12))
    unpadded = {
        n: row[row >= 0].tolist()
        for doc_indices, ids in blocks
        for n, row in zip(doc_indices, ids)
    }
    assert unpadded == {n: words for n, words in enumerate(docs) if words}
    assert len(blocks) < 10
    assert sum(ids.size for _, ids in blocks) < 2 * sum(map(len, docs))


def test_exp_digamma_matches_known_value_and_recurrence():
    assert lda._exp_digamma(np.ones(1)) == pytest.approx(
        np.exp(-np.euler_gamma), rel=1e-10
    )
    for lower_bound in (0.05, 1):
        x = np.geomspace(lower_bound, 1e9, 1000)
        ratios = lda._exp_digamma(x + 1) / lda._exp_digamma(x)
        np.testing.assert_allclose(ratios, np.exp(1 / x), rtol=1e-10)
