"""Shingle counts must be identical whether shuffled directly or through intermediate relays."""

import random
from fractions import Fraction

import pytest

from tests.llm.corpus import documents, generate_prose
from tests.support import collect_rows, collect_stage_metrics
from threadlens.llm import shingles


@pytest.fixture
def ordered(spark, monkeypatch):
    """Provide a function that builds ordered shingle sets in many small blocks.

    The function returns the sets and the maximum number of rows shuffled by any stage.
    """
    monkeypatch.setattr(shingles, "SLICE_BYTES", 4096)

    def build_sets(texts, buckets_without_relays):
        monkeypatch.setattr(shingles, "_BUCKETS_WITHOUT_RELAYS", buckets_without_relays)
        docs_df = documents(spark, texts)
        shingle_sets = []
        stages = collect_stage_metrics(
            spark,
            lambda: shingle_sets.extend(
                collect_rows(
                    shingles.build_ordered_shingle_sets(docs_df, 5, Fraction(3, 4))
                )
            ),
        )
        return sorted(shingle_sets), max(stage.rows_shuffled for stage in stages)

    return build_sets


def test_relays_produce_same_sets_with_fewer_shuffled_rows(ordered):
    rng = random.Random(0)
    passages = [generate_prose(rng, 120) for _ in range(60)]
    sampled_passages = rng.choices(passages, [30] + [1] * 59, k=300)
    texts = [
        f"{passage} {generate_prose(rng, n % 60)}"
        for n, passage in enumerate(sampled_passages)
    ]
    direct_sets, direct_shuffle_rows = ordered([*texts, None, ""], 1000)
    relayed_sets, relayed_shuffle_rows = ordered([*texts, None, ""], 1)
    assert relayed_sets == direct_sets
    assert sum(digest is not None for _, _, digest, *_ in direct_sets) > 100
    assert relayed_shuffle_rows < direct_shuffle_rows / 5


@pytest.mark.parametrize("texts", [[], [None, ""], ["one", "another"]])
def test_relays_handle_input_without_shared_shingles(ordered, texts):
    shingle_sets, _ = ordered(texts, 1)
    assert [row[:3] for row in shingle_sets] == [
        (n, int(bool(t)), None) for n, t in enumerate(texts)
    ]
