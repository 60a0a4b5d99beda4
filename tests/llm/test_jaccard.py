import random
import re
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    reference_component_ids,
    with_clashing_columns,
)
from tests.support import bag, collect_total_metrics, collect_rows
from threadlens.llm import jaccard, queries
from threadlens.llm.arrays import mix
from threadlens.llm.components import connected_components
from threadlens.llm.jaccard import near_duplicate_groups
from threadlens.llm.shingles import shingle_sets
from threadlens.llm.signatures import prefix_signatures


def get_shingles(text, width=5):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(rows, width=5, threshold=Fraction(3, 4)):
    sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(sets.items(), 2)
        if (overlap := len(shingles_a & shingles_b))
        and overlap >= threshold * (len(shingles_a) + len(shingles_b) - overlap)
    ]
    component_ids = reference_component_ids(sets, edges)
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets]


def generate_near_duplicates(seed):
    """Generate clusters of copies with varying numbers of edits; some texts share a passage."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage, texts = rng.choices(vocabulary, k=30), []
    for length, n_copies in ((3, 4), (8, 10), (25, 30), (60, 120), (90, 20), (400, 12)):
        cluster = [rng.choices(vocabulary, k=length) + passage * (length % 20 == 5)]
        for _ in range(n_copies):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + length // 25)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = rng.choices(vocabulary[:3])
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += [" ".join(passage + rng.choices(vocabulary, k=n % 14)) for n in range(40)]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.text("abAB \t\n\r\x0b\x00éÉ\xa0", max_size=40), max_size=5),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_hashed_shingle_overlaps_match_word_shingle_overlaps(texts, width):
    hashes, text_indices = shingle_sets(pa.array(texts, pa.string()), width)
    actual = [Counter(hashes[text_indices == i].tolist()) for i in range(len(texts))]
    expected = [get_shingles(text, width) for text in texts]
    overlaps = [(a & b).total() for a in actual for b in actual]
    assert overlaps == [len(a & b) for a in expected for b in expected]


@pytest.mark.parametrize("threshold", [Fraction(n, 20) for n in (6, 15, 18, 20)])
def test_sets_at_threshold_share_a_signature_within_size_bounds(threshold):
    rng = np.random.default_rng(1)
    for _ in range(400):
        union_size = int(rng.integers(1, 200))
        tokens = mix(rng.integers(0, 2**63, union_size).astype(np.uint64))
        classes = np.sort(rng.choice([1, 2, 3], union_size, p=rng.dirichlet([0.5] * 3)))
        n_differing = int(union_size * (1 - threshold))
        # The worst case is when the sets differ in their rarest tokens.
        differing = rng.permutation(rng.integers(n_differing, union_size + 1))[
            :n_differing
        ]
        sets = [
            np.setdiff1d(np.arange(union_size), excluded)
            for excluded in np.split(differing, [rng.integers(n_differing + 1)])
        ]
        small, large = sorted(sets, key=len)
        indexed, probing = (
            dict(
                zip(
                    *prefix_signatures(
                        tokens[indices], classes[indices], len(indices), threshold
                    )
                )
            )
            for indices in (small, large)
        )
        shared = indexed.keys() & probing.keys()
        assert any(
            indexed[sig] >= len(large) and probing[sig] >= len(small) for sig in shared
        )


def test_rare_tokens_are_indexed_individually_and_frequent_tokens_in_combinations():
    tokens = mix(np.arange(1, 101, dtype=np.uint64))
    single_signatures, _ = prefix_signatures(
        tokens, np.full(100, 1), 100, Fraction(3, 4)
    )
    assert set(single_signatures) == set(tokens[:26])
    for k in (2, 3):
        combined_signatures, _ = prefix_signatures(
            tokens, np.full(100, k), 100, Fraction(3, 4)
        )
        assert 26 <= len(combined_signatures) < 300
        assert not set(combined_signatures) & set(tokens)


@given(
    st.lists(st.sets(st.integers(0, 11), max_size=7), min_size=2, max_size=14),
    st.data(),
)
@settings(deadline=None, max_examples=300)
def test_tile_verification_connects_exactly_the_similar_pairs(changes, data):
    sets = [set(range(8)) ^ changed for changed in changes]
    # A set's size includes shingles unique to that set, which are not listed in the tile.
    sizes = [len(shingles) + data.draw(st.integers(0, 1)) for shingles in sets]
    ids = range(len(sets))
    n_hosts = data.draw(st.integers(1, len(sets) - 1))
    deltas = [list(shingles ^ sets[-1]) for shingles in sets]
    columns = [ids, sizes, [n < n_hosts for n in ids], deltas, list(map(len, sets))]
    tile = pa.table(
        columns, ["doc_id", "n_shingles", "is_host", "shingles", "n_shared"]
    )
    forest = jaccard._verify(Fraction(3, 4), tile[::-1]).to_pydict()
    similar_pairs = [
        (a, b)
        for a in ids[:n_hosts]
        for b in ids[n_hosts:]
        if 7 * len(sets[a] & sets[b]) >= 3 * (sizes[a] + sizes[b])
    ]
    assert reference_component_ids(
        ids, zip(forest["src"], forest["dst"])
    ) == reference_component_ids(ids, similar_pairs)


def test_documents_table_matches_brute_force(spark, test_data):
    sf_dir = str(test_data / "sf0.001")
    rows = collect_rows(
        queries.read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    expected = brute_force(rows)
    assert len({component for *_, component in expected}) < len(rows)
    assert bag(queries.document_duplicates(spark, sf_dir)) == bag(expected)


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(3, 4)), (2, Fraction(9, 10))]
)
def test_combined_signatures_and_split_tiles_match_brute_force(
    spark, as_if_large, width, threshold
):
    texts = generate_near_duplicates(seed=width)
    actual = near_duplicate_groups(
        documents(spark, texts),
        width,
        threshold,
        pairs_from=4,
        triples_from=16,
        tile_shingles=3000,
    )
    assert bag(actual) == bag(brute_force(enumerate(texts), width, threshold))


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 :]]) for n in range(1500)
    ]
    captured, original_visits = [], jaccard._visits
    monkeypatch.setattr(
        jaccard,
        "_visits",
        lambda *args: captured.append(original_visits(*args)) or captured[0],
    )
    actual = near_duplicate_groups(documents(spark, texts), tile_shingles=20_000)
    assert collect_rows(actual.groupBy("component_id").count()) == [(0, 1500)]
    assert captured[0].count() < 1500


def generate_templated_texts(count, changes):
    """Yield texts from one template, with enough words replaced that few are near duplicates."""
    rng = random.Random(count)
    for i in range(count):
        changed_positions = rng.sample(range(200), rng.choice(changes))
        yield " ".join(
            f"own{i}" if pos in changed_positions else f"w{pos}" for pos in range(200)
        )


def test_texts_just_below_pivot_similarity_threshold_match_brute_force(spark):
    texts = list(generate_templated_texts(400, changes=[3, 4, 4, 5]))
    expected = brute_force(enumerate(texts))
    assert 1 < len({component for *_, component in expected}) < len(texts)
    actual = near_duplicate_groups(documents(spark, texts), tile_shingles=35_000)
    assert bag(actual) == bag(expected)


def test_shuffle_bytes_scale_linearly_for_templated_texts(spark):
    inputs = [
        documents(spark, generate_templated_texts(count, changes=[5]))
        for count in (2000, 8000)
    ]
    small, large = (
        collect_total_metrics(spark, partial(near_duplicate_groups, docs))
        for docs in inputs
    )
    assert large.bytes_shuffled < 6 * small.bytes_shuffled


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(150_000))
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n\t"),
            (4, "One  two"),
            (5, "one\ntwo"),
            (5, "one\ntwo"),
        ],
        *[
            (6, "É"),
            (7, "é"),
            (None, "one two"),
            (8, long_text),
            (9, long_text + " more"),
        ],
        *[(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "a b c d e f x")],
        *[(13, "left"), (14, "right"), (15, "left"), (15, "right")],
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert bag(near_duplicate_groups(docs)) == bag(
        [
            *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4)],
            *[(6, 1, 6), (7, 1, 7), (None, 1, None), (8, 149_996, 8), (9, 149_997, 8)],
            *[(10, 3, 10), (11, 4, 10), (12, 3, 12)],
            *[(13, 1, 13), (14, 1, 13), (15, 1, 13), (15, 1, 13)],
        ]
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), threshold=Fraction(0))


def test_connected_components_spanning_many_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-200, 200), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(900, 1100)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    actual = connected_components(
        spark.createDataFrame(edges, "src long, dst long"), 60
    )
    assert bag(actual) == bag(
        reference_component_ids({n for edge in edges for n in edge}, edges).items()
    )
