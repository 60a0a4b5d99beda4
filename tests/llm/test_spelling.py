import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_clashing_columns
from tests.support import bag, collect_rows
from threadlens.llm import spelling
from threadlens.llm.spelling import extract_spellings, group_variants


def tokenize(text):
    tokens = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [token.encode().lower().decode() for token in tokens]


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force(occurrences, min_length=5, min_count=3):
    """Compute the expected ``group_variants`` rows by comparing all pairs of words."""
    counts = {
        w: c
        for w, c in Counter(occurrences).items()
        if len(w) >= min_length and c >= min_count
    }
    neighbours = {word: [] for word in counts}
    parents = {}
    for left, right in combinations(counts, 2):
        if is_one_edit_apart(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    for word in counts:
        best = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        parents[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            w,
            parents[w],
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parents[w]),
        )
        for w in counts
    ]


def test_handles_variant_chains_ties_and_edge_case_rows(spark):
    # Synthetic misspellings.
    counts = {
        "Colour": 24,
        "color": 12,
        "colors": 6,
        "dolors": 3,
        "rare": 9,
        "colourr": 2,
    }
    counts |= {"tiéed": 6, "tized": 6, "tiged": 3, "ÉCLAT": 3, "éclat": 5}
    rows = [(1, "1".join([word] * n)) for word, n in counts.items()]
    rows += [(None, "alone")] * 3 + [(2, None), (3, "")]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert bag(
        group_variants(with_clashing_columns(extract_spellings(docs_df)))
    ) == bag(
        [
            ("colour", None, "colour", 24, 1, None),
            ("color", "colour", "colour", 12, 2, 24),
            ("colors", "color", "colour", 6, 2, 12),
            ("dolors", "colors", "colour", 3, 1, 6),
            ("tiéed", None, "tiéed", 6, 2, None),
            ("tized", None, "tized", 6, 2, None),
            ("tiged", "tized", "tized", 3, 2, 6),
            ("Éclat", None, "Éclat", 3, 1, None),
            ("éclat", None, "éclat", 5, 1, None),
            ("alone", None, "alone", 3, 0, None),
        ]
    )


def test_words_with_shared_prefix_match_brute_force_with_bounded_group_size(
    spark, as_if_large, monkeypatch
):
    rng, candidate_dfs = random.Random(3), []
    prefixes = ["", "", "ababab"]
    words = [
        rng.choice(prefixes) + "".join(rng.choices("abé", k=5)) for _ in range(700)
    ]
    occurrences = [
        w[: rng.randint(1, 11)] for w in words for _ in range(len(w) % 4 + 1)
    ]
    original_verify = spelling._verify
    monkeypatch.setattr(
        spelling, "_verify", lambda df: candidate_dfs.append(df) or original_verify(df)
    )
    spellings_df = spark.createDataFrame(
        [(word,) for word in [*occurrences, None]], "word string"
    )
    result_df = group_variants(spellings_df, min_length=1, min_count=1, group_words=4)
    assert bag(result_df) == bag(brute_force(occurrences, 1, 1))
    for candidates_df in candidate_dfs:
        group_sizes_df = (
            candidates_df.filter("shift = 0").groupBy("head", "tail", "size").count()
        )
        assert group_sizes_df.filter("count > 4").isEmpty()


def test_long_texts_and_words_are_not_truncated(spark):
    word = "ab" * 1500
    text = "filler " * 200_000 + f"{word} " * 6 + f"{word[:-1]} " * 3
    result_df = group_variants(extract_spellings(documents(spark, [text])))
    assert bag(result_df) == bag(brute_force(tokenize(text)))


def test_empty_input_returns_no_rows(spark):
    result_df = group_variants(extract_spellings(documents(spark, [])))
    assert result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert collect_rows(result_df) == []


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_variants(extract_spellings(documents(spark, [])), dominance=1)
