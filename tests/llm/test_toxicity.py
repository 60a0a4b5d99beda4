import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import bag, collect_rows
from threadlens.llm import queries
from threadlens.llm.kneser_ney import ORDER
from threadlens.llm.toxicity import (
    fit_log_ratio_terms,
    compute_mean_log_ratios,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic insults used only in these tests.
INSULTS = ["zgrax", "zgrof", "zgrulp", "vomp"]


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", text.lower().encode())


def get_ngrams(word):
    padded = b" " + word + b" "
    return [padded[max(end - ORDER, 0) : end] for end in range(2, len(padded) + 1)]


def is_discriminative(counts, class_sizes, min_contrast, min_evidence):
    """Return whether a G-test finds the n-gram over ``min_contrast`` times as frequent in either class."""
    for target, other in [(0, 1), (1, 0)]:
        proportion = (
            min_contrast
            * class_sizes[target]
            / (min_contrast * class_sizes[target] + class_sizes[other])
        )
        expected = {
            target: proportion * sum(counts),
            other: (1 - proportion) * sum(counts),
        }
        g_statistic = 2 * sum(
            n * math.log(n / expected[c]) for c, n in enumerate(counts) if n
        )
        if (g_statistic if counts[target] > expected[target] else 0) >= min_evidence:
            return True
    return False


def reference_log_ratio(examples, text, min_contrast, min_evidence, discount=0.75):
    """Compute the mean toxic/non-toxic log ratio with naive interpolated Kneser-Ney smoothing.

    Non-discriminative words are counted in both classes.
    """
    words_by_class = [
        [w for t, label in examples if label == c for w in set(tokenize(t))]
        for c in (0, 1)
    ]
    class_sizes = [len(words) for words in words_by_class]
    raw_counts = [
        Counter(gram for word in words for gram in get_ngrams(word))
        for words in words_by_class
    ]
    top_order_counts = [Counter(), Counter()]
    for word_class, words in enumerate(words_by_class):
        for word in words:
            counts = (
                [raw_counts[0][gram], raw_counts[1][gram]] for gram in get_ngrams(word)
            )
            discriminative = any(
                is_discriminative(pair, class_sizes, min_contrast, min_evidence)
                for pair in counts
            )
            for c in [word_class] if discriminative else [0, 1]:
                for gram in get_ngrams(word):
                    top_order_counts[c][gram] += (
                        sum(class_sizes) / class_sizes[c] if discriminative else 1
                    )
    left_contexts = defaultdict(set)
    for gram in top_order_counts[0] + top_order_counts[1]:
        for start in range(1, len(gram)):
            left_contexts[gram[start:]].add(gram[start - 1])
    continuation_counts = {
        gram: len(symbols) for gram, symbols in left_contexts.items()
    }

    def probability(gram, counts):
        lower_order_prob = (
            probability(gram[1:], continuation_counts) if len(gram) > 1 else 1 / 256
        )
        context_counts = {
            other: n for other, n in counts.items() if other[:-1] == gram[:-1]
        }
        discounted_count = max(context_counts.get(gram, 0) - discount, 0)
        return (
            (discounted_count + discount * len(context_counts) * lower_order_prob)
            / sum(context_counts.values())
            if context_counts
            else lower_order_prob
        )

    grams = [gram for word in tokenize(text) for gram in get_ngrams(word)]
    non_toxic_log_prob, toxic_log_prob = (
        sum(math.log(probability(g, counts)) for g in grams)
        for counts in top_order_counts
    )
    return (toxic_log_prob - non_toxic_log_prob) / len(grams)


@pytest.mark.parametrize(
    "size, demands, limits",
    [(8, (1, 0), (10**6, 0)), (120, (5.0, 10.0), (10**6,))],
    ids=["every word tells", "default demands"],
)
def test_log_ratios_match_reference_with_broadcast_and_join(
    spark, size, demands, limits
):
    rng = random.Random(5)
    examples = [
        (generate_prose(rng, 12) + " zgrax, zgrof" * (n % 2), n % 2)
        for n in range(size)
    ]
    texts = [
        examples[1][0],
        "Zgrulp badoki badoki!",
        "été ÉTÉ q",
        "subamelunodoki",
        "zg",
        "zg",
    ]
    labelled_df = spark.createDataFrame(examples, "text string, label int")
    terms = fit_log_ratio_terms(labelled_df, 0.75, *demands)
    expected = [
        *(reference_log_ratio(examples, text, *demands) for text in texts),
        None,
    ]
    assert expected[0] > 0
    for max_broadcast_terms in limits:
        result_df = compute_mean_log_ratios(
            documents(spark, [*texts, "?!"]), terms, max_broadcast_terms
        )
        _, ratios, lengths = zip(*sorted(collect_rows(result_df)))
        assert list(ratios) == pytest.approx(expected)
        assert lengths[1:] == (21, 14, 15, 3, 3, None)


def test_learns_toxic_phrase_of_non_toxic_words(spark):
    # A synthetic insult. Every example contains both words, so only their order is discriminative.
    rng = random.Random(7)
    endings = ["sail away", "away, sail"]
    examples = [
        (f"{generate_prose(rng, 12)} {endings[label]}", label)
        for label in [1, 0, 0, 0] * 20
    ]
    examples[1] = (f"{examples[1][0]} sail", 0)
    texts = [text for text, _ in examples] + ["Away sail!", "Sail away!"]
    labelled_df = spark.createDataFrame(examples, "text string, label int")
    terms = fit_log_ratio_terms(labelled_df, 0.75, 5.0, 10.0)
    backoff_mass = 0.75 * 80 / sum(len(set(tokenize(text))) for text, _ in examples)
    expected = math.log(
        (20 - 0.75 + backoff_mass) / 20 / ((1 - 0.75 + backoff_mass) / 60)
    ) / len("away sail ")
    for max_broadcast_terms in (10**6, 0):
        result_df = compute_mean_log_ratios(
            documents(spark, texts), terms, max_broadcast_terms
        )
        ratios = [ratio for _, ratio, _ in sorted(collect_rows(result_df))]
        assert ratios[80:] == pytest.approx([expected, 0])
        assert [n for n in range(80) if ratios[n] > 0] == [0, 1, *range(4, 80, 4)]


def test_held_out_accuracy(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scores_df = queries.document_toxicity(spark, data_dir)
    assert scores_df.filter(col("score").between(0, 1)).count() == 10_000
    labelled_df = scores_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_rows(labelled_df.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.85
    assert positive_rates[0] < 0.01


def test_handles_edge_case_rows_and_unseen_insult_variants(spark):
    rng = random.Random(6)
    train_rows = [
        (
            n,
            f"{generate_prose(rng, 40)} {' '.join(rng.sample(INSULTS, 2 * (n % 4 == 0)))}",
        )
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in train_rows]
    labels += [(100, 0), (100, 1), (None, 1), (1, None), (2, 7), (999, 1)]
    toxic_text = generate_prose(rng, 20) + " ZGRIB zgrox"
    clean_text = generate_prose(rng, 20)
    rows = [
        (1, None),
        (2, ""),
        (3, "... "),
        (4, toxic_text),
        (4, toxic_text),
        (None, toxic_text),
        (5, clean_text),
    ]
    rows += [
        (6, f"{clean_text} " * 20_000),
        (7, f"{clean_text} " * 2000 + "vomp zgrax " * 2000),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows + train_rows, DOCUMENTS_SCHEMA)
    )
    scores_df = score_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    edge_cases_df = scores_df.filter("doc_id < 100 OR doc_id IS NULL")
    assert bag(edge_cases_df.filter("doc_id < 4")) == bag(
        (n, 0.0, 0.0) for n in (1, 2, 3)
    )
    assert bag(edge_cases_df.filter("score >= 0.5").select("doc_id")) == bag(
        [(4,), (4,), (None,), (7,)]
    )
    assert edge_cases_df.count() == len(rows)


def test_scores_are_zero_without_toxic_training_examples(spark):
    scores_df = score_toxicity(
        documents(spark, ["a", "b"]), spark.createDataFrame([(0, 0)], LABELS_SCHEMA)
    )
    assert bag(scores_df) == bag([(0, 0.0, 0.0), (1, 0.0, 0.0)])
