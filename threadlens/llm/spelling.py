"""Group spelling variants at edit distance 1 under their most frequent spelling.

Candidate pairs are generated with asymmetric q-chunks (Qin et al., 2011). The shorter word of a
pair is split into two *chunks*, at least one of which is unchanged by a single edit. The other word
emits positional *grams*. A chunk can only match a gram shifted by at most one position, so no other
grams are shuffled. Candidates are then verified by Levenshtein distance.

Many words may share a chunk. To avoid comparing all pairs in such a group, the remaining
substrings, which must also be one edit apart, are split recursively until the groups are small.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    substr,
    translate,
    when,
)

from threadlens.functions.numbers import null_as_zero
from threadlens.llm.tasks import stored
from threadlens.operators.columns import union_by_name
from threadlens.operators.joins import lookup
from threadlens.operators.sizing import repartition_small_input

# Matches runs of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Blocking key: common prefix, common suffix, and the length between them in the shorter word.
_GROUP_KEYS = ["head", "tail", "size"]
# Verification time is quadratic in length, so longer remainders are split again.
_MAX_VERIFIED_LENGTH = 1024


def extract_spellings(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for every match of ``pattern`` in each full ``text``.

    Only A-Z are lowercased. Null texts yield no words, and duplicate rows are not deduplicated.
    """
    texts = repartition_small_input(docs.select("doc_id", "text"))
    # explode_outer avoids an inferred filter that would evaluate the regex two more times.
    matches = explode_outer(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    word = col("word")
    lowercased = when(octet_length(word) == length(word), lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        texts.select("doc_id", matches)
        .filter(word.isNotNull())
        .withColumn("word", lowercased)
    )


def group_variants(
    spellings: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    group_words: int = 16,
) -> DataFrame:
    """Map each word to a canonical spelling by following single edits to more frequent words.

    ``spellings`` has one row per occurrence of a ``word``; nulls are skipped. Returns one row per
    distinct word with at least ``min_length`` code points and ``min_count`` occurrences: ``word``,
    ``form``, ``root``, ``n`` (its count), ``n_near`` (neighbours one edit away) and ``form_n``.

    ``form`` is the most frequent neighbour (ties broken by code point order) if it occurs at least
    ``dominance`` times as often, and null otherwise. ``root`` is the end of the chain of forms.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    eligible = spellings.filter(length("word") >= max(min_length, 1))
    counts = eligible.groupBy("word").agg(count("*").alias("n"))
    words = stored(counts.filter(col("n") >= min_count), "words")
    pairs = near_words(words, group_words)
    symmetric_pairs = pairs.union(pairs.select("near", "near_n", "word", "n"))
    most_frequent = F.min(struct((-col("near_n")).alias("rarity"), "near")).alias(
        "best"
    )
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent
    )
    best_count = -col("best.rarity")
    is_dominant = best_count >= dominance * col("n")
    word_forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        when(is_dominant, col("best.near")).alias("form"),
        "n",
        null_as_zero("n_near").alias("n_near"),
        when(is_dominant, best_count).alias("form_n"),
    )
    word_forms = stored(word_forms, "forms")
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(words: DataFrame, group_words: int = 16) -> DataFrame:
    """Find all pairs of distinct words at Levenshtein distance 1, measured in code points.

    Takes ``word`` and ``n``, and returns each pair once as ``word``, ``n``, ``near`` and
    ``near_n``. Each word is verified against at most ``group_words`` others per group, unless the
    remaining substring is a single code point.
    """
    # A row with shift 1 represents the longer word of a pair, so it emits only grams.
    pending = words.select(
        "n",
        lit("").alias("head"),
        col("word").alias("rest"),
        lit("").alias("tail"),
        explode(array(lit(0), lit(1))).alias("shift"),
    ).withColumn("size", length("rest") - col("shift"))
    n_chunks = count_if(col("shift") == 0)
    size = col("size")
    pair_dfs = []
    is_large = (size > _MAX_VERIFIED_LENGTH) | ((n_chunks > group_words) & (size > 1))
    while True:
        split_words = stored(_split_head_and_tail(pending), "halves")
        groups = split_words.groupBy(_GROUP_KEYS).agg(
            ((n_chunks > 0) & (count("*") > 1)).alias("meets"),
            is_large.alias("is_large"),
        )
        groups = stored(groups.filter("meets").drop("meets"), "chunk-groups")
        members = stored(lookup(split_words, groups, _GROUP_KEYS), "chunk-members")
        pair_dfs.append(_verify(members.filter("NOT is_large")))
        if groups.filter("is_large").isEmpty():
            return stored(union_by_name(pair_dfs).distinct(), "near-words")
        pending = members.filter("is_large")


def _split_head_and_tail(words: DataFrame) -> DataFrame:
    """Emit each row twice: with the first gram moved to ``head``, and with the last to ``tail``."""
    rest = col("rest")
    half = expr("int(size div 2)")
    split_pos = half + col("shift")

    def build_split(
        head: Column, remainder: Column, tail: Column, size: Column
    ) -> Column:
        fields = {"head": head, "rest": remainder, "tail": tail, "size": size}
        return struct(*(field.alias(name) for name, field in fields.items()))

    head, tail = col("head"), col("tail")
    prefix_split = build_split(
        concat(head, left(rest, half)), substr(rest, half + 1), tail, col("size") - half
    )
    suffix_split = build_split(
        head, left(rest, split_pos), concat(substr(rest, split_pos + 1), tail), half
    )
    return words.select("n", "shift", inline(array(prefix_split, suffix_split)))


def _verify(members: DataFrame) -> DataFrame:
    chunks = members.filter("shift = 0").selectExpr(
        *_GROUP_KEYS, "rest AS other", "n AS near_n"
    )
    candidates = members.join(chunks, _GROUP_KEYS).filter("shift = 1 OR rest < other")
    return candidates.filter(levenshtein("rest", "other", 1) == 1).select(
        concat("head", "rest", "tail").alias("word"),
        "n",
        concat("head", "other", "tail").alias("near"),
        "near_n",
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form, using pointer doubling."""
    edges = word_forms.filter(isnotnull("form")).selectExpr("word", "form AS root")
    while True:
        next_hops = lookup(edges, edges.toDF("root", "further"), ["root"], "left")
        next_hops = stored(next_hops, "roots")
        edges = next_hops.select("word", coalesce("further", "root").alias("root"))
        if next_hops.filter(isnotnull("further")).isEmpty():
            return edges
