import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpus import DOCUMENTS_SCHEMA, with_clashing_columns
from tests.support import bag, get_physical_plan, collect_rows
from threadlens.llm import queries
from threadlens.llm.mixing import mix_sources, replicate_documents

SIZES_SCHEMA = "doc_id long, source string, size long, quality double"


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight double"
    )


def test_capped_sources_redistribute_excess_and_sampling_matches_naive_sort(
    spark, as_if_large
):
    sizes_df = spark.range(1000).selectExpr(
        "id AS doc_id",
        "if(id < 120, if(id < 20, 'a', 'b'), if(id < 320, 'c', 'd')) AS source",
        "1 + 2 * (id % 10) AS size",
        "1 / (1 + id % 7) AS quality",
    )
    mix_df = mix_sources(sizes_df, weights(spark, a=5.0, b=2.0, c=1.0, d=1.0))
    # Source a hits its cap immediately; b does so only after a's excess is redistributed.
    # The remaining 6,400 words are split evenly between c and d.
    targets = {"a": (200, 600), "b": (1000, 3000), "c": (2000, 3200), "d": (6800, 3200)}
    draws = collect_rows(sizes_df.withColumn("draw", xxhash64("doc_id", lit(0))))
    expected, cumulative_size = [], Counter()
    for doc_id, source, size, *_ in sorted(
        draws, key=lambda r: -math.log(r[4] / 2**64 % 1) / r[3]
    ):
        epochs, budget = divmod(targets[source][1], targets[source][0])
        copies = epochs + (cumulative_size[source] + size / 2 < budget)
        cumulative_size[source] += size
        expected.append((doc_id, source, size, *targets[source], copies, copies * size))
    assert bag(mix_df) == bag(expected)
    assert not any(
        node in get_physical_plan(mix_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    sizes_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 AS size", "1 + 3 * (id % 2) AS quality"
    )
    mix_df = mix_sources(sizes_df, weights(spark, a=1.0), share=0.02)
    sampled_sizes = dict(collect_rows(mix_df.groupBy(col("doc_id") % 2).sum("taken")))
    assert sampled_sizes[0] + sampled_sizes[1] == 800
    assert sampled_sizes[1] / sampled_sizes[0] == pytest.approx(4, rel=0.25)


def test_source_mix_meets_targets_regardless_of_partitioning(spark, usual_site):
    mix_df = queries.source_mix(spark, usual_site)
    totals_df = mix_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("size")
    )
    sources = sorted(collect_rows(totals_df))
    assert sum(row[2] for row in sources) == pytest.approx(
        sum(row[1] for row in sources)
    )
    target_per_weight = max(
        row[2] / weight for row, weight in zip(sources, [5, 2, 1] * 7)
    )
    for (_, size, target, sampled_size, max_doc_size), weight in zip(
        sources, [5, 2, 1] * 7
    ):
        assert target == pytest.approx(min(target_per_weight * weight, 3 * size))
        assert abs(sampled_size - target) <= max_doc_size / 2
    repartitioned_df = queries.read_corpus_table(
        spark, usual_site, "documents"
    ).repartition(7)
    assert bag(queries.plan_mix(repartitioned_df).select(mix_df.columns)) == bag(mix_df)


def test_handles_edge_case_documents(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x\ty\x0bz\xa0z", "B"),
        (3, "x\ty\x0bz\xa0z", "B"),
    ]
    rows += [(None, "w " * 300_000, None)]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, source string")
    )
    mix_df = queries.plan_mix(docs_df)
    assert bag(mix_df) == bag(
        [
            *[(n, "a", 0, 0, 0.0, 0, 0) for n in (1, 2)],
            *[(3, "B", 3, 6, 18.0, 3, 9)] * 2,
            (None, None, 300_000, 300_000, 299_988.0, 1, 300_000),
        ]
    )
    replicated_df = replicate_documents(docs_df, mix_df)
    assert replicated_df.columns == docs_df.columns
    assert bag(replicated_df.select("doc_id")) == {(3,): 6, (None,): 1}


def test_handles_edge_case_sizes_qualities_and_weights(spark):
    rows = [
        (1, "a", 10, None),
        (2, "a", 10, math.nan),
        (3, "a", 10, -1.0),
        (4, "a", 10, math.inf),
    ]
    rows += [(5, "a", 10, 0.5), (6, "b", None, 1.0), (7, "b", 30, 1.0)]
    mix_df = mix_sources(
        spark.createDataFrame(rows, SIZES_SCHEMA),
        weights(spark, a=1.0, z=9.0),
        share=0.25,
    )
    assert bag(mix_df.filter("copies > 0").select("doc_id", "taken")) == bag(
        [(4, 10), (5, 10)]
    )
    assert mix_df.count() == 7
