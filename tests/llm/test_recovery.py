"""Order-dependent results must be deterministic when lost shuffle output is recomputed."""

from collections import Counter

import pytest

from threadlens.llm import queries
from threadlens.llm.chat import rotate_perspectives
from threadlens.llm.mixing import replicate_documents
from threadlens.session import session_settings

OPERATORS = {
    "mix": ("documents", queries.plan_mix),
    "mixed corpus": (
        "documents",
        lambda df: replicate_documents(df, queries.plan_mix(df)),
    ),
    "dialogues": (
        "conversations",
        lambda df: rotate_perspectives(df, messages_per_part=3),
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_losing_all_shuffle_output(
    spark, as_if_large, test_data, name
):
    table, operator = OPERATORS[name]
    input_df = queries.read_corpus_table(spark, str(test_data / "sf0.001"), table)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_rdd = operator(input_df.repartition(3, input_df.columns[0])).rdd.map(
            repr
        )
    partition_ids = range(result_rdd.getNumPartitions())
    expected = Counter(result_rdd.collect())
    rows_before_loss = spark.sparkContext.runJob(result_rdd, list, partition_ids[::2])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = spark.sparkContext.runJob(result_rdd, list, partition_ids[1::2])
    assert rows_before_loss and rows_after_loss
    assert Counter(rows_before_loss + rows_after_loss) == expected
