"""Mixing sources to target shares, by whole epochs and a weighted sample of the rest.

The sample is that of Efraimidis and Spirakis (2006): each document draws an exponential key divided
by its weight, and the smallest keys win. Everything here uses built-in functions only.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from threadlens.llm.tasks import stored
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import number_rows

_LEAST_QUALITY, _MOST_QUALITY = 1e-9, 1e9


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """A stored table of each row's ``doc_id``, ``source``, ``size`` in words and ``quality``.

    Words are the runs of ``text`` between ASCII white space, and a null text has none. Quality is 1
    for plain prose and falls to a tenth for a text with a run of symbols for every word.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    counted = docs.select(
        "doc_id",
        col("source").cast("string"),
        regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        regexp_count(text, lit(r"[!#$%&*<=>^{|}~]+")).alias("symbols"),
    )
    quality = 1 / (1 + 9.0 * col("symbols") / greatest("size", lit(1)))
    return stored(
        counted.withColumn("quality", quality).drop("symbols"), "document-sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give each ``source``, by code point and with null last, the next ``weight`` of a cycle."""
    sources = stored(sizes.select("source").distinct(), "sources")
    turn = ((col("position") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[turn]
    numbered = number_rows(sources, [asc_nulls_last("source")])
    return stored(numbered.select("source", weight.alias("weight")), "source-weights")


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each document the mix takes.

    ``sizes`` has ``doc_id``, ``source``, ``size`` and ``quality``; ``weights`` has one ``weight``
    per ``source``. The sources divide ``share`` times the total size by weight. A target stops at
    ``max_epochs`` times its source's size, and the excess goes to the others by weight.

    A source gives all its documents for each whole epoch in its target. For the rest they queue by
    their keys, and each is taken whole if its middle lies within the budget, so a target is missed
    by at most half a document. Keys depend on the id and the ``seed`` alone, so reruns agree.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken``, their words. Null is a source like any other, and one without a weight
    gets nothing. A null size is 0; a quality that is null, NaN or not positive queues last. Rows
    that repeat an id, or have none, each count and queue by quality and size.
    """
    quality = nanvl(col("quality").cast("double"), lit(0.0))
    docs = sizes.select(
        "doc_id",
        "source",
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        least(greatest(quality, lit(_LEAST_QUALITY)), lit(_MOST_QUALITY)).alias(
            "quality"
        ),
    )
    targets = _compute_source_targets(docs, weights, share, max_epochs)
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    keyed = lookup(docs, targets, ["source"], match_nulls=True).withColumn(
        "key", -log(uniform) / col("quality")
    )
    epochs = floor(col("target") / greatest("source_size", lit(1)))
    budget = col("target") - epochs * col("source_size")
    copies = epochs + (col("size_before") + col("size") / 2 < budget).cast("long")
    return _with_cumulative_size(keyed).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as many times as the mix takes its ``doc_id``.

    The rows are dealt out by a hash, so that sources alternate and copies lie far apart. Rows that
    share an id, null included, all come as often as the one of them that is taken most.
    """
    counts = (
        mix.groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    chosen = lookup(rows, stored(counts, "copies"), ["doc_id"], match_nulls=True)
    copies = chosen.withColumn("epoch", explode(sequence(lit(1), "copies")))
    place = xxhash64("doc_id", "epoch")
    return copies.repartition(place).sortWithinPartitions(place).select("row.*")


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Each source's totals and target. The words per unit of weight rise until no more are full."""
    totals = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("documents"),
        F.min("quality").alias("least_quality"),
        F.max("quality").alias("most_quality"),
    )
    named = weights.select("source", col("weight").cast("double"))
    joined = lookup(
        totals, named, ["source"], "left", match_nulls=True, sample_from=named
    )
    sources = stored(
        joined.withColumn("weight", greatest("weight", lit(0.0))), "source-sizes"
    )

    limit = max_epochs * col("source_size")
    level = 0.0
    while True:
        is_full = col("weight") * level >= limit
        left = share * F.sum("source_size") - F.sum(when(is_full, limit).otherwise(0))
        open_weight = F.sum(when(~is_full, col("weight")))
        raised = sources.agg(try_divide(left, open_weight)).first()[0]
        if raised is None or raised <= level * (1 + 1e-12):
            return sources.withColumn("target", least(col("weight") * level, limit))
        level = raised


def _with_cumulative_size(keyed: DataFrame) -> DataFrame:
    """Add the size of all documents of the source that queue earlier.

    A source of n documents is cut by key into about sqrt(n) stretches of about as many. One window
    runs inside each stretch and one over the stretches' totals, so no task sees a whole source.
    """
    rates = col("least_quality"), col("most_quality")
    behind = (
        sum(exp(-col("key") * rate) for rate in (*rates, sqrt(rates[0] * rates[1]))) / 3
    )
    number = floor((1 - behind) * sqrt("documents"))
    queued = keyed.withColumn("stretch", struct("source", number.alias("number")))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    across = earlier.partitionBy("stretch.source").orderBy("stretch.number")
    inside = earlier.partitionBy("stretch").orderBy("key", "doc_id", "size")
    totals = queued.groupBy("stretch").agg(F.sum("size").alias("total"))
    starts = totals.select("stretch", F.sum("total").over(across).alias("start"))
    before = coalesce("start", lit(0)) + coalesce(F.sum("size").over(inside), lit(0))
    return queued.join(starts, "stretch").withColumn("size_before", before)
