"""Forecast each tag's counterfactual question volume from the years before a disruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    year,
)

from threadlens.functions.dates import before_year, month_text
from threadlens.functions.forum import PANDEMIC, is_question, parse_tags
from threadlens.sources.tables import read_table

# Half-life of the exponential weights used to fit the trend.
_HALF_LIFE_MONTHS = 12

# Each forecast month adds this fraction of the previous month's growth.
_TREND_DAMPING = 0.9

# Shrinkage: a tag's seasonality and slope get full weight only well above this many questions.
_PRIOR_QUESTIONS = 240


def forecast_tag_volume(
    posts: DataFrame,
    first_year: int = min(PANDEMIC.during),
    last_year: int = max(PANDEMIC.after),
) -> DataFrame:
    """Return actual and expected ``questions`` per tag and month, and their difference, ``gained``.

    The forecast uses only data before ``first_year``: a damped, exponentially weighted linear trend
    multiplied by the tag's seasonal factor. It needs only per-tag sums, so all tags are fitted in
    one aggregation. Tags without earlier questions are excluded.
    """
    # Steps are month offsets from the first forecast month, so historical months are negative.
    step = (year("creation_date") - first_year) * 12 + F.month("creation_date") - 1
    horizon = 12 * (last_year - first_year + 1)
    monthly_counts = (
        posts.filter(is_question() & before_year("creation_date", last_year + 1))
        .select(explode(parse_tags()).alias("tag"), step.alias("step"))
        .groupBy("tag", "step")
        .agg(count("*").alias("questions"))
    )
    steps_ahead = col("step") + 1
    damped_steps = (
        _TREND_DAMPING * (1 - F.pow(_TREND_DAMPING, steps_ahead)) / (1 - _TREND_DAMPING)
    )
    trend = greatest(col("level") + col("slope") * damped_steps, lit(0.0))
    expected = trend * col("season")[F.month("month") - 1]
    return (
        _fit(monthly_counts.filter("step < 0"))
        .withColumn("step", explode(sequence(lit(0), lit(horizon - 1))))
        .join(monthly_counts, ["tag", "step"], "left")
        .fillna({"questions": 0})
        .withColumn("month", expr(f"add_months(make_date({first_year}, 1, 1), step)"))
        .select(
            "tag",
            month_text("month").alias("month"),
            "questions",
            expected.alias("expected_questions"),
            (col("questions") - expected).alias("gained"),
        )
    )


def expected_tag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tag's monthly question count with its forecast from 2019 to 2022."""
    return forecast_tag_volume(read_table(spark, data_dir, "posts"))


def _fit(monthly_counts: DataFrame) -> DataFrame:
    """Fit each tag's ``level`` and ``slope`` at the last training month, and 12 ``season`` factors.

    This is Brown's double exponential smoothing written as two weighted sums. Months without
    questions contribute zero, so they need no rows.
    """
    decay = 0.5 ** (1 / _HALF_LIFE_MONTHS)
    age = -1 - col("step")
    questions = col("questions")
    weighted = (1 - decay) * F.pow(decay, age) * questions
    single_smoothed = F.sum(weighted)
    double_smoothed = F.sum(weighted * (1 - decay) * (age + 1))
    total = F.sum(questions)
    lag_correction = (
        (single_smoothed - double_smoothed) * total / (total + _PRIOR_QUESTIONS)
    )
    month = pmod("step", lit(12))
    seasonal_factors = (
        (12 * F.sum(when(month == i, questions).otherwise(0)) + _PRIOR_QUESTIONS)
        / (total + _PRIOR_QUESTIONS)
        for i in range(12)
    )
    return monthly_counts.groupBy("tag").agg(
        (single_smoothed + lag_correction).alias("level"),
        (lag_correction * (1 - decay) / decay).alias("slope"),
        array(*seasonal_factors).alias("season"),
    )
