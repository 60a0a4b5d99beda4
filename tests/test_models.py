"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import bag, duckdb_rows, collect_rows, table
from threadlens.models import (
    linear,
    reception,
    recommendations,
    segments,
    tag_suggestions,
    tag_volume,
    topics,
)
from threadlens.models.vocabulary import fit_vocabulary
from threadlens.plans.tags_sql import QUESTION_TAGS_SQL
from threadlens.sources.tables import read_table, read_tables

NEWER_POSTS_SQL = """
SELECT id, EXISTS (FROM votes WHERE post_id = posts.id AND vote_type_id IN (3, 4, 12))
FROM posts WHERE post_type_id IN (1, 2) AND year(creation_date) >= 2022
"""
UNKNOWN_VIEWS_SQL = """
SELECT id, view_count FROM posts
WHERE post_type_id = 1 AND (year(creation_date) < 2022 AND view_count >= 0) IS NOT TRUE
"""
MEAN_LOG_VIEWS_SQL = """
SELECT avg(ln(1 + view_count)) FROM posts WHERE post_type_id = 1 AND year(creation_date) < 2022
"""
COMPETING_ANSWERS_SQL = """
SELECT q.id, list(a.id) FROM posts q JOIN posts a ON a.parent_id = q.id
WHERE q.post_type_id = 1 AND a.post_type_id = 2 AND year(q.creation_date) >= 2022
GROUP BY q.id HAVING count(*) >= 2 AND bool_or(a.id = q.accepted_answer_id)
"""
QUESTIONS_PER_YEAR_SQL = """
SELECT strftime(creation_date, '%Y'), count(*), 1 FROM posts WHERE post_type_id = 1 GROUP BY 1
"""
DATED_TAGS_SQL = f"""
SELECT id, tag, year(creation_date) < 2022 FROM ({QUESTION_TAGS_SQL}) JOIN posts USING (id)
WHERE creation_date IS NOT NULL
"""
COVERED_TAGS_SQL = f"""
SELECT a.owner_user_id, tag, min(year(a.creation_date)) < 2022
FROM ({QUESTION_TAGS_SQL}) q JOIN posts a ON a.parent_id = q.id
WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL AND a.creation_date IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def large_site(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(params=["awkward_site", "empty_site"])
def odd_site(request, as_if_large):
    return request.getfixturevalue(request.param)


def split_tags(sql, site):
    """Split each question's or user's tags into train (before 2022) and test (2022 onward) sets.

    Also returns all training tags, sorted by descending frequency.
    """
    train_tags = defaultdict(set)
    test_tags = defaultdict(set)
    for key, tag, is_train in duckdb_rows(sql, site):
        (train_tags if is_train else test_tags)[key].add(tag)
    tag_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    return (
        train_tags,
        test_tags,
        sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag)),
    )


def collect_ranked_tags(df):
    """Collect each key's tags in rank order, asserting consecutive ranks and no duplicate tags."""
    tags_by_key = defaultdict(list)
    for key, rank, tag in sorted(collect_rows(df)):
        assert rank == len(tags_by_key[key]) + 1 and tag not in tags_by_key[key]
        tags_by_key[key].append(tag)
    return dict(tags_by_key)


def test_negative_vote_risk_meets_auc_threshold(spark, large_site):
    result = reception.negative_vote_risk_model(spark, large_site).toPandas()
    labels = result.got_negative
    u_statistic = (
        result.risk.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    )
    assert u_statistic / (labels.sum() * (~labels).sum()) >= 0.70


def test_every_holdout_post_gets_a_risk_score(spark, odd_site):
    rows = collect_rows(reception.negative_vote_risk_model(spark, odd_site))
    assert bag(row[:2] for row in rows) == bag(duckdb_rows(NEWER_POSTS_SQL, odd_site))
    assert all(0 <= row[2] <= 1 for row in rows)


def test_holdout_votes_do_not_leak_into_risk_scores(spark, usual_site):
    posts, users, votes = read_tables(spark, usual_site, "posts", "users", "votes")
    holdout_ids = posts.where("year(creation_date) >= 2022").selectExpr("id AS post_id")
    risks = [
        dict(
            collect_rows(
                reception.predict_negative_votes(posts, users, df).drop("got_negative")
            )
        )
        for df in (votes, votes.join(holdout_ids, "post_id", "anti"))
    ]
    assert risks[0] == pytest.approx(risks[1], rel=1e-9)


def test_predicted_views_beat_mean_baseline(spark, large_site):
    result = reception.question_views_model(spark, large_site).dropna().toPandas()
    [(mean,)] = duckdb_rows(MEAN_LOG_VIEWS_SQL, large_site)
    log_views = np.log1p(result.view_count)
    error = np.linalg.norm(log_views - np.log1p(result.predicted_views))
    assert error <= 0.75 * np.linalg.norm(log_views - mean)


def test_every_non_training_question_gets_finite_predicted_views(spark, odd_site):
    rows = collect_rows(reception.question_views_model(spark, odd_site))
    assert bag(row[:2] for row in rows) == bag(duckdb_rows(UNKNOWN_VIEWS_SQL, odd_site))
    assert all(0 <= row[2] < math.inf for row in rows)


def test_holdout_view_counts_do_not_leak_into_predictions(spark, usual_site):
    posts = read_table(spark, usual_site, "posts")
    masked = posts.withColumn(
        "view_count", expr("if(year(creation_date) < 2022, view_count, 1)")
    )
    expected, actual = (
        reception.predict_views(df).drop("view_count") for df in (posts, masked)
    )
    assert dict(collect_rows(expected)) == pytest.approx(
        dict(collect_rows(actual)), rel=1e-9
    )


def test_model_learns_from_rare_tokens_in_large_vocabulary(spark):
    # 70,000 noise tokens appear in 40 rows each. 200 rare tokens appear in 20 rows each and
    # fully determine the label.
    df = spark.range(4_000).selectExpr("id", "id % 2 = 0 AS outcome")
    noise_tokens_sql = "transform(sequence(1, 700), n -> concat(id div 40, '-', n))"
    tokens = expr(f"array_append({noise_tokens_sql}, concat('rare', id % 200))")
    features_df = linear.with_features(df, {"nothing": lit(0)}, tokens)
    scored_df = linear.predict_probability(features_df, col("outcome"), features_df)
    assert scored_df.where("(estimate > 0.5) = outcome").count() > 3_900


def test_tokens_beyond_vocabulary_width_share_indices_and_are_not_dropped(spark):
    df = spark.range(1_000).selectExpr("array(string(id div 2)) AS tokens")
    vocabulary = fit_vocabulary(df, 2, 2, width=16)
    assert len(vocabulary.words) == 16
    assert {
        row.marks.numNonzeros() for row in vocabulary.mark(df, "marks").collect()
    } == {1}


def test_non_convergence_is_logged(spark, usual_site, monkeypatch, caplog):
    reception.question_views_model(spark, usual_site)
    assert "not converged" not in caplog.text
    monkeypatch.setattr(linear, "_MOST_ITERATIONS", 2)
    reception.question_views_model(spark, usual_site)
    assert "not converged after 2 iterations" in caplog.text


def test_models_fall_back_to_mean_when_training_labels_are_constant(spark):
    rows = [(1, 1, datetime(2020, 1, 1), 9), (2, 1, datetime(2022, 1, 1), None)]
    posts = table(spark, "posts", "id post_type_id creation_date view_count", *rows)
    users = table(spark, "users", "id", (1,))
    votes = table(spark, "votes", "id", (1,))
    assert collect_rows(reception.predict_views(posts)) == [(2, None, pytest.approx(9))]
    assert collect_rows(reception.predict_negative_votes(posts, users, votes)) == [
        (2, False, 0.0)
    ]
    untrained_df = reception.predict_negative_votes(
        posts, users, votes, cutoff_year=2000
    )
    assert bag(untrained_df) == bag([(1, False, 0.5), (2, False, 0.5)])


def test_accepted_answer_accuracy_beats_random_baseline(spark, large_site):
    candidates = dict(duckdb_rows(COMPETING_ANSWERS_SQL, large_site))
    rows = collect_rows(reception.accepted_answer_model(spark, large_site))
    accuracy = np.mean([accepted == predicted for _, accepted, predicted in rows])
    assert (
        accuracy
        >= np.mean([1 / len(answers) for answers in candidates.values()]) + 0.15
    )
    assert sorted(row[0] for row in rows) == sorted(candidates)
    assert all(
        predicted in candidates[question_id] for question_id, _, predicted in rows
    )


def test_accepted_answer_model_handles_null_date_text_and_owner(spark, as_if_large):
    posts = table(
        spark,
        "posts",
        "id post_type_id parent_id accepted_answer_id creation_date",
        *[
            (1, 1, None, 3, datetime(2020, 1, 1)),
            (2, 2, 1, None, None),
            (3, 2, 1, None, None),
        ],
        *[
            (4, 1, None, 6, datetime(2022, 1, 1)),
            (5, 2, 4, None, None),
            (6, 2, 4, None, None),
        ],
        *[
            (7, 1, None, 2, datetime(2022, 1, 1)),
            (8, 2, 7, None, None),
            (9, 2, 7, None, None),
        ],
    )
    predicted_df = reception.predict_accepted_answers(
        posts, table(spark, "users", "id", (1,))
    )
    assert collect_rows(predicted_df) == [(4, 6, 5)]


def test_suggested_tags_beat_popularity_baseline(spark, large_site):
    _, test_tags, popular_tags = split_tags(DATED_TAGS_SQL, large_site)
    suggested = collect_ranked_tags(
        tag_suggestions.tag_suggestion_model(spark, large_site)
    )
    hits = sum(
        bool(test_tags[question] & set(tags)) for question, tags in suggested.items()
    )
    assert hits >= 2 * sum(
        bool(tags & set(popular_tags[:3])) for tags in test_tags.values()
    )


def test_every_holdout_question_gets_three_known_tags(spark, odd_site):
    *_, known_tags = split_tags(DATED_TAGS_SQL, odd_site)
    holdout_sql = (
        "SELECT id FROM posts WHERE post_type_id = 1 AND year(creation_date) >= 2022"
    )
    suggested = collect_ranked_tags(
        tag_suggestions.tag_suggestion_model(spark, odd_site)
    )
    assert suggested.keys() == {
        question for (question,) in duckdb_rows(holdout_sql, odd_site)
    }
    assert all(
        len(tags) == 3 and set(tags) <= set(known_tags) for tags in suggested.values()
    )


def test_recommended_tags_beat_popularity_baseline(spark, large_site):
    train, test, popular = split_tags(COVERED_TAGS_SQL, large_site)
    recs = collect_ranked_tags(
        recommendations.answerer_tag_recommendations(spark, large_site)
    )
    baseline = {
        user: [tag for tag in popular if tag not in seen][:5]
        for user, seen in train.items()
    }
    hits = sum(bool(test[user] & set(recs[user])) for user in train)
    assert hits >= 1.08 * sum(bool(test[user] & set(baseline[user])) for user in train)


def test_every_answerer_gets_up_to_five_unseen_tags(spark, odd_site):
    train, _, known_tags = split_tags(COVERED_TAGS_SQL, odd_site)
    recs = collect_ranked_tags(
        recommendations.answerer_tag_recommendations(spark, odd_site)
    )
    assert recs.keys() <= train.keys()
    for user, seen in train.items():
        eligible = set(known_tags) - seen
        tags = recs.get(user, [])
        assert set(tags) <= eligible and len(tags) == min(5, len(eligible))


def segment_distances(result):
    """Return each user's features and squared distances to the assigned and nearest centroids."""
    points = np.log1p(result[list(segments.ACTIVITY_COLUMNS)].to_numpy())
    labels = result.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return points, distances[np.arange(len(labels)), labels], distances.min(axis=1)


@pytest.mark.parametrize("site", ["usual_site", "awkward_site"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, request, site
):
    site = request.getfixturevalue(site)
    result = segments.user_segments(spark, site).toPandas()
    points, assigned_dist, nearest_dist = segment_distances(result)
    assert sorted(zip(result.user_id)) == sorted(
        duckdb_rows("SELECT id FROM users", site)
    )
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.98
    assert assigned_dist.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("points", [0, 1, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, points):
    counts = (f"id div 3 AS {name}" for name in segments.ACTIVITY_COLUMNS)
    result = segments.segment_users(
        spark.range(3 * points).selectExpr("id AS user_id", *counts)
    )
    assignments = set(collect_rows(result.select("badges", "segment")))
    assert len(assignments) == points
    assert {segment for _, segment in assignments} == set(range(min(points, 5)))


def test_volume_forecast_captures_trend_and_seasonality(spark):
    def monthly_volume(tag, year, month):
        trend = 12 * (year - 2010) + month
        volume_by_tag = {
            "steady": 30,
            "summer": 90 if month == 7 else 20,
            "rising": trend,
        }
        return 0 if year == 2020 else volume_by_tag[tag]

    rows = [
        (1, f"<{tag}>", datetime(year, month, 1))
        for tag in ("steady", "summer", "rising")
        for year in range(2011, 2021)
        for month in range(1, 13)
        for _ in range(monthly_volume(tag, year, month))
    ]
    edge_cases = [
        (1, "<new>", datetime(2019, 1, 1)),
        (1, "<undated>", None),
        (1, None, rows[0][2]),
    ]
    posts = table(spark, "posts", "post_type_id tags creation_date", *rows, *edge_cases)
    result = tag_volume.forecast_tag_volume(posts, 2019, 2020).collect()
    forecast = {(row.tag, row.month): row.expected_questions for row in result}
    assert len(result) == len(forecast) == 3 * 24
    assert forecast["steady", "2020-03"] == pytest.approx(30, rel=0.1)
    assert forecast["summer", "2019-07"] == pytest.approx(90, rel=0.15)
    assert forecast["summer", "2019-08"] == pytest.approx(20, rel=0.15)
    assert forecast["rising", "2019-04"] == pytest.approx(112, rel=0.1)
    residual = sum(
        row.gained for row in result if row.tag == "steady" and row.month >= "2020"
    )
    assert residual == pytest.approx(-360, rel=0.1)


def test_volume_forecast_beats_seasonal_naive_baseline(spark, large_site):
    posts = read_table(spark, large_site, "posts")
    rows = tag_volume.forecast_tag_volume(posts, 2018, 2018).collect()
    prev_year = {
        (row.tag, row.month[5:]): row.questions
        for row in tag_volume.forecast_tag_volume(posts, 2017, 2017).collect()
    }
    naive_sse = sum(
        (row.questions - prev_year.get((row.tag, row.month[5:]), 0)) ** 2
        for row in rows
    )
    assert sum(row.gained**2 for row in rows) < 0.7 * naive_sse


def test_recovers_synthetic_topics_and_their_shares(spark):
    rng = random.Random(0)
    vocabulary = {
        name: [f"{name}{letter}" for letter in "abcdefghijkl"]
        for name in ("air", "sea")
    }
    volumes = {
        (2018, "air"): 240,
        (2018, "sea"): 60,
        (2019, "air"): 60,
        (2019, "sea"): 240,
    }
    rows = [
        (
            1,
            datetime(year, 1, 1),
            f"<p>the {' '.join(rng.sample(vocabulary[name], 8))}</p>",
        )
        for (year, name), count in volumes.items()
        for _ in range(count)
    ]
    posts = table(
        spark, "posts", "post_type_id creation_date body", *rows, (1, None, None)
    )
    null_topic_row, *result = (
        topics.compute_topic_trends(posts, topics=2).orderBy("year").collect()
    )
    assert tuple(null_topic_row) == (None, None, None, 1, 1.0)
    assert all(len({word[:3] for word in row.top_words.split()}) == 1 for row in result)
    assert {
        (int(row.year), row.top_words[:3]): row.questions for row in result
    } == volumes
    assert all(row.share == row.questions / 300 for row in result)


def test_topic_counts_sum_to_questions_per_year(spark, odd_site):
    totals_df = (
        topics.question_topics(spark, odd_site)
        .groupBy("year")
        .sum("questions", "share")
    )
    assert bag(totals_df) == bag(duckdb_rows(QUESTIONS_PER_YEAR_SQL, odd_site))


def test_topics_are_deterministic(spark, usual_site):
    first, second = (bag(topics.question_topics(spark, usual_site)) for _ in range(2))
    assert first == second
