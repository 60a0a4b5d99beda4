"""Compare every job expressible in SQL with its reference query on three test datasets."""

import pytest

from tests.support import assert_matches_sql
from threadlens.ingest import (
    audits,
    changes,
    changes_sql,
    cleaning,
    copies_sql,
    export_sql,
    full_report,
    layout,
    loader,
    post_export,
    subjects,
)
from threadlens.plans import (
    ad_hoc,
    aggregations,
    aggregations_sql,
    badges,
    badges_sql,
    filters,
    filters_sql,
    merges,
    merges_sql,
    ordering,
    ordering_sql,
    people,
    people_sql,
    projections,
    projections_sql,
    quality,
    quality_sql,
    reconciliation,
    reconciliation_sql,
    report,
    report_sql,
    scalars,
    scalars_sql,
    tags,
    tags_sql,
    threads,
    threads_sql,
    trends,
    trends_sql,
    vote_ages,
)
from threadlens.streaming import comments, final_results_sql, posts, votes, yearly

EXPECTED = {
    report.posts_per_year: report_sql.POSTS_PER_YEAR_SQL,
    report.top_users_by_question_views: report_sql.TOP_USERS_BY_QUESTION_VIEWS_SQL,
    report.top_badge_per_year: report_sql.TOP_BADGE_PER_YEAR_SQL,
    report.top_questions_by_comment_score: report_sql.TOP_QUESTIONS_BY_COMMENT_SCORE_SQL,
    report.top_posts_by_period_votes: report_sql.TOP_POSTS_BY_PERIOD_VOTES_SQL,
    ad_hoc.sql_over_frames: ad_hoc.ASKERS_BY_QUESTION_COUNT_SQL,
    ad_hoc.derived_table: ad_hoc.COMMENTED_YEARS_PER_QUESTION_SQL,
    projections.select_by_name: projections_sql.SELECT_BY_NAME_SQL,
    projections.select_by_position: projections_sql.SELECT_BY_POSITION_SQL,
    projections.rename_columns: projections_sql.RENAME_COLUMNS_SQL,
    projections.reorder_columns: projections_sql.REORDER_COLUMNS_SQL,
    projections.drop_columns: projections_sql.DROP_COLUMNS_SQL,
    projections.drop_and_reorder_columns: projections_sql.DROP_AND_REORDER_COLUMNS_SQL,
    projections.derive_column: projections_sql.DERIVE_COLUMN_SQL,
    projections.select_qualified_star: projections_sql.SELECT_QUALIFIED_STAR_SQL,
    projections.constant_column: projections_sql.CONSTANT_COLUMN_SQL,
    projections.update_where: projections_sql.UPDATE_WHERE_SQL,
    filters.filter_equals: filters_sql.FILTER_EQUALS_SQL,
    filters.filter_in: filters_sql.FILTER_IN_SQL,
    filters.filter_not_in: filters_sql.FILTER_NOT_IN_SQL,
    filters.filter_compound: filters_sql.FILTER_COMPOUND_SQL,
    filters.drop_null_rows: filters_sql.DROP_NULL_ROWS_SQL,
    scalars.format_year: scalars_sql.FORMAT_YEAR_SQL,
    scalars.format_day: scalars_sql.FORMAT_DAY_SQL,
    scalars.substring: scalars_sql.SUBSTRING_SQL,
    scalars.substring_slices: scalars_sql.SUBSTRING_SLICES_SQL,
    scalars.case_when: scalars_sql.CASE_WHEN_SQL,
    scalars.if_else: scalars_sql.IF_ELSE_SQL,
    scalars.divide: scalars_sql.DIVIDE_SQL,
    scalars.row_sum: scalars_sql.ROW_SUM_SQL,
    scalars.fill_nulls: scalars_sql.FILL_NULLS_SQL,
    scalars.fill_nulls_and_row_sum: scalars_sql.FILL_NULLS_AND_ROW_SUM_SQL,
    scalars.cast_integer: scalars_sql.CAST_INTEGER_SQL,
    merges.join_inner: merges_sql.JOIN_INNER_SQL,
    merges.join_right: merges_sql.JOIN_RIGHT_SQL,
    merges.join_using: merges_sql.JOIN_USING_SQL,
    merges.join_full: merges_sql.JOIN_FULL_SQL,
    merges.join_multiway: merges_sql.JOIN_MULTIWAY_SQL,
    merges.users_beside_posts: merges_sql.USERS_BESIDE_POSTS_SQL,
    merges.comments_behind_negative_votes: merges_sql.COMMENTS_BEHIND_NEGATIVE_VOTES_SQL,
    aggregations.count_by_expression: aggregations_sql.COUNT_BY_EXPRESSION_SQL,
    aggregations.count_by_keys: aggregations_sql.COUNT_BY_KEYS_SQL,
    aggregations.reaggregate: aggregations_sql.REAGGREGATE_SQL,
    aggregations.sum_by_key: aggregations_sql.SUM_BY_KEY_SQL,
    aggregations.max_by_key: aggregations_sql.MAX_BY_KEY_SQL,
    aggregations.first_by_key: aggregations_sql.FIRST_BY_KEY_SQL,
    aggregations.argmax_by_key: aggregations_sql.ARGMAX_BY_KEY_SQL,
    aggregations.pivot_conditional: aggregations_sql.PIVOT_CONDITIONAL_SQL,
    aggregations.share_of_group: aggregations_sql.SHARE_OF_GROUP_SQL,
    aggregations.distinct_rows: aggregations_sql.DISTINCT_ROWS_SQL,
    aggregations.distinct_by_key: aggregations_sql.DISTINCT_BY_KEY_SQL,
    aggregations.join_back_on_max: aggregations_sql.JOIN_BACK_ON_MAX_SQL,
    aggregations.aggregate_custom: aggregations_sql.AGGREGATE_CUSTOM_SQL,
    aggregations.sum_null_policies: aggregations_sql.SUM_NULL_POLICIES_SQL,
    ordering.window_sum: ordering_sql.WINDOW_SUM_SQL,
    ordering.window_max_where: ordering_sql.WINDOW_MAX_WHERE_SQL,
    ordering.top_row_per_group: ordering_sql.TOP_ROW_PER_GROUP_SQL,
    ordering.sort_single_key: ordering_sql.SORT_SINGLE_KEY_SQL,
    ordering.sort_multi_key: ordering_sql.SORT_MULTI_KEY_SQL,
    ordering.top_k: ordering_sql.TOP_K_SQL,
    reconciliation.table_diff: reconciliation_sql.TABLE_DIFF_SQL,
    reconciliation.table_diff_coerced: reconciliation_sql.TABLE_DIFF_COERCED_SQL,
    reconciliation.table_diff_by_key: reconciliation_sql.TABLE_DIFF_BY_KEY_SQL,
    reconciliation.mirror_ranges_to_resend: reconciliation_sql.MIRROR_RANGES_TO_RESEND_SQL,
    quality.profile_used_columns: quality_sql.PROFILE_USED_COLUMNS_SQL,
    quality.broken_reference_audit: quality_sql.BROKEN_REFERENCE_AUDIT_SQL,
    quality.stored_counter_audit: quality_sql.STORED_COUNTER_AUDIT_SQL,
    quality.repeated_rows_audit: quality_sql.REPEATED_ROWS_AUDIT_SQL,
    quality.ranking_cutoff_ties: quality_sql.RANKING_CUTOFF_TIES_SQL,
    people.user_activity_profile: people_sql.USER_ACTIVITY_PROFILE_SQL,
    people.top_users_per_year: people_sql.TOP_USERS_PER_YEAR_SQL,
    people.view_concentration_per_year: people_sql.VIEW_CONCENTRATION_PER_YEAR_SQL,
    people.views_by_location: people_sql.VIEWS_BY_LOCATION_SQL,
    people.user_cohort_retention: people_sql.USER_COHORT_RETENTION_SQL,
    threads.question_thread_summary: threads_sql.QUESTION_THREAD_SUMMARY_SQL,
    threads.answer_speed_per_year: threads_sql.ANSWER_SPEED_PER_YEAR_SQL,
    tags.top_questions_per_tag: tags_sql.TOP_QUESTIONS_PER_TAG_SQL,
    tags.tag_share_by_period: tags_sql.TAG_SHARE_BY_PERIOD_SQL,
    tags.tag_pairs: tags_sql.TAG_PAIRS_SQL,
    tags.unanswered_questions_per_tag: tags_sql.UNANSWERED_QUESTIONS_PER_TAG_SQL,
    tags.period_votes_per_tag: tags_sql.PERIOD_VOTES_PER_TAG_SQL,
    tags.question_view_outliers: tags_sql.QUESTION_VIEW_OUTLIERS_SQL,
    badges.badge_shares_per_year: badges_sql.BADGE_SHARES_PER_YEAR_SQL,
    badges.badge_activity_effect: badges_sql.BADGE_ACTIVITY_EFFECT_SQL,
    trends.monthly_site_activity: trends_sql.MONTHLY_SITE_ACTIVITY_SQL,
    trends.vote_rollup: trends_sql.VOTE_ROLLUP_SQL,
    trends.post_score_history: trends_sql.POST_SCORE_HISTORY_SQL,
    vote_ages.post_vote_half_life: vote_ages.POST_VOTE_HALF_LIFE_SQL,
    audits.check_dump_headers: export_sql.CHECK_DUMP_HEADERS_SQL,
    audits.infer_dump_schema: export_sql.INFER_DUMP_SCHEMA_SQL,
    audits.dump_unreadable_values: export_sql.DUMP_UNREADABLE_VALUES_SQL,
    changes.upsert_posts: changes_sql.UPSERT_POSTS_SQL,
    changes.post_version_history: changes_sql.POST_VERSION_HISTORY_SQL,
    changes.refresh_period_votes: report_sql.PERIOD_VOTE_COUNTS_SQL,
    full_report.full_report_from_dump: export_sql.FULL_REPORT_FROM_DUMP_SQL,
    full_report.checked_report_from_dump: export_sql.CHECKED_REPORT_FROM_DUMP_SQL,
    loader.replay_quarantine: export_sql.REPLAY_QUARANTINE_SQL,
    loader.load_dump: export_sql.LOAD_DUMP_SQL,
    loader.load_posts_from_dump: export_sql.LOAD_POSTS_FROM_DUMP_SQL,
    loader.resume_dump_load: export_sql.RESUME_DUMP_LOAD_SQL,
    post_export.scan_csv_gz: post_export.SCAN_CSV_GZ_SQL,
    post_export.scan_large_csv: post_export.SCAN_CSV_GZ_SQL,
    layout.window_sum_in_buckets: ordering_sql.WINDOW_SUM_SQL,
    layout.join_multiway_in_buckets: merges_sql.JOIN_MULTIWAY_SQL,
    cleaning.clean_site_tables: copies_sql.CLEAN_SITE_TABLES_SQL,
    subjects.export_subject_dump: copies_sql.EXPORT_SUBJECT_DUMP_SQL,
    comments.stream_comment_score_leaders: final_results_sql.STREAM_COMMENT_SCORE_LEADERS_SQL,
    comments.stream_comment_sessions: final_results_sql.STREAM_COMMENT_SESSIONS_SQL,
    posts.stream_user_view_totals: final_results_sql.STREAM_USER_VIEW_TOTALS_SQL,
    posts.stream_quick_answers: final_results_sql.STREAM_QUICK_ANSWERS_SQL,
    votes.stream_period_votes: report_sql.TOP_POSTS_BY_PERIOD_VOTES_SQL,
    votes.stream_votes_to_table: final_results_sql.STREAM_VOTES_TO_TABLE_SQL,
    votes.stream_negative_vote_bursts: final_results_sql.STREAM_NEGATIVE_VOTE_BURSTS_SQL,
    yearly.stream_posts_per_year: report_sql.POSTS_PER_YEAR_SQL,
    yearly.stream_top_badge_per_year: report_sql.TOP_BADGE_PER_YEAR_SQL,
}

pytestmark = pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)


def test_matches_sql_on_typical_data(spark, usual_site, job):
    assert_matches_sql(job(spark, usual_site), EXPECTED[job], usual_site)


def test_matches_sql_on_edge_cases_with_skew_handling(
    spark, awkward_site, as_if_large, job
):
    assert_matches_sql(job(spark, awkward_site), EXPECTED[job], awkward_site)


def test_matches_sql_on_empty_tables(spark, empty_site, job):
    assert_matches_sql(job(spark, empty_site), EXPECTED[job], empty_site)
