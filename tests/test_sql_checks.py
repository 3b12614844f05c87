"""Every job with an SQL statement returns what the statement returns on DuckDB,
on the smallest data folder and on a copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import pytest

from growthlens.plans import activity, campaign, carts, cookbook, events, search, funnel, identity, ingest, orders, retention, screens, sessions, stores, visits
from growthlens.streaming import jobs as streaming
from tests.compare import assert_same

CHECKS = [
    (events.flatten_event_params, events.FLATTENED_EVENTS_SQL),
    (events.event_lookup, events.EVENT_LOOKUP_SQL),
    (events.event_params_unnest, events.PARAMS_LONG_FORM_SQL),
    (events.param_key_profile, events.PARAM_KEY_PROFILE_SQL),
    (events.app_logs_local_time, events.LOCAL_TIME_SQL),
    (events.app_logs_quality_report, events.QUALITY_REPORT_SQL),
    (events.top_cart_foods_daily, events.TOP_CART_FOODS_SQL),
    (funnel.funnel_daily, funnel.FUNNEL_DAILY_SQL),
    (funnel.funnel_period, funnel.FUNNEL_PERIOD_SQL),
    (funnel.funnel_by_platform, funnel.FUNNEL_BY_PLATFORM_SQL),
    (funnel.funnel_step_conversion, funnel.STEP_CONVERSION_SQL),
    (funnel.funnel_ordered_session, funnel.ORDERED_SESSION_FUNNEL_SQL),
    (retention.retention_day_n, retention.RETENTION_DAY_N_SQL),
    (retention.retention_weekly, retention.RETENTION_WEEKLY_SQL),
    (retention.retention_calendar_week, retention.RETENTION_CALENDAR_WEEK_SQL),
    (retention.cohort_retention_matrix, retention.COHORT_MATRIX_SQL),
    (retention.daily_active_users, retention.DAILY_ACTIVE_USERS_SQL),
    (retention.weekly_active_users, retention.WEEKLY_ACTIVE_USERS_SQL),
    (retention.monthly_active_users, retention.MONTHLY_ACTIVE_USERS_SQL),
    (retention.dau_mau_stickiness, retention.STICKINESS_SQL),
    (retention.new_vs_returning_daily, retention.NEW_VS_RETURNING_SQL),
    (sessions.sessionize_global_counter, sessions.SESSIONIZE_GLOBAL_COUNTER_SQL),
    (sessions.sessionize_per_user, sessions.SESSIONIZE_PER_USER_SQL),
    (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    (orders.pivot_sum, orders.PIVOT_SUM_SQL),
    (orders.pivot_max, orders.PIVOT_MAX_SQL),
    (orders.pivot_presence, orders.PIVOT_PRESENCE_SQL),
    (orders.pivot_sum_zero_filled, orders.PIVOT_SUM_ZERO_FILLED_SQL),
    (orders.pivot_count, orders.PIVOT_COUNT_SQL),
    (orders.order_running_metrics, orders.ORDER_RUNNING_METRICS_SQL),
    (orders.user_order_gaps, orders.USER_ORDER_GAPS_SQL),
    (orders.order_cohort_retention_monthly, orders.ORDER_COHORT_RETENTION_SQL),
    (orders.daily_revenue_running_total, orders.DAILY_REVENUE_SQL),
    (orders.user_rfm, orders.USER_RFM_SQL),
    (activity.activity_total_per_user, activity.ACTIVITY_TOTAL_PER_USER_SQL),
    (activity.activity_total_count_user, activity.ACTIVITY_TOTAL_COUNT_USER_SQL),
    (activity.activity_running_count, activity.ACTIVITY_RUNNING_COUNT_SQL),
    (activity.active_day_ordinal, activity.ACTIVE_DAY_ORDINAL_SQL),
    (activity.weekly_team_leaders, activity.WEEKLY_TEAM_LEADERS_SQL),
    (activity.weekly_team_leaders_cumulative, activity.WEEKLY_TEAM_LEADERS_CUMULATIVE_SQL),
    (activity.previous_week_activity, activity.PREVIOUS_WEEK_ACTIVITY_SQL),
    (activity.previous_week_activity_windowed, activity.PREVIOUS_WEEK_ACTIVITY_WINDOWED_SQL),
    (activity.cumulative_daily_activity, activity.CUMULATIVE_DAILY_ACTIVITY_SQL),
    (activity.calendar_week_team_leaders, activity.CALENDAR_WEEK_LEADERS_SQL),
    (activity.activity_calendar_week_before, activity.CALENDAR_WEEK_BEFORE_SQL),
    (visits.next_visits, visits.NEXT_VISITS_SQL),
    (visits.next_and_previous_visits, visits.NEXT_AND_PREVIOUS_VISITS_SQL),
    (visits.next_visits_first_1000, visits.NEXT_VISITS_FIRST_1000_SQL),
    (visits.visit_return_intervals, visits.VISIT_RETURN_INTERVALS_SQL),
    (visits.monthly_visitor_flow, visits.MONTHLY_VISITOR_FLOW_SQL),
    (stores.forward_fill, stores.FORWARD_FILL_SQL),
    (stores.forward_fill_bounded, stores.FORWARD_FILL_BOUNDED_SQL),
    (stores.filled_moving_average, stores.FILLED_MOVING_AVERAGE_SQL),
    (stores.bounded_fill_moving_average, stores.BOUNDED_FILL_MOVING_AVERAGE_SQL),
    (stores.store_fill_missing_dates, stores.STORE_FILL_MISSING_DATES_SQL),
    (stores.store_weekly_orders, stores.STORE_WEEKLY_ORDERS_SQL),
    (ingest.ingest_app_logs, ingest.CLEAN_APP_LOGS_SQL),
    (ingest.ingest_food_orders, ingest.CLEAN_FOOD_ORDERS_SQL),
    (ingest.build_daily_orders, ingest.DAILY_ORDER_COUNTS_SQL),
    (ingest.build_monthly_visits, ingest.MONTHLY_VISITS_FROM_LOGS_SQL),
    (ingest.ingest_store_daily_orders, ingest.CLEAN_STORE_REPORTS_SQL),
    (ingest.daily_kpi_report, ingest.DAILY_KPI_SQL),
    (streaming.stream_ingest_app_logs, ingest.CLEAN_APP_LOGS_SQL),
    (streaming.funnel_daily_stream, funnel.FUNNEL_DAILY_SQL),
    (streaming.daily_active_users_stream, retention.DAILY_ACTIVE_USERS_SQL),
    (streaming.hourly_event_counts_stream, streaming.HOURLY_EVENT_COUNTS_SQL),
    (streaming.sessionize_stream, sessions.SESSION_SUMMARY_SQL),
    (identity.identity_stitching, identity.IDENTITY_STITCHING_SQL),
    (campaign.banner_campaign_performance, campaign.BANNER_PERFORMANCE_SQL),
    (campaign.order_last_banner_click, campaign.LAST_BANNER_CLICK_SQL),
    (campaign.campaign_cost_report, campaign.CAMPAIGN_COST_SQL),
    (search.search_outcomes, search.SEARCH_OUTCOMES_SQL),
    (orders.cohort_lifetime_value, orders.COHORT_VALUE_SQL),
    (ingest.customer_profile, ingest.CUSTOMER_PROFILE_SQL),
    (streaming.abandoned_carts, streaming.ABANDONED_CARTS_SQL),
    (carts.foods_carted_together, carts.FOODS_TOGETHER_SQL),
    (screens.screen_flow, screens.SCREEN_FLOW_SQL),
    (retention.retention_survival_curve, retention.SURVIVAL_CURVE_SQL),
    (search.search_terms_weekly_top, search.SEARCH_TERMS_WEEKLY_TOP_SQL),
    (funnel.funnel_weekly_by_platform, funnel.WEEKLY_FUNNEL_BY_PLATFORM_SQL),
    (funnel.session_funnel_by_entry_screen, funnel.SESSION_FUNNEL_BY_ENTRY_SCREEN_SQL),
    (retention.retention_by_first_platform, retention.RETENTION_BY_PLATFORM_SQL),
    (cookbook.scan_table, cookbook.SCAN_TABLE_SQL),
    (cookbook.project_alias, cookbook.PROJECT_ALIAS_SQL),
    (cookbook.project_star_append, cookbook.PROJECT_STAR_APPEND_SQL),
    (cookbook.project_star_except, cookbook.PROJECT_STAR_EXCEPT_SQL),
    (cookbook.filter_equal_and, cookbook.FILTER_EQUAL_AND_SQL),
    (cookbook.filter_in, cookbook.FILTER_IN_SQL),
    (cookbook.filter_between, cookbook.FILTER_BETWEEN_SQL),
    (cookbook.predicate_compare, cookbook.PREDICATE_COMPARE_SQL),
    (cookbook.predicate_null, cookbook.PREDICATE_NULL_SQL),
    (cookbook.filter_having, cookbook.FILTER_HAVING_SQL),
    (cookbook.filter_qualify, cookbook.FILTER_QUALIFY_SQL),
    (cookbook.lateral_unnest, cookbook.LATERAL_UNNEST_SQL),
    (cookbook.group_by_keys, cookbook.GROUP_BY_KEYS_SQL),
    (cookbook.group_by_all, cookbook.GROUP_BY_ALL_SQL),
    (cookbook.distinct_rows, cookbook.DISTINCT_ROWS_SQL),
    (cookbook.distinct_then_window, cookbook.DISTINCT_THEN_WINDOW_SQL),
    (cookbook.agg_conditional_sum, cookbook.AGG_CONDITIONAL_SUM_SQL),
    (cookbook.agg_conditional_max, cookbook.AGG_CONDITIONAL_MAX_SQL),
    (cookbook.agg_count, cookbook.AGG_COUNT_SQL),
    (cookbook.agg_count_distinct, cookbook.AGG_COUNT_DISTINCT_SQL),
    (cookbook.window_lead, cookbook.WINDOW_LEAD_SQL),
    (cookbook.window_lag, cookbook.WINDOW_LAG_SQL),
    (cookbook.window_rank, cookbook.WINDOW_RANK_SQL),
    (cookbook.window_first_value, cookbook.WINDOW_FIRST_VALUE_SQL),
    (cookbook.window_last_non_null, cookbook.WINDOW_LAST_NON_NULL_SQL),
    (cookbook.window_partition_min, cookbook.WINDOW_PARTITION_MIN_SQL),
    (cookbook.window_grand_total, cookbook.WINDOW_GRAND_TOTAL_SQL),
    (cookbook.window_running_sum, cookbook.WINDOW_RUNNING_SUM_SQL),
    (cookbook.window_running_sum_by_key, cookbook.WINDOW_RUNNING_SUM_BY_KEY_SQL),
    (cookbook.window_avg_trailing, cookbook.WINDOW_AVG_TRAILING_SQL),
    (cookbook.sort_by_keys, cookbook.SORT_BY_KEYS_SQL),
    (cookbook.union_all, cookbook.UNION_ALL_SQL),
    (cookbook.fn_if, cookbook.FN_IF_SQL),
    (cookbook.fn_case, cookbook.FN_CASE_SQL),
    (cookbook.fn_concat, cookbook.FN_CONCAT_SQL),
    (cookbook.fn_struct_field, cookbook.FN_STRUCT_FIELD_SQL),
    (cookbook.fn_date_literal, cookbook.FN_DATE_LITERAL_SQL),
    (cookbook.fn_timestamp_micros, cookbook.FN_TIMESTAMP_MICROS_SQL),
    (cookbook.fn_local_datetime, cookbook.FN_LOCAL_DATETIME_SQL),
    (cookbook.fn_to_date, cookbook.FN_TO_DATE_SQL),
    (cookbook.fn_week_number, cookbook.FN_WEEK_NUMBER_SQL),
    (cookbook.fn_date_diff, cookbook.FN_DATE_DIFF_SQL),
    (cookbook.fn_second_diff, cookbook.FN_SECOND_DIFF_SQL),
    (cookbook.fn_safe_divide, cookbook.FN_SAFE_DIVIDE_SQL),
    (cookbook.fn_subtract, cookbook.FN_SUBTRACT_SQL),
    (cookbook.sort_by_ordinal, cookbook.SORT_BY_ORDINAL_SQL),
]

IDS = [f"{job.__module__.split('.')[-1]}.{job.__name__}" for job, _ in CHECKS]


@pytest.mark.parametrize("job,sql", CHECKS, ids=IDS)
def test_matches_sql_small(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CHECKS, ids=IDS)
def test_matches_sql_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
