"""Taxi reports against their reference SQL, on sf0.01 and on the odd tables."""

import pytest

from tests.reference import assert_same_rows
from tidewater.plans import sql, taxi
from tidewater.plans import taxi_sql as ref
from tidewater.sources.io import load_table

CASES = {
    "enriched": (taxi.run_enriched, ref.ENRICHED_TRIPS_SQL),
    "zone_revenue": (taxi.run_zone_revenue, ref.ZONE_REVENUE_TOP10_SQL),
    "zone_tips": (taxi.run_zone_tips, ref.ZONE_TIPS_TOP10_SQL),
    "borough_revenue": (taxi.run_borough_revenue, ref.BOROUGH_REVENUE_SQL),
    "borough_counts": (taxi.run_borough_counts, ref.BOROUGH_COUNTS_SQL),
    "hourly_tips": (taxi.run_hourly_tips, ref.HOURLY_CARD_TIPS_SQL),
    "daily_trend": (taxi.run_daily_trend, ref.DAILY_TREND_SQL),
    "daily_next": (taxi.run_daily_next, ref.DAILY_NEXT_SQL),
    "daily_moving_week": (taxi.run_daily_moving_week, ref.DAILY_MOVING_WEEK_SQL),
    "running_revenue": (taxi.run_running_revenue, ref.RUNNING_REVENUE_SQL),
    "top_share": (taxi.run_top_share, ref.TOP_SHARE_SQL),
    "time_profile": (taxi.run_time_profile, ref.TIME_PROFILE_SQL),
    "payment_mix": (taxi.run_payment_mix, ref.PAYMENT_MIX_SQL),
    "top_routes": (taxi.run_top_routes, ref.TOP_ROUTES_SQL),
    "fare_anomalies": (taxi.run_fare_anomalies, ref.FARE_ANOMALIES_SQL),
    "positive_summary": (taxi.run_positive_summary, ref.POSITIVE_SUMMARY_SQL),
    "with_zone_names": (taxi.run_with_zone_names, ref.TRIPS_WITH_ZONE_NAMES_SQL),
    "zone_coverage": (taxi.run_zone_coverage, ref.ZONE_COVERAGE_SQL),
    "zone_names_salted": (taxi.run_with_zone_names_salted, ref.TRIPS_WITH_ZONE_NAMES_SQL),
    "borough_counts_merge": (taxi.run_borough_counts_merge, ref.BOROUGH_COUNTS_SQL),
    "zone_profile": (taxi.run_zone_profile, ref.ZONE_PROFILE_SQL),
    "key_skew": (taxi.run_key_skew, ref.KEY_SKEW_SQL),
    "describe": (taxi.run_describe, ref.DESCRIBE_SQL),
    "longest": (taxi.run_longest, ref.LONGEST_SQL),
    "passenger_counts": (taxi.run_passenger_counts, ref.PASSENGER_COUNTS_SQL),
    "distinct_dropoffs": (taxi.run_distinct_dropoffs, ref.DISTINCT_DROPOFFS_SQL),
    "total_ranks": (taxi.run_total_ranks, ref.TOTAL_RANKS_SQL),
    "top_fares": (taxi.run_top_fares, ref.TOP_FARES_SQL),
    "sorted": (taxi.run_sorted, ref.SORTED_TRIPS_SQL),
    "card_payments": (sql.run_card_payments, ref.CARD_PAYMENTS_SQL),
    "zone_summary": (sql.run_zone_summary, ref.ZONE_SUMMARY_SQL),
    "table_listing": (sql.run_table_listing, ref.TABLE_LISTING_SQL),
    "zone_names_upper": (sql.run_zone_names_upper, ref.ZONE_NAMES_UPPER_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_sf001(spark, sf01, duck01, case):
    job, query = CASES[case]
    assert_same_rows(job(spark, sf01), duck01, query)


@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_odd(spark, odd, duck_odd, case):
    job, query = CASES[case]
    assert_same_rows(job(spark, odd), duck_odd, query)


def test_zone_table_before_cut(spark, sf01, duck01):
    trips, zones = load_table(spark, sf01, "taxi_trips"), load_table(spark, sf01, "taxi_zones")
    assert_same_rows(taxi.zone_table(taxi.clean(taxi.enrich(trips)), zones), duck01, ref.ZONE_TABLE_SQL)
    assert_same_rows(taxi.zone_revenue(trips, zones), duck01, ref.ZONE_REVENUE_TOP10_SQL)
