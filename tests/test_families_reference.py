"""Crash, film, tag, property and station reports against their reference SQL."""

import pytest

from tests.reference import assert_same_rows
from tidewater.plans import crashes, films, property, stations, tags
from tidewater.plans import crashes_sql, films_sql, property_sql, stations_sql

CASES = {
    "crash_facts": (crashes.run_facts, crashes_sql.CRASH_FACTS_SQL),
    "crash_typed": (crashes.run_typed, crashes_sql.CRASH_TYPED_SQL),
    "crash_severity_weather": (crashes.run_severity_weather, crashes_sql.CRASH_SEVERITY_WEATHER_SQL),
    "crash_time_profile": (crashes.run_time_profile, crashes_sql.CRASH_TIME_PROFILE_SQL),
    "crash_yearly_change": (crashes.run_yearly_change, crashes_sql.CRASH_YEARLY_CHANGE_SQL),
    "crash_department_rank": (crashes.run_department_rank, crashes_sql.CRASH_DEPARTMENT_RANK_SQL),
    "crash_user_profiles": (crashes.run_user_profiles, crashes_sql.CRASH_USER_PROFILES_SQL),
    "crash_crosstab": (crashes.run_crosstab, crashes_sql.CRASH_CROSSTAB_SQL),
    "crash_people_orphans": (crashes.run_people_orphans, crashes_sql.CRASH_PEOPLE_ORPHANS_SQL),
    "crash_vehicle_severity": (crashes.run_vehicle_severity, crashes_sql.CRASH_VEHICLE_SEVERITY_SQL),
    "crash_department_map": (crashes.run_department_map, crashes_sql.CRASH_DEPARTMENT_MAP_SQL),
    "film_top_rated": (films.run_top_rated, films_sql.FILM_TOP_RATED_SQL),
    "film_genre_popularity": (films.run_genre_popularity, films_sql.FILM_GENRE_POPULARITY_SQL),
    "film_user_activity": (films.run_user_activity, films_sql.FILM_USER_ACTIVITY_SQL),
    "film_genre_rank": (films.run_genre_rank, films_sql.FILM_GENRE_RANK_SQL),
    "tag_tokens": (tags.run_tokens, films_sql.TAG_TOKENS_SQL),
    "tag_vocabulary_size": (tags.run_vocabulary_size, films_sql.TAG_VOCABULARY_SIZE_SQL),
    "tag_word_count": (tags.run_word_count, films_sql.TAG_WORD_COUNT_SQL),
    "tag_popularity": (tags.run_popularity, films_sql.TAG_POPULARITY_SQL),
    "property_median_price": (property.run_median_price, property_sql.PROPERTY_MEDIAN_PRICE_SQL),
    "property_cleaning_funnel": (property.run_cleaning_funnel, property_sql.PROPERTY_CLEANING_FUNNEL_SQL),
    "property_price_trend": (property.run_price_trend, property_sql.PROPERTY_PRICE_TREND_SQL),
    "property_commune_trend": (property.run_commune_trend, property_sql.PROPERTY_COMMUNE_TREND_SQL),
    "property_one_per_mutation": (property.run_one_per_mutation, property_sql.PROPERTY_ONE_PER_MUTATION_SQL),
    "property_fill_defaults": (property.run_fill_defaults, property_sql.PROPERTY_FILL_DEFAULTS_SQL),
    "property_orc_roundtrip": (property.run_orc_roundtrip, property_sql.PROPERTY_LAB_ROWS_SQL),
    "property_save_modes": (property.run_save_modes, property_sql.PROPERTY_SAVE_MODES_SQL),
    "station_flatten": (stations.run_flatten, stations_sql.STATION_FLATTEN_SQL),
    "station_info_fields": (stations.run_info_fields, stations_sql.STATION_INFO_FIELDS_SQL),
    "station_availability": (stations.run_availability, stations_sql.STATION_AVAILABILITY_SQL),
    "station_daily_empty": (stations.run_daily_empty, stations_sql.STATION_DAILY_EMPTY_SQL),
    "station_fill_history": (stations.run_fill_history, stations_sql.STATION_FILL_HISTORY_SQL),
    "station_empty_spells": (stations.run_empty_spells, stations_sql.STATION_EMPTY_SPELLS_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_sf001(spark, sf01, duck01, case):
    job, query = CASES[case]
    assert_same_rows(job(spark, sf01), duck01, query)


@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_odd(spark, odd, duck_odd, case):
    job, query = CASES[case]
    assert_same_rows(job(spark, odd), duck_odd, query)
