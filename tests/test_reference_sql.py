"""Each job equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from riskstream.plans import decoding, live, quality, reports
from tests.conftest import assert_same_rows

CASES = [
    ("risk_scores", live.risk_scores, live.RISK_SCORES_SQL),
    ("customer_birth_years", live.customer_birth_years, live.CUSTOMER_BIRTH_YEARS_SQL),
    ("risk_by_birth_year", live.risk_by_birth_year, live.RISK_BY_BIRTH_YEAR_SQL),
    ("decode_change_envelopes", decoding.decode_change_envelopes, decoding.DECODE_CHANGE_ENVELOPES_SQL),
    ("decode_customer_profiles", decoding.decode_customer_profiles, decoding.DECODE_CUSTOMER_PROFILES_SQL),
    ("complete_profiles", decoding.complete_profiles, decoding.COMPLETE_PROFILES_SQL),
    ("parse_risk_events", decoding.parse_risk_events, decoding.PARSE_RISK_EVENTS_SQL),
    ("snapshot_customer_profiles", decoding.snapshot_customer_profiles, decoding.SNAPSHOT_CUSTOMER_PROFILES_SQL),
    ("key_value_mismatch", decoding.key_value_mismatch, decoding.KEY_VALUE_MISMATCH_SQL),
    ("dedupe_risk_events", decoding.dedupe_risk_events, decoding.DEDUPE_RISK_EVENTS_SQL),
    ("birth_year_profile_counts", decoding.birth_year_profile_counts, decoding.BIRTH_YEAR_PROFILE_COUNTS_SQL),
    ("mean_risk_by_birth_year", reports.mean_risk_by_birth_year, reports.MEAN_RISK_BY_BIRTH_YEAR_SQL),
    ("median_risk_by_birth_year", reports.median_risk_by_birth_year, reports.MEDIAN_RISK_BY_BIRTH_YEAR_SQL),
    ("risk_stats_per_customer", reports.risk_stats_per_customer, reports.RISK_STATS_PER_CUSTOMER_SQL),
    ("latest_risk_per_customer", reports.latest_risk_per_customer, reports.LATEST_RISK_PER_CUSTOMER_SQL),
    ("top_risk_customers", reports.top_risk_customers, reports.TOP_RISK_CUSTOMERS_SQL),
    ("hot_customers", reports.hot_customers, reports.HOT_CUSTOMERS_SQL),
    ("risk_score_histogram", reports.risk_score_histogram, reports.RISK_SCORE_HISTOGRAM_SQL),
    ("score_outliers_by_birth_year", reports.score_outliers_by_birth_year, reports.SCORE_OUTLIERS_BY_BIRTH_YEAR_SQL),
    ("unmatched_risk_customers", reports.unmatched_risk_customers, reports.UNMATCHED_RISK_CUSTOMERS_SQL),
    ("profiles_without_risk", reports.profiles_without_risk, reports.PROFILES_WITHOUT_RISK_SQL),
    ("late_risk_events", reports.late_risk_events, reports.LATE_RISK_EVENTS_SQL),
    ("ingest_delay_by_hour", reports.ingest_delay_by_hour, reports.INGEST_DELAY_BY_HOUR_SQL),
    ("daily_risk_summary", reports.daily_risk_summary, reports.DAILY_RISK_SUMMARY_SQL),
    ("risk_by_birth_year_deduped", reports.risk_by_birth_year_deduped, reports.RISK_BY_BIRTH_YEAR_DEDUPED_SQL),
    ("risk_score_trend_by_birth_year", reports.risk_score_trend_by_birth_year, reports.RISK_SCORE_TREND_BY_BIRTH_YEAR_SQL),
    ("quarantine_risk_records", quality.quarantine_risk_records, quality.QUARANTINE_RISK_RECORDS_SQL),
    ("quarantine_change_records", quality.quarantine_change_records, quality.QUARANTINE_CHANGE_RECORDS_SQL),
    ("record_quality_counts", quality.record_quality_counts, quality.RECORD_QUALITY_COUNTS_SQL),
    ("topic_offset_coverage", quality.topic_offset_coverage, quality.TOPIC_OFFSET_COVERAGE_SQL),
    ("redelivered_records", quality.redelivered_records, quality.REDELIVERED_RECORDS_SQL),
    ("split_change_feed_by_set", quality.split_change_feed_by_set, quality.SPLIT_CHANGE_FEED_BY_SET_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid)
