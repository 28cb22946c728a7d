"""Every query with reference SQL equals that SQL run by DuckDB over the stored tables."""

from __future__ import annotations

import os

import pytest

from docframe.plans import activities as A
from docframe.plans import payloads as P
from docframe.plans import sites as S
from tests.helpers import assert_matches_sql

CASES = [
    (A.eva_collection_scan, A.EVA_COLLECTION_SCAN_SQL),
    (A.iss_activities, A.ISS_ACTIVITIES_SQL),
    (A.crew_member_split, A.CREW_MEMBER_SPLIT_SQL),
    (A.duration_seconds_job, A.DURATION_SECONDS_SQL),
    (A.eva_member_rows, A.EVA_MEMBER_ROWS_SQL),
    (A.activity_date_parse, A.ACTIVITY_DATE_PARSE_SQL),
    (A.crew_duration_stats, A.CREW_STATS_SQL),
    (A.crew_duration_stats_zero, A.CREW_STATS_SQL),
    (A.crew_stats_replace_results, A.CREW_STATS_SQL),
    (A.crew_stats_incremental, A.CREW_STATS_SQL),
    (A.member_vehicle_stats, A.MEMBER_VEHICLE_STATS_SQL),
    (A.member_yearly_activity, A.MEMBER_YEARLY_ACTIVITY_SQL),
    (A.member_first_last, A.MEMBER_FIRST_LAST_SQL),
    (A.member_total_time_top, A.MEMBER_TOTAL_TIME_TOP_SQL),
    (A.country_duration_totals, A.COUNTRY_DURATION_TOTALS_SQL),
    (A.vehicle_activity_summary, A.VEHICLE_ACTIVITY_SUMMARY_SQL),
    (A.duration_quality_report, A.DURATION_QUALITY_REPORT_SQL),
    (A.crew_size_distribution, A.CREW_SIZE_DISTRIBUTION_SQL),
    (A.crew_member_directory, A.CREW_MEMBER_DIRECTORY_SQL),
    (A.crew_pairs, A.CREW_PAIRS_SQL),
    (A.eva_distinct_records, A.EVA_DISTINCT_RECORDS_SQL),
    (A.eva_number_conflicts, A.EVA_NUMBER_CONFLICTS_SQL),
    (A.eva_record_quality, A.EVA_RECORD_QUALITY_SQL),
    (A.late_activity_rows, A.LATE_ACTIVITY_ROWS_SQL),
    (S.sites_flatten, S.SITES_FLATTEN_SQL),
    (S.sites_per_center, S.SITES_PER_CENTER_SQL),
    (S.active_sites_with_link, S.ACTIVE_SITES_WITH_LINK_SQL),
    (S.recent_active_sites, S.RECENT_ACTIVE_SITES_SQL),
    (S.center_contacts, S.CENTER_CONTACTS_SQL),
    (S.center_contacts_sql, S.CENTER_CONTACTS_SQL),
    (S.sites_updated_since, S.SITES_UPDATED_SINCE_SQL),
    (S.site_status_audit, S.SITE_STATUS_AUDIT_SQL),
    (S.sites_per_center_status, S.SITES_PER_CENTER_STATUS_SQL),
    (S.sites_per_center_normalized, S.SITES_PER_CENTER_NORMALIZED_SQL),
    (S.center_coordinates, S.CENTER_COORDINATES_SQL),
    (S.site_contact_directory, S.SITE_CONTACT_DIRECTORY_SQL),
    (S.site_link_coverage, S.SITE_LINK_COVERAGE_SQL),
    (S.site_zipcode_check, S.SITE_ZIPCODE_CHECK_SQL),
    (S.site_record_quality, S.SITE_RECORD_QUALITY_SQL),
    (P.payload_fetch_summary, P.PAYLOAD_FETCH_SUMMARY_SQL),
    (A.member_monthly_time, A.MEMBER_MONTHLY_TIME_SQL),
    (S.sites_by_state_activity, S.SITES_BY_STATE_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize(
    "job,sql",
    [(A.crew_duration_stats_zero, A.CREW_STATS_SQL), (S.sites_per_center, S.SITES_PER_CENTER_SQL), (A.crew_pairs, A.CREW_PAIRS_SQL)],
    ids=["crew_duration_stats_zero", "sites_per_center", "crew_pairs"],
)
def test_odd_tables(spark, tables_root, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(tables_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    assert_matches_sql(job(spark, folder), folder, sql)
