"""Each named query against its reference SQL, run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from starmart.plans import cleaning_queries as cq
from starmart.plans import load_queries as lq
from starmart.plans import profile_queries as pq
from starmart.plans import reference_sql as ref
from starmart.plans import report_queries as rq
from starmart.plans import star_queries as sq
from tests.compare import assert_same_rows, duck

CASES = [
    (cq.normalize_labels, ref.NORMALIZED_LABELS_SQL),
    (cq.default_blank_labels, ref.DEFAULTED_LABELS_SQL),
    (cq.classify_rooms_values, ref.ROOM_LABELS_SQL),
    (cq.classify_parking_values, ref.PARKING_LABELS_SQL),
    (cq.clean_transaction_numbers, ref.CLEAN_NUMBERS_SQL),
    (cq.parse_instance_dates, ref.PARSED_DATES_SQL),
    (cq.parse_measures, ref.PARSED_MEASURES_SQL),
    (cq.dimension_keys, ref.DIMENSION_KEYS_SQL),
    (cq.row_fingerprints, ref.FINGERPRINT_COUNTS_SQL),
    (cq.line_items, ref.LINE_ITEMS_SQL),
    (cq.blank_project_rows, ref.BLANK_PROJECT_ROWS_SQL),
    (cq.dedup_line_items, ref.DEDUPLICATED_ITEMS_SQL),
    (cq.lookup_area_keys, ref.AREA_LOOKUP_SQL),
    (cq.lookup_composite_keys, ref.COMPOSITE_LOOKUP_SQL),
    (cq.new_fingerprints, ref.NEW_FINGERPRINTS_SQL),
    (cq.assign_new_fact_ids, ref.NEW_FACT_IDS_SQL),
    (sq.dim_area, ref.DIM_AREA_SQL),
    (sq.dim_property_type, ref.DIM_PROPERTY_TYPE_SQL),
    (sq.dim_transaction_type, ref.DIM_TRANSACTION_TYPE_SQL),
    (sq.dim_rooms, ref.DIM_ROOMS_SQL),
    (sq.dim_project, ref.DIM_PROJECT_SQL),
    (sq.build_star, ref.STAR_ROW_COUNTS_SQL),
    (sq.fact_transactions, ref.FACT_SQL),
    (sq.month_slice, ref.MONTH_SLICE_SQL),
    (sq.refresh_star, ref.REFRESH_INSERTS_SQL),
    (sq.validate_star, ref.GATE_REPORT_SQL),
    (sq.refresh_and_validate, ref.GATE_REPORT_SQL),
    (sq.recover_interrupted_refresh, ref.RECOVERED_REFRESH_SQL),
    (sq.merge_dim_area, ref.MERGED_AREAS_SQL),
    (sq.merge_dim_project, ref.MERGED_PROJECTS_SQL),
    (sq.merge_dim_transaction_type, ref.MERGED_TRANSACTION_TYPES_SQL),
    (sq.merge_fact, ref.MERGED_FACT_ROWS_SQL),
    (sq.replay_daily_batches, ref.REPLAY_SQL),
    (sq.publish_warehouse_tables, ref.DATA_DICTIONARY_SQL),
    (sq.check_dimension_keys_query, ref.DIMENSION_KEY_REPEATS_SQL),
    (sq.check_orphan_keys, ref.ORPHAN_KEYS_SQL),
    (sq.check_fingerprints_query, ref.FINGERPRINT_REPEATS_SQL),
    (sq.business_sanity, ref.BUSINESS_SANITY_SQL),
    (sq.reconcile_row_counts, ref.ROW_COUNT_RECONCILIATION_SQL),
    (sq.duplicate_dimension_labels, ref.DUPLICATE_LABELS_SQL),
    (sq.fingerprint_conflicts_query, ref.FINGERPRINT_CONFLICTS_SQL),
    (sq.dangling_fact_keys, ref.DANGLING_KEYS_SQL),
    (sq.distinct_members, ref.DISTINCT_MEMBERS_SQL),
    (pq.row_count, ref.ROW_COUNT_SQL),
    (pq.null_rate_profile, ref.NULL_RATE_SQL),
    (pq.blank_counts, ref.BLANK_COUNTS_SQL),
    (pq.null_counts, ref.NULL_COUNTS_SQL),
    (pq.rooms_missing_crosstab, ref.ROOMS_CROSSTAB_SQL),
    (pq.repeated_transaction_numbers, ref.REPEATED_NUMBERS_SQL),
    (pq.surplus_duplicate_rows, ref.SURPLUS_ROWS_SQL),
    (pq.area_case_variants, ref.AREA_VARIANTS_SQL),
    (pq.project_case_variants, ref.PROJECT_VARIANTS_SQL),
    (pq.null_summary, ref.NULL_SUMMARY_SQL),
    (pq.profile_staging, ref.STAGING_PROFILE_SQL),
    (pq.label_variant_report, ref.LABEL_VARIANTS_SQL),
    (pq.corrected_records, ref.CORRECTED_RECORDS_SQL),
    (pq.late_arrivals_by_batch, ref.LATE_ARRIVALS_SQL),
    (rq.star_view, ref.STAR_VIEW_SQL),
    (rq.dashboard_kpis, ref.AREA_KPIS_SQL),
    (rq.total_value_by_member, ref.VALUE_BY_PROPERTY_TYPE_SQL),
    (rq.avg_price_per_sqft, ref.PRICE_BY_ROOMS_SQL),
    (rq.transaction_counts, ref.COUNTS_BY_GROUP_YEAR_SQL),
    (rq.slice_kpis, ref.SLICED_KPIS_SQL),
    (rq.drill_through, ref.DRILL_THROUGH_SQL),
    (rq.row_security, ref.SECURED_ROWS_SQL),
    (rq.secured_area_kpis, ref.SECURED_KPIS_SQL),
    (rq.display_labels, ref.DISPLAY_LABELS_SQL),
    (rq.monthly_area_trend, ref.MONTHLY_AREA_TREND_SQL),
    (rq.top_projects_by_value, ref.TOP_PROJECTS_SQL),
    (rq.multi_line_transactions, ref.MULTI_LINE_SQL),
    (sq.track_new_column, ref.TRACKED_METRO_SQL),
    (rq.month_restatements, ref.RESTATED_MONTHS_SQL),
    (rq.period_comparison_kpis, ref.PERIOD_COMPARISON_SQL),
    (rq.missing_area_repair, ref.MISSING_AREAS_SQL),
    (lq.latest_landing_rows, ref.LATEST_LANDING_SQL),
    (lq.landing_null_summary, ref.LANDING_NULL_SUMMARY_SQL),
    (lq.landing_repeat_loads, ref.LANDING_REPEATS_SQL),
    (rq.price_bands_by_area, ref.PRICE_BANDS_SQL),
    (lq.load_history, ref.LOAD_HISTORY_SQL),
]


@pytest.fixture(scope="module")
def odd_folder(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf_small, query, sql):
    got = [tuple(r) for r in query(spark, sf_small).collect()]
    want = duck(sf_small).execute(sql).fetchall()
    assert_same_rows(got, want)


PURE = [c for c in CASES if c[0].__module__.endswith(("cleaning_queries", "profile_queries", "report_queries"))]


@pytest.mark.parametrize("query,sql", PURE, ids=[q.__name__ for q, _ in PURE])
def test_query_matches_reference_sql_on_odd_rows(spark, odd_folder, query, sql):
    got = [tuple(r) for r in query(spark, odd_folder).collect()]
    want = duck(odd_folder).execute(sql).fetchall()
    assert_same_rows(got, want)
