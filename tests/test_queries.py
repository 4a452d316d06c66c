"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from hearthline.queries import (
    cleaning,
    cleaning_sql,
    districts,
    districts_sql,
    feed,
    feed_sql,
    files,
    files_sql,
    identity,
    identity_sql,
    market,
    market_sql,
    outliers,
    outliers_sql,
    profiles,
    profiles_sql,
    rates,
    rates_sql,
    rebuilds,
    rebuilds_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
)
from tests.compare import assert_matches_sql
from tests.events import get_executed_plans, logged_events

REFERENCE_SQL = {
    feed.feed_flatten: feed_sql.FEED_RECORDS,
    feed.extract_listing_months: feed_sql.LISTING_EXTRACT_RECORDS,
    feed.extract_sold_months: feed_sql.SOLD_EXTRACT_RECORDS,
    feed.sold_feed_to_combined: feed_sql.COMBINED_FEED_SALES,
    feed.feed_pull_audit: feed_sql.FEED_PULL_AUDIT,
    feed.upsert_current_listings: feed_sql.CURRENT_LISTINGS,
    files.combine_listing_files: files_sql.COMBINED_LISTINGS,
    files.combine_sold_files: files_sql.COMBINED_SALES,
    files.extract_file_manifest: files_sql.FILE_MANIFEST,
    files.month_coverage: files_sql.MONTH_COVERAGE,
    files.repeated_header_conflicts: files_sql.HEADER_CONFLICTS,
    files.ingest_file_audit: files_sql.INGEST_AUDIT,
    files.schema_drift_report: files_sql.SCHEMA_DRIFT,
    files.property_type_share: files_sql.PROPERTY_TYPE_SHARE,
    rates.monthly_mortgage_rates: rates_sql.MONTHLY_RATES,
    rates.enrich_mortgage_rates: rates_sql.RATED_RECORDS,
    rates.rate_month_coverage: rates_sql.RATE_MONTH_COVERAGE,
    rates.rates_in_use: rates_sql.RATES_IN_USE,
    rates.rate_merge_audit: rates_sql.RATE_MERGE_AUDIT,
    profiles.profile_datasets: profiles_sql.HEADLINE_FIGURES,
    profiles.column_null_profile: profiles_sql.NULL_PROFILE,
    profiles.high_missing_columns: profiles_sql.HIGH_MISSING_COLUMNS,
    profiles.numeric_profile: profiles_sql.NUMERIC_PROFILE,
    profiles.extreme_outlier_report: profiles_sql.EXTREME_OUTLIERS,
    profiles.box_plot_stats: profiles_sql.BOX_PLOTS,
    profiles.numeric_histograms: profiles_sql.HISTOGRAMS,
    profiles.date_consistency_report: profiles_sql.DATE_CONSISTENCY,
    profiles.sale_to_list_report: profiles_sql.SALE_TO_LIST,
    profiles.days_on_market_profile: profiles_sql.DAYS_ON_MARKET,
    profiles.county_prices: profiles_sql.COUNTY_PRICES,
    profiles.top_counties: profiles_sql.TOP_COUNTIES_BY_PRICE,
    cleaning.clean_sold: cleaning_sql.CLEAN_SALES,
    cleaning.clean_listings: cleaning_sql.CLEAN_LISTINGS,
    cleaning.date_cast_audit: cleaning_sql.DATE_CAST_AUDIT,
    cleaning.number_cast_audit: cleaning_sql.NUMBER_CAST_AUDIT,
    cleaning.quality_flag_summary: cleaning_sql.QUALITY_FLAG_COUNTS,
    cleaning.row_removal_audit: cleaning_sql.ROW_REMOVALS,
    cleaning.cleaned_null_profile: cleaning_sql.CLEANED_NULL_PROFILE,
    cleaning.column_pruning_report: cleaning_sql.PRUNED_COLUMNS,
    cleaning.cleaning_shape_summary: cleaning_sql.CLEANING_SHAPE,
    outliers.flag_and_filter_outliers: outliers_sql.OUTLIER_FLAGS,
    outliers.iqr_thresholds: outliers_sql.OUTLIER_THRESHOLDS,
    outliers.outlier_impact: outliers_sql.OUTLIER_IMPACT,
    outliers.outlier_flag_summary: outliers_sql.OUTLIER_FLAG_COUNTS,
    outliers.local_outlier_fences: outliers_sql.LOCAL_OUTLIER_FLAGS,
    outliers.iterated_outlier_trim: outliers_sql.ITERATED_TRIM,
    districts.load_district_boundaries: districts_sql.DISTRICT_OUTLINES,
    districts.map_school_districts: districts_sql.DISTRICT_ASSIGNMENTS,
    districts.point_district_matches: districts_sql.POINT_MATCHES,
    districts.district_coverage: districts_sql.DISTRICT_COVERAGE,
    districts.top_districts: districts_sql.TOP_DISTRICTS_BY_COUNT,
    districts.district_scorecard: districts_sql.DISTRICT_SCORECARD,
    districts.district_boundary_changes: districts_sql.BOUNDARY_CHANGES,
    districts.nearest_district_for_unassigned: districts_sql.NEAREST_DISTRICTS,
    districts.district_from_postal_code: districts_sql.POSTAL_CODE_DISTRICTS,
    summaries.engineer_features: summaries_sql.DERIVED_FEATURES,
    summaries.feature_completeness: summaries_sql.FEATURE_COMPLETENESS,
    summaries.sold_market_summaries: summaries_sql.SOLD_MARKET_SUMMARIES,
    summaries.listing_market_summaries: summaries_sql.LISTING_MARKET_SUMMARIES,
    summaries.monthly_preview: summaries_sql.MONTHLY_PREVIEW,
    rebuilds.sold_files_to_summaries: rebuilds_sql.SOLD_FILE_SUMMARIES,
    rebuilds.listing_files_to_summaries: rebuilds_sql.LISTING_FILE_SUMMARIES,
    rebuilds.resume_stopped_rebuild: rebuilds_sql.RESUMED_STAGE_SIZES,
    rebuilds.rebuild_with_settings: rebuilds_sql.ANALYST_SUMMARIES,
    rebuilds.add_new_month: rebuilds_sql.NEW_MONTH_IMPACT,
    rebuilds.preflight_checks: rebuilds_sql.PREFLIGHT_FINDINGS,
    rebuilds.refresh_changed_months: rebuilds_sql.REFRESHED_MONTHS,
    market.county_price_trends: market_sql.COUNTY_PRICE_TRENDS,
    market.market_speed_by_price_band: market_sql.SPEED_BY_PRICE_BAND,
    market.price_cut_outcomes: market_sql.PRICE_CUT_OUTCOMES,
    market.mortgage_payment_trend: market_sql.MORTGAGE_PAYMENTS,
    market.price_heat_grid: market_sql.PRICE_HEAT_GRID,
    market.county_supply_and_sales: market_sql.SUPPLY_AND_SALES,
    market.time_to_contract_curve: market_sql.TIME_TO_CONTRACT,
    market.office_market_share: market_sql.OFFICE_MARKET_SHARE,
    market.brokerage_market_share: market_sql.BROKERAGE_SHARES,
    market.sales_revision_history: market_sql.SALES_REVISIONS,
    market.comparable_sales: market_sql.COMPARABLE_SALES,
    market.asking_price_check: market_sql.ASKING_PRICE_CHECK,
    identity.duplicate_listing_keys: identity_sql.DUPLICATE_KEYS,
    identity.listing_sale_reconciliation: identity_sql.LISTING_SALE_OUTCOMES,
    identity.home_identity_groups: identity_sql.HOME_GROUPS,
    identity.relisting_history: identity_sql.SELLING_ATTEMPTS,
    streams.stream_feed_landing: streams_sql.LANDED_RECORD_COUNTS,
    streams.stream_listing_changes: streams_sql.LISTING_CHANGES,
    streams.stream_file_ingest: streams_sql.INGESTED_MONTHS,
    streams.stream_monthly_sales: streams_sql.COUNTY_MONTH_SALES,
    streams.stream_district_sales: streams_sql.DISTRICT_WINDOWS,
    streams.stream_quality_monitor: streams_sql.DAILY_QUALITY,
    streams.stream_outlier_alerts: streams_sql.OUTLIER_ALERTS,
}

# Together, these queries cover every operator that has a separate code path for large inputs.
SIZE_SENSITIVE_QUERIES = [
    summaries.sold_market_summaries,
    profiles.numeric_profile,
    outliers.local_outlier_fences,
    identity.home_identity_groups,
    market.sales_revision_history,
    streams.stream_district_sales,
]

# Physical plan nodes that compare all row pairs or run Python code outside the JVM.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql_and_avoids_forbidden_plan_nodes(
    spark, data_dir, query, tmp_path
):
    with logged_events(spark, tmp_path / "events") as events:
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

    plans = get_executed_plans(events)
    assert plans and not [
        node for node in FORBIDDEN_PLAN_NODES for plan in plans if node in plan
    ]


@pytest.mark.parametrize("query", SIZE_SENSITIVE_QUERIES, ids=name_of)
def test_large_input_code_paths_match_reference_sql(spark, data_dir, query, as_if_huge):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_report_scan_prunes_unused_columns(spark, data_dir, capsys):
    profiles.sale_to_list_report(spark, data_dir).explain("formatted")

    assert (
        "ReadSchema: struct<ClosePrice:string,PropertyType:string,ListPrice:string>"
        in capsys.readouterr().out
    )
