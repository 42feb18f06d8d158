"""Each job against the DuckDB statement of what it returns, over the same tables."""

from __future__ import annotations

import pytest

from tablewise.plans import exports, food, registry, store
from tablewise.streaming import food as food_stream
from tablewise.streaming import registry as registry_stream
from tablewise.streaming import store as store_stream
from tests.conftest import assert_matches_sql, duck_over

# (job, reference SQL, whether row order is part of the answer)
CASES = [
    (registry.trials_study_count, registry.STUDY_COUNT_SQL, False),
    (registry.trials_by_type, registry.STUDIES_BY_TYPE_SQL, True),
    (registry.trials_top_conditions, registry.TOP_CONDITIONS_SQL, True),
    (registry.trials_top_non_pharma_sponsors, registry.TOP_NON_PHARMA_SPONSORS_SQL, True),
    (registry.trials_sponsor_penalties, registry.SPONSOR_PENALTIES_SQL, False),
    (registry.trials_completed_by_month, registry.COMPLETED_BY_MONTH_SQL, True),
    (registry.trials_recruiting_by_month, registry.RECRUITING_BY_MONTH_SQL, True),
    (registry.trials_not_yet_recruiting_by_month, registry.NOT_YET_RECRUITING_BY_MONTH_SQL, True),
    (registry.trials_terminated_by_month, registry.TERMINATED_BY_MONTH_SQL, True),
    (registry.trials_completed_by_month_cast, registry.COMPLETED_BY_MONTH_CAST_SQL, True),
    (registry.trials_status_calendar, registry.STATUS_CALENDAR_SQL, False),
    (registry.trials_status_values, registry.STATUS_VALUES_SQL, True),
    (exports.trials_ingest, exports.INGEST_SQL, False),
    (exports.trials_ingest_ragged, exports.INGEST_RAGGED_SQL, False),
    (exports.trial_lines_width_profile, exports.WIDTH_PROFILE_SQL, False),
    (exports.trials_distinct_lines, exports.DISTINCT_LINES_SQL, False),
    (exports.raw_file_preview, exports.RAW_PREVIEW_SQL, True),
    (exports.penalties_ingest, exports.PENALTIES_INGEST_SQL, False),
    (exports.trials_table_copy, exports.INGEST_SQL, False),
    (exports.trials_export_merge, exports.EXPORT_MERGE_SQL, False),
    (exports.trials_quarantine, exports.QUARANTINE_SQL, False),
    (exports.trials_reports_by_export_year, exports.REPORTS_BY_EXPORT_YEAR_SQL, False),
    (registry.trials_condition_pairs, registry.CONDITION_PAIRS_SQL, True),
    (registry.penalties_by_parent, registry.PENALTIES_BY_PARENT_SQL, True),
    (registry.trials_running_by_month, registry.RUNNING_BY_MONTH_SQL, True),
    (exports.trials_export_changes, exports.EXPORT_CHANGES_SQL, False),
    (store.store_customer_retention, store.STORE_CUSTOMER_RETENTION_SQL, True),
    (store.store_repair, store.STORE_REPAIR_SQL, False),
    (store.store_correlations, store.STORE_CORRELATIONS_SQL, False),
    (store.store_ship_delay, store.STORE_SHIP_DELAY_SQL, True),
    (exports.tables_profile, exports.TABLES_PROFILE_SQL, False),
    (exports.table_shapes, exports.TABLE_SHAPES_SQL, False),
    (exports.trials_registry_year_counts, exports.REGISTRY_YEAR_COUNTS_SQL, True),
    (registry_stream.trials_completed_by_month_stream, registry_stream.STREAM_COMPLETED_BY_MONTH_SQL, True),
    (registry_stream.trials_stream_ingest, exports.INGEST_SQL, False),
    (food_stream.food_amount_stream_daily, food.FOOD_AMOUNT_TREND_SQL, True),
    (store_stream.store_clean_stream, store.STORE_CLEAN_SQL, False),
    (food.food_clean, food.FOOD_CLEAN_SQL, False),
    (food.food_describe_date, food.FOOD_DESCRIBE_DATE_SQL, False),
    (food.food_missing_map, food.FOOD_MISSING_MAP_SQL, False),
    (food.food_schema_profile, food.FOOD_SCHEMA_PROFILE_SQL, True),
    (food.food_missing_profile, food.FOOD_MISSING_PROFILE_SQL, False),
    (food.food_duplicate_count, food.FOOD_DUPLICATE_COUNT_SQL, False),
    (food.food_describe_numeric, food.FOOD_DESCRIBE_NUMERIC_SQL, False),
    (food.food_describe_categorical, food.FOOD_DESCRIBE_CATEGORICAL_SQL, False),
    (food.food_amount_trend, food.FOOD_AMOUNT_TREND_SQL, True),
    (food.food_item_shares, food.FOOD_ITEM_SHARES_SQL, True),
    (food.food_item_type_shares, food.FOOD_ITEM_TYPE_SHARES_SQL, True),
    (food.food_payment_shares, food.FOOD_PAYMENT_SHARES_SQL, True),
    (food.food_recipient_shares, food.FOOD_RECIPIENT_SHARES_SQL, True),
    (food.food_time_of_sale_shares, food.FOOD_TIME_OF_SALE_SHARES_SQL, True),
    (food.food_priciest_item, food.FOOD_PRICIEST_ITEM_SQL, False),
    (food.food_item_by_month, food.FOOD_ITEM_BY_MONTH_SQL, True),
    (food.food_item_by_time_of_sale, food.FOOD_ITEM_BY_TIME_OF_SALE_SQL, True),
    (food.food_payment_by_time_of_sale, food.FOOD_PAYMENT_BY_TIME_OF_SALE_SQL, True),
    (food.food_bulk_item, food.FOOD_BULK_ITEM_SQL, False),
    (food.food_items_for_recipient, food.FOOD_ITEMS_FOR_RECIPIENT_SQL, True),
    (food.food_correlations, food.FOOD_CORRELATIONS_SQL, False),
    (food.food_item_type_trend, food.FOOD_ITEM_TYPE_TREND_SQL, True),
    (store.store_clean, store.STORE_CLEAN_SQL, False),
    (store.store_missing_profile, store.STORE_MISSING_PROFILE_SQL, False),
    (store.store_schema_profile, store.STORE_SCHEMA_PROFILE_SQL, True),
    (store.store_segment_counts, store.STORE_SEGMENT_COUNTS_SQL, True),
    (store.store_category_shares, store.STORE_CATEGORY_SHARES_SQL, True),
    (store.store_postal_distribution, store.STORE_POSTAL_DISTRIBUTION_SQL, False),
    (store.store_numeric_pairs, store.STORE_NUMERIC_PAIRS_SQL, False),
    (store.store_postal_density, store.STORE_POSTAL_DENSITY_SQL, False),
    (store.store_category_by_ship_mode, store.STORE_CATEGORY_BY_SHIP_MODE_SQL, False),
    (store.store_sales_by_region, store.STORE_SALES_BY_REGION_SQL, True),
    (store.store_sales_by_ship_mode, store.STORE_SALES_BY_SHIP_MODE_SQL, True),
    (store.store_sales_by_sub_category, store.STORE_SALES_BY_SUB_CATEGORY_SQL, True),
    (store.store_profit_by_sub_category, store.STORE_PROFIT_BY_SUB_CATEGORY_SQL, True),
    (store.store_sales_by_category, store.STORE_SALES_BY_CATEGORY_SQL, True),
    (store.store_ship_date_trend, store.STORE_SHIP_DATE_TREND_SQL, True),
    (store.store_segment_trend, store.STORE_SEGMENT_TREND_SQL, True),
    (store.store_segment_category_means, store.STORE_SEGMENT_CATEGORY_MEANS_SQL, False),
    (store.store_category_stats, store.STORE_CATEGORY_STATS_SQL, False),
    (store.store_daily_totals, store.STORE_DAILY_TOTALS_SQL, True),
]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_over(sf001)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck_sf001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), duck_sf001, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    assert_matches_sql(job(spark, odd_dir), duck_over(odd_dir), sql, ordered)
