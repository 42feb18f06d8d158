"""Physical plans: work stays in the JVM, scans read only what a query needs."""

from __future__ import annotations

import pytest

from tablewise.plans import exports, food, registry, store

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_ONLY = [
    registry.trials_study_count, registry.trials_by_type, registry.trials_top_conditions,
    registry.trials_top_non_pharma_sponsors, registry.trials_sponsor_penalties,
    registry.trials_completed_by_month, registry.trials_completed_by_month_cast, registry.trials_status_calendar,
    registry.trials_status_values, exports.trials_ingest_ragged, exports.trial_lines_width_profile,
    exports.trials_distinct_lines, exports.raw_file_preview, exports.table_shapes,
    food.food_missing_map, food.food_describe_numeric, food.food_describe_categorical, food.food_correlations,
    food.food_item_by_month, food.food_payment_shares, store.store_postal_distribution, store.store_postal_density,
    store.store_numeric_pairs, store.store_category_by_ship_mode, store.store_sales_by_region,
    store.store_daily_totals, store.store_sales_quartiles_approx, store.store_missing_profile,
    store.store_profit_by_sub_category, food.food_payment_by_time_of_sale,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf0001, job, capsys):
    plan = _plan(job(spark, sf0001), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_type_report_reads_one_column_with_filters_pushed(spark, sf0001, capsys):
    plan = _plan(registry.trials_by_type(spark, sf0001), capsys)
    assert "ReadSchema: struct<study_type:string>" in plan
    assert "PushedFilters: [IsNotNull(study_type)" in plan


def test_monthly_report_pushes_the_status_list(spark, sf0001, capsys):
    plan = _plan(registry.trials_completed_by_month(spark, sf0001), capsys)
    assert "ReadSchema: struct<status:string,completion_date:string>" in plan
    assert "In(status, [COMPLETED,Completed])" in plan


def test_store_totals_fill_only_the_columns_they_use(spark, sf0001, capsys):
    plan = _plan(store.store_sales_by_region(spark, sf0001), capsys)
    assert "ReadSchema: struct<row_id:bigint,region:string,sales:double>" in plan
    assert "product_name" not in plan


def test_profit_margin_fills_only_the_columns_it_uses(spark, sf0001, capsys):
    plan = _plan(store.store_profit_by_sub_category(spark, sf0001), capsys)
    assert "ReadSchema: struct<row_id:bigint,sub_category:string,sales:double,profit:double>" in plan
    assert "product_name" not in plan


def test_preview_cuts_each_file_before_the_shuffle(spark, sf0001, capsys):
    plan = _plan(exports.raw_file_preview(spark, sf0001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan
