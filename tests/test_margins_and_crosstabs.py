"""Profit margins per key and payment-by-time cross-tabulations on small hand-built rows."""

from __future__ import annotations

from tablewise.plans.food import payment_by_time_of_sale_of
from tablewise.plans.store import profit_by_of


def test_margin_is_null_where_sales_total_zero(spark):
    df = spark.createDataFrame(
        [("Chairs", 100.0, 20.0), ("Chairs", 50.0, -5.0), ("Tables", 0.0, -3.0), ("Tables", None, None),
         (None, 10.0, 10.0), ("Art", None, None)],
        "sub_category string, sales double, profit double")
    rows = [tuple(r) for r in profit_by_of(df, "sub_category").collect()]
    assert rows == [("Chairs", 15.0, 150.0, 10.0), ("Art", 0.0, 0.0, None), ("Tables", -3.0, 0.0, None)]


def test_margin_sums_repeated_rows(spark):
    df = spark.createDataFrame([("Paper", 10.0, 1.0)] * 5, "sub_category string, sales double, profit double")
    assert [tuple(r) for r in profit_by_of(df, "sub_category").collect()] == [("Paper", 5.0, 50.0, 10.0)]


def test_crosstab_lists_empty_pairs_and_drops_missing_keys(spark):
    df = spark.createDataFrame(
        [("Cash", "Morning"), ("Cash", "Morning"), ("Cash", "Night"), ("Online", "Night"),
         (None, "Morning"), ("Online", None)],
        "transaction_type string, time_of_sale string")
    rows = [tuple(r) for r in payment_by_time_of_sale_of(df).collect()]
    assert [r[:3] for r in rows] == [("Cash", "Morning", 2), ("Cash", "Night", 1),
                                    ("Online", "Morning", 0), ("Online", "Night", 1)]
    assert [round(r[3], 6) for r in rows] == [round(200 / 3, 6), round(100 / 3, 6), 0.0, 100.0]


def test_crosstab_of_no_complete_rows_is_empty(spark):
    df = spark.createDataFrame([(None, "Morning"), ("Cash", None)], "transaction_type string, time_of_sale string")
    assert payment_by_time_of_sale_of(df).count() == 0
