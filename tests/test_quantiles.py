"""Exact quantiles and profiles on rows built here, against NumPy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tablewise.operators.profile import describe_categorical, describe_numeric, numeric_columns, profile_tables, text_columns
from tablewise.operators.quantiles import exact_quantiles


def test_quantiles_equal_numpy(spark):
    r = random.Random(1)
    values = {"distinct": [r.gauss(0, 9) for _ in range(999)], "one": [3.0], "two": [1.0, 2.0], "hot": [7.0] * 500 + list(range(300)),
              "huge": [-1e300, 1e300, 1e300], "none": [None]}
    rows = spark.createDataFrame([(k, v if v is None else float(v)) for k, vs in values.items() for v in vs], "k string, v double")
    wanted = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    got = {x.k: x.quantiles for x in exact_quantiles(rows.repartition(6), "k", "v", wanted).collect()}
    assert got.keys() == values.keys() - {"none"}
    for k, found in got.items():
        np.testing.assert_allclose(found, np.quantile(values[k], wanted), rtol=1e-12)


def test_no_task_orders_a_column_of_distinct_values_alone(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(200_000).select(F.lit("k").alias("k"), F.col("id").alias("v"))
        ranges = rows.repartitionByRange("k", "v").groupBy(F.spark_partition_id()).count().collect()
        assert len(ranges) == 8 and max(x["count"] for x in ranges) < 50_000
        assert exact_quantiles(rows, "k", "v").first().quantiles == [49999.75, 99999.5, 149999.25]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_profiles_choose_statistics_by_type(spark):
    df = spark.createDataFrame([(1, "b", 1.5, True, None), (2, "a", None, None, None), (2, "", 2.5, False, None)], "k int, t string, x double, b boolean, e string")
    assert (numeric_columns(df), numeric_columns(df, ["k"]), text_columns(df)) == (["k", "x"], ["x"], ["t", "e"])
    got = {(x.table_name, x.column_name): tuple(x)[2:] for x in profile_tables({"one": df, "two": df.limit(0)}).collect()}
    assert got["one", "t"] == (3, 3, "", 1) + (None,) * 7
    assert got["one", "x"] == (2, None, None, None, 2.0, 0.5**0.5, 1.5, 1.75, 2.0, 2.25, 2.5)
    assert got["one", "b"] == (2,) + (None,) * 10 and got["one", "e"] == (0, 0) + (None,) * 9
    assert got["two", "k"] == (0,) + (None,) * 10 and got["two", "t"] == (0, 0) + (None,) * 9 and len(got) == 10
    assert [x["count"] for x in describe_numeric(df.limit(0), ["x", "k"]).collect()] == [0, 0]
    assert [tuple(x) for x in describe_categorical(df, ["e", "t"]).collect()] == [("e", 0, 0, None, None), ("t", 3, 3, "", 1)]
