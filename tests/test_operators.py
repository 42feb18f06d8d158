"""Operators on small hand-built inputs, including NULLs, repeats, ties and empty edges."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewise.functions.dates import read_date_cast, read_date_formats, read_mdy_strict
from tablewise.functions.numeric import percent_half_up
from tablewise.functions.text import scrub, split_literal, strip_one_cr
from tablewise.operators.clean import fill_with_mode, forward_fill, subtract_values, with_order_bucket
from tablewise.operators.distribution import stacked_histogram
from tablewise.operators.profile import correlation_matrix, describe_numeric, duplicate_count, schema_profile
from tablewise.operators.relate import flag_top, top_k
from tablewise.operators.summarize import crosstab_long, group_sum, value_shares


def test_forward_fill_carries_across_buckets(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, None), (4, None), (5, None), (6, 2)], "k long, v long")
    out = forward_fill(df, "k", rows_per_bucket=2).orderBy("k").collect()
    assert [r.v for r in out] == [None, 1, 1, 1, 1, 2]


def test_forward_fill_keeps_leading_gaps_and_blank_text(spark):
    df = spark.createDataFrame([(10, None, None), (20, "", "x"), (30, None, None), (40, "b", None)],
                               "k long, s string, t string")
    out = forward_fill(df, "k", rows_per_bucket=1).orderBy("k").collect()
    assert [(r.s, r.t) for r in out] == [(None, None), ("", "x"), ("", "x"), ("b", "x")]


def test_one_far_key_does_not_crowd_the_buckets(spark):
    rows = [(k, k if k % 3 else None) for k in range(10_000)] + [(10**15, None)]
    df = spark.createDataFrame(rows, "k long, v long")
    tagged, buckets = with_order_bucket(df, "k", rows_per_bucket=500)
    sizes = [r["count"] for r in tagged.groupBy("__bucket").count().collect()]
    assert buckets == 21 and max(sizes) < 600 and sum(sizes) == 10_001
    assert tagged.groupBy("__bucket").agg(F.min("k").alias("a"), F.max("k").alias("b")).orderBy("a").where("b - a > 600 and b < 10000").count() == 0
    filled = {r.k: r.v for r in forward_fill(df, "k", rows_per_bucket=500).collect()}
    assert filled == {k: None if k == 0 else v if v is not None else min(k - 1, 9998) for k, v in rows}


def test_forward_fill_does_not_depend_on_bucket_size(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/store_orders.parquet")
    one = forward_fill(raw, "row_id", rows_per_bucket=10_000_000).collect()
    many = forward_fill(raw, "row_id", rows_per_bucket=7).collect()
    assert sorted(one) == sorted(many)


def test_mode_fill_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    assert [r.v for r in fill_with_mode(df, "v").collect()] == ["b", "a", "b", "a", "a"]


def test_mode_fill_leaves_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "v string")
    assert [r.v for r in fill_with_mode(df, "v").collect()] == [None, None]


def test_subtract_keeps_survivor_repeats(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",)], "v string")
    right = spark.createDataFrame([("a",)], "v string")
    assert sorted(r.v for r in subtract_values(left, right, "v").collect()) == ["b", "b"]


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    assert duplicate_count(df).first().duplicates == 2


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    r = describe_numeric(df, ["x"]).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    assert r["count"] == 4 and r.min == 1.0 and r.max == 4.0


def test_describe_of_empty_column_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    r = describe_numeric(df, ["x"]).first()
    assert r["count"] == 0 and r.mean is None and r.q50 is None and r.std is None


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("b", "b")] is None and rows[("a", "a")] == 1.0


def test_histogram_last_bin_is_closed(spark):
    df = spark.createDataFrame([("g", 0.0), ("g", 5.0), ("g", 10.0)], "c string, x double")
    rows = stacked_histogram(df, "x", "c", bins=2).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 2]
    assert rows[0].lo == 0.0 and rows[1].hi == 10.0


def test_histogram_stacks_in_group_order_and_lists_empty_bins(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("a", 9.0), ("c", None), (None, 3.0)], "c string, x double")
    rows = {(r.c, r.bin): (r.n, r.stack_base) for r in stacked_histogram(df, "x", "c", bins=2).collect()}
    assert rows == {("a", 1): (1, 0), ("b", 1): (1, 1), ("a", 2): (1, 0), ("b", 2): (0, 1)}


def test_histogram_of_constant_values(spark):
    df = spark.createDataFrame([("g", 3.0), ("g", 3.0)], "c string, x double")
    rows = stacked_histogram(df, "x", "c", bins=2).orderBy("bin").collect()
    assert [r.n for r in rows] == [0, 2] or [r.n for r in rows] == [2, 0]
    assert rows[0].lo == 2.5 and rows[1].hi == 3.5


def test_shares_round_half_up(spark):
    df = spark.createDataFrame([("a",)] * 1 + [("b",)] * 7 + [(None,)], "v string")
    rows = {r.value: (r.n, r.pct) for r in value_shares(df, "v").collect()}
    assert rows == {"a": (1, 12.5), "b": (7, 87.5)}


def test_group_sum_of_all_null_group_is_zero(spark):
    df = spark.createDataFrame([("a", None), (None, 1.0)], "k string, x double")
    assert [tuple(r) for r in group_sum(df, "k", "x").collect()] == [("a", 0.0)]


def test_top_k_breaks_ties_by_key_and_adds_no_extra(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 2), ("d", 1)], "k string, n long")
    assert [r.k for r in top_k(df, "n", "k", 2).collect()] == ["a", "b"]


def test_flag_top_marks_one_row(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1)], "k string, n long")
    flags = {r.k: r.is_top for r in flag_top(df, "n", "k").collect()}
    assert flags == {"a": True, "b": False, "c": False}


def test_crosstab_lists_every_pair(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "q"), ("y", "p"), (None, "q"), ("y", None)], "a string, b string")
    rows = {(r.a, r.b): r.n for r in crosstab_long(df, "a", "b").collect()}
    assert rows == {("x", "p"): 1, ("x", "q"): 1, ("y", "p"): 1, ("y", "q"): 0}


def test_schema_profile_counts_present_values(spark):
    df = spark.createDataFrame([(1, ""), (None, None)], "a long, b string")
    rows = [tuple(r) for r in schema_profile(df).collect()]
    assert rows == [(1, "a", "bigint", 1), (2, "b", "string", 1)]


def test_text_expressions(spark):
    df = spark.createDataFrame([("a|b||\r",), ('x,"y"',)], "s string")
    out = df.select(split_literal(strip_one_cr("s"), "|").alias("t"), scrub("s").alias("c")).collect()
    assert out[0].t == ["a", "b", "", ""]
    assert out[1].c == "xy"


def test_mdy_dates_with_either_separator(spark):
    df = spark.createDataFrame([("8/3/2022",), ("08-03-2022",)], "s string")
    assert [r.d for r in df.select(read_mdy_strict("s").alias("d")).collect()] == [dt.date(2022, 8, 3)] * 2


def test_unreadable_mdy_date_fails(spark):
    df = spark.createDataFrame([("2-30-2023",)], "s string")
    with pytest.raises(PySparkException):
        df.select(read_mdy_strict("s")).collect()


def test_store_dates_first_format_wins(spark):
    df = spark.createDataFrame([("1/2/2019",), ("2019-01-05",), ("N/A",), ("31/31/2020",), ("0000-00-00",), ("",)],
                               "s string")
    got = [r.d for r in df.select(read_date_formats("s").alias("d")).collect()]
    assert got == [dt.date(2019, 1, 2), dt.date(2019, 1, 5), None, None, None, None]


def test_scrub_makes_quoted_parent_and_sponsor_meet(spark):
    df = spark.createDataFrame([('"Acme, Inc."',), ("Acme, Inc.",)], "s string")
    assert {r.k for r in df.select(scrub(F.col("s")).alias("k")).collect()} == {"Acme Inc."}


def test_crosstab_lists_every_pair_of_a_wide_table(spark):
    df = spark.range(12_000).select((F.col("id") % 2).alias("a"), F.col("id").alias("b"))
    out = crosstab_long(df, "a", "b")
    assert out.count() == 24_000 and out.agg(F.sum("n")).first()[0] == 12_000


def test_shares_are_rounded_once(spark):
    df = spark.createDataFrame([(100, 200_001), (1, 8), (1, 0)], "n long, total long")
    assert [r[0] for r in df.select(percent_half_up("n", "total")).collect()] == [0.0, 12.5, None]


def test_dates_have_exactly_the_named_digits(spark):
    df = spark.createDataFrame([("001/02/2020",), ("1/2/+12020",), ("1/2/2020",), ("2020-01-02",)], "s string")
    assert [r.d for r in df.select(read_date_formats("s").alias("d")).collect()] == [None, None, dt.date(2020, 1, 2), dt.date(2020, 1, 2)]
    df = spark.createDataFrame([("002023-07-01",), ("+2023-07-01",), (" 2023-7-1",), ("2023",)], "s string")
    assert [r.d for r in df.select(read_date_cast("s").alias("d")).collect()] == [None, None, dt.date(2023, 7, 1), dt.date(2023, 1, 1)]
    with pytest.raises(Exception, match="unreadable date"):
        spark.createDataFrame([("008-03-2022",)], "s string").select(read_mdy_strict("s")).collect()


def test_missing_map_with_fewer_rows_than_bands(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5)], "k long, v long")
    from tablewise.operators.profile import missing_map

    rows = {(r.band, r.column_name): r.missing_fraction for r in missing_map(df, "k", bands=7).collect()}
    # Rows 1-3 fall in bands floor((r - 1) * 7 / 3) + 1 = 1, 3 and 5.
    assert rows == {(1, "k"): 0.0, (1, "v"): 1.0, (3, "k"): 0.0, (3, "v"): 1.0, (5, "k"): 0.0, (5, "v"): 0.0}


def test_crosstab_in_blocks_lists_every_pair(spark):
    df = spark.range(300).select((F.col("id") % 7).alias("a"), F.concat(F.lit("c"), F.col("id") % 50).alias("b"))
    got = crosstab_long(df, "a", "b").collect()
    want = Counter((i % 7, f"c{i % 50}") for i in range(300))
    assert len(got) == 350 and {(r.a, r.b): r.n for r in got} == {(a, f"c{b}"): want[a, f"c{b}"] for a in range(7) for b in range(50)}
