"""Properties on random small tables: agreement with pandas, invariance to partitioning, cell totals."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewise.operators.clean import forward_fill
from tablewise.operators.distribution import stacked_histogram
from tablewise.operators.profile import missing_map
from tablewise.operators.summarize import crosstab_long

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.integers(-3, 3))
labels = st.one_of(st.none(), st.sampled_from(["a", "b", "", "B"]))


@SETTINGS
@given(rows=st.lists(st.tuples(values, labels), min_size=1, max_size=40),
       gaps=st.lists(st.integers(1, 5), min_size=40, max_size=40),
       bucket=st.integers(1, 12), parts=st.integers(1, 5))
def test_forward_fill_equals_pandas_ffill(spark, rows, gaps, bucket, parts):
    keys = np.cumsum(gaps[: len(rows)]).tolist()
    pdf = pd.DataFrame({"k": keys, "v": [r[0] for r in rows], "s": [r[1] for r in rows]})
    df = spark.createDataFrame([(int(k), v, s) for k, (v, s) in zip(keys, rows)],
                               "k long, v long, s string").repartition(parts)
    got = forward_fill(df, "k", rows_per_bucket=bucket).orderBy("k").collect()
    expected = pdf.sort_values("k").ffill()
    assert [r.v for r in got] == [None if pd.isna(v) else int(v) for v in expected.v]
    assert [r.s for r in got] == [None if pd.isna(s) else s for s in expected.s]
    again = forward_fill(spark.createDataFrame(got, df.schema), "k", rows_per_bucket=bucket).orderBy("k").collect()
    assert again == got


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 15), values, labels), min_size=1, max_size=60),
       bands=st.integers(1, 9), bucket=st.integers(1, 10))
def test_missing_map_equals_row_banding(spark, rows, bands, bucket):
    # Rows sharing an order key are copies, as the missing map requires.
    first = {}
    for k, v, s in rows:
        first.setdefault(k, (v, s))
    data = [(k, *first[k]) for k, _, _ in rows]
    pdf = pd.DataFrame(data, columns=["k", "v", "s"]).sort_values("k", kind="stable").reset_index(drop=True)
    n = len(pdf)
    band = (np.arange(n) * bands) // n + 1
    expected = {(int(b), c): float(pdf[band == b][c].isna().mean()) for b in np.unique(band) for c in pdf.columns}
    df = spark.createDataFrame(data, "k long, v long, s string")
    got = {(r.band, r.column_name): r.missing_fraction for r in missing_map(df, "k", bands, bucket).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[key], expected[key], abs_tol=1e-9) for key in expected)


@SETTINGS
@given(rows=st.lists(st.tuples(labels, st.one_of(st.none(), st.floats(-50, 50))), min_size=1, max_size=50),
       bins=st.integers(1, 8))
def test_histogram_cells_sum_to_present_rows(spark, rows, bins):
    df = spark.createDataFrame(rows, "g string, x double")
    out = stacked_histogram(df, "x", "g", bins).collect()
    present = [(g, x) for g, x in rows if g is not None and x is not None]
    per_group = {}
    for g, _ in present:
        per_group[g] = per_group.get(g, 0) + 1
    totals = {}
    for r in out:
        totals[r.g] = totals.get(r.g, 0) + r.n
    assert totals == per_group
    assert len(out) == len(per_group) * bins


@SETTINGS
@given(rows=st.lists(st.tuples(labels, labels), min_size=1, max_size=50))
def test_crosstab_cells_sum_to_complete_rows(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    out = crosstab_long(df, "a", "b").collect()
    complete = [(a, b) for a, b in rows if a is not None and b is not None]
    assert sum(r.n for r in out) == len(complete)
    assert len(out) == len({a for a, _ in complete}) * len({b for _, b in complete})
