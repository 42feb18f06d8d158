"""Chart statistics and estimates against brute-force NumPy and pandas computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewise.operators.distribution import approx_quartiles, bootstrap_mean_ci, kernel_density
from tablewise.operators.profile import describe_temporal, missing_map
from tablewise.plans.food import clean_food_of
from tablewise.plans.registry import study_count_approx_of
from tablewise.plans.store import clean_store_of


def test_kernel_density_matches_direct_sum(spark, sf0001):
    store = clean_store_of(spark.read.parquet(f"{sf0001}/store_orders.parquet"))
    got = kernel_density(store, "postal_code", "category", points=200, hist_bins=30).toPandas()
    pdf = store.select("category", "postal_code").toPandas().dropna()
    lo0, hi0 = pdf.postal_code.min(), pdf.postal_code.max()
    grid = lo0 + np.arange(200) * (hi0 - lo0) / 199
    width = (hi0 - lo0) / 30
    expected_groups = 0
    for cat, g in pdf.groupby("category"):
        x = g.postal_code.to_numpy()
        n, s = len(x), x.std(ddof=1) if len(x) > 1 else 0.0
        if n < 2 or s == 0:
            assert cat not in set(got.category)
            continue
        expected_groups += 1
        h = s * n ** -0.2
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        mine = got[got.category == cat].sort_values("point")
        assert list(mine.point) == list(range(1, 201))
        np.testing.assert_allclose(mine.x.to_numpy(), grid, rtol=1e-9)
        np.testing.assert_allclose(mine.density.to_numpy(), dens, rtol=1e-7, atol=1e-15)
        np.testing.assert_allclose(mine.scaled.to_numpy(), dens * n * width, rtol=1e-7, atol=1e-12)
    assert got.category.nunique() == expected_groups


def _exact_bootstrap_limits(values, replicates=20000, seed=7):
    rng = np.random.default_rng(seed)
    n = len(values)
    draws = rng.choice(values, size=(replicates, n), replace=True).mean(axis=1)
    return np.percentile(draws, [2.5, 97.5])


def test_bootstrap_interval_is_close_to_exact_bootstrap(spark, sf0001):
    food = clean_food_of(spark.read.parquet(f"{sf0001}/food_transactions.parquet"))
    got = bootstrap_mean_ci(food, ["date"], "transaction_amount", seed=11).toPandas()
    pdf = food.select("date", "transaction_amount").toPandas().dropna()
    groups = dict(tuple(pdf.groupby("date")))
    assert set(got.date) == set(groups)
    worst = 0.0
    for row in got.itertuples():
        values = groups[row.date].transaction_amount.to_numpy(dtype=float)
        assert row.n == len(values) and math.isclose(row.mean, values.mean(), rel_tol=1e-9)
        assert row.lo <= row.mean <= row.hi
        if len(values) == 1:
            assert row.lo == row.hi == row.mean
            continue
        lo, hi = _exact_bootstrap_limits(values)
        worst = max(worst, abs(row.lo - lo) / abs(lo), abs(row.hi - hi) / abs(hi))
    assert worst <= 0.05, worst


def test_bootstrap_splits_large_groups_without_changing_the_answer(spark, monkeypatch):
    import tablewise.operators.distribution as dist

    rng = np.random.default_rng(3)
    values = rng.gamma(2.0, 50.0, size=3000).round(2)
    df = spark.createDataFrame(pd.DataFrame({"g": ["a"] * 3000, "x": values}))
    whole = bootstrap_mean_ci(df, ["g"], "x", seed=5).first()
    monkeypatch.setattr(dist, "BOOTSTRAP_CHUNK_VALUES", 100)
    split = bootstrap_mean_ci(df, ["g"], "x", seed=5).first()
    lo, hi = _exact_bootstrap_limits(values)
    for r in (whole, split):
        assert abs(r.lo - lo) / lo < 0.02 and abs(r.hi - hi) / hi < 0.02


def test_bootstrap_limits_of_many_values_leave_nothing_to_chance(spark):
    rng = np.random.default_rng(8)
    groups = {"even": rng.gamma(2.0, 50.0, 3000), "skewed": np.exp(rng.normal(3, 2, 400)), "few": np.exp(rng.normal(3, 1, 12))}
    df = spark.createDataFrame(pd.DataFrame([(g, x) for g, values in groups.items() for x in values], columns=["g", "x"]))
    one, other = ({r.g: (r.lo, r.hi) for r in bootstrap_mean_ci(df, ["g"], "x", seed=s).collect()} for s in (1, 2))
    for g, values in groups.items():
        assert np.allclose(one[g], other[g], rtol=1e-9)
        assert np.allclose(one[g], _exact_bootstrap_limits(values), rtol=0.02)


def test_approx_quartiles_within_rank_error(spark, sf001):
    store = clean_store_of(spark.read.parquet(f"{sf001}/store_orders.parquet"))
    got = approx_quartiles(store, "category", "sales").toPandas()
    pdf = store.select("category", "sales").toPandas().dropna()
    for row in got.itertuples():
        x = np.sort(pdf[pdf.category == row.category].sales.to_numpy())
        assert row.n == len(x)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            lo = x[max(0, math.ceil((p - 0.01) * len(x)) - 1)]
            hi = x[min(len(x) - 1, math.ceil((p + 0.01) * len(x)) - 1)]
            exact = np.quantile(x, p, method="inverted_cdf")
            assert lo <= q <= hi or abs(q - exact) <= 0.05 * abs(exact)


def test_approx_study_count_within_five_percent(spark, sf001):
    trials = spark.read.parquet(f"{sf001}/trials.parquet")
    exact = trials.select(F.count_distinct("id")).first()[0]
    approx = study_count_approx_of(trials).first().approx_studies
    assert abs(approx - exact) <= 0.05 * exact


def _missing_map_brute(pdf: pd.DataFrame, order: str, bands: int) -> dict:
    pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
    n = len(pdf)
    band = (np.arange(n) * bands) // n + 1
    out = {}
    for b in np.unique(band):
        part = pdf[band == b]
        for c in pdf.columns:
            out[(int(b), c)] = float(part[c].isna().mean())
    return out


@pytest.mark.parametrize("folder,bands", [("sf0.01", 100), ("odd", 7), ("sf0.001", 3)])
def test_missing_map_matches_row_by_row_bands(spark, folder, bands):
    import os

    from tests.conftest import data_root

    raw = spark.read.parquet(os.path.join(data_root(), folder, "food_transactions.parquet"))
    got = {(r.band, r.column_name): r.missing_fraction
           for r in missing_map(raw, "order_id", bands, rows_per_bucket=50).collect()}
    expected = _missing_map_brute(raw.toPandas(), "order_id", bands)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(got[k], v, abs_tol=1e-9), (k, got[k], v)


def test_date_summary_matches_pandas(spark, sf001):
    food = clean_food_of(spark.read.parquet(f"{sf001}/food_transactions.parquet"))
    r = describe_temporal(food, "date").first()
    s = pd.to_datetime(food.select("date").toPandas().date)
    d = s.describe()
    assert r["count"] == d["count"]
    for name, key in (("mean", "mean"), ("min", "min"), ("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("max", "max")):
        assert abs((pd.Timestamp(r[name]) - d[key].round("s")).total_seconds()) <= 1, name


def test_measure_densities_match_direct_sums(spark, sf0001):
    from tablewise.operators.distribution import measure_densities

    store = clean_store_of(spark.read.parquet(f"{sf0001}/store_orders.parquet"))
    measures = ["sales", "quantity", "discount"]
    got = measure_densities(store, measures, "category", points=50).toPandas()
    pdf = store.select("category", *measures).toPandas()
    pdf = pdf[pdf.category.notna()]
    for m in measures:
        total = pdf[m].notna().sum()
        for cat, g in pdf.groupby("category"):
            x = g[m].dropna().to_numpy(dtype=float)
            mine = got[(got.category == cat) & (got.measure == m)].sort_values("point")
            if len(x) < 2 or x.std(ddof=1) == 0:
                assert mine.empty
                continue
            h = x.std(ddof=1) * len(x) ** -0.2
            grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 50)
            dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
            np.testing.assert_allclose(mine.x.to_numpy(), grid, rtol=1e-9, atol=1e-9)
            np.testing.assert_allclose(mine.density.to_numpy(), dens, rtol=1e-7, atol=1e-15)
            np.testing.assert_allclose(mine.weighted.to_numpy(), dens * len(x) / total, rtol=1e-7, atol=1e-15)


def test_bootstrap_interval_on_cent_valued_groups(spark, sf001):
    store = clean_store_of(spark.read.parquet(f"{sf001}/store_orders.parquet"))
    got = bootstrap_mean_ci(store, ["order_date", "segment"], "sales", seed=3).toPandas()
    pdf = store.select("order_date", "segment", "sales").toPandas().dropna()
    groups = {k: g.sales.to_numpy(dtype=float) for k, g in pdf.groupby(["order_date", "segment"])}
    assert len(got) == len(groups)
    errors = []
    for row in got.itertuples():
        values = groups[(row.order_date, row.segment)]
        assert row.lo <= row.mean <= row.hi
        if len(values) > 1:
            lo, hi = _exact_bootstrap_limits(values)
            errors.append(max(abs(row.lo - lo) / lo, abs(row.hi - hi) / hi))
    assert max(errors) <= 0.05, (max(errors), np.mean(np.array(errors) > 0.05))
