"""Demand forecasts on invented sales: exact weeks, pure chance, and no look ahead."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from tablewise.plans.food import demand_forecast_of, food_demand_forecast

FIRST, DAYS = date(2023, 1, 4), 120


@pytest.fixture(scope="module")
def sales():
    r = random.Random(3)
    week = [0, 3, 8, 1, 20, 5, 0]
    rows = [("weekly", FIRST + timedelta(k), week[k % 7]) for k in range(DAYS) if week[k % 7]]
    rows += [(f"chance {i}", FIRST + timedelta(k), r.randint(1, 15)) for i in range(8) for k in range(DAYS) for _ in range(r.randint(0, 3))]
    return rows + [("new", FIRST + timedelta(DAYS - 1), 4)]


def forecasts(spark, rows):
    frame = spark.createDataFrame(rows, "item_name string, date date, quantity long")
    return {(r.item_name, r.date): (r.actual, r.forecast) for r in demand_forecast_of(frame).collect()}


def test_forecasts(spark, sales):
    got = forecasts(spark, sales)
    cut, last = FIRST + timedelta(DAYS - 28), FIRST + timedelta(DAYS - 1)
    demand = {}
    for item, day, n in sales:
        demand[item, day] = demand.get((item, day), 0) + n
    items = {s[0] for s in sales}
    assert set(got) == {(i, cut + timedelta(k)) for i in items for k in range(56)}
    for (item, day), (actual, forecast) in got.items():
        assert actual == (demand.get((item, day), 0) if day <= last else None) and forecast >= 0
        if item == "weekly":
            assert forecast == pytest.approx(demand.get((item, day if day <= last else day - timedelta(28)), 0), abs=1e-6)
    assert got["new", last] == (4, 0.0)
    error = usual = 0
    for item in (i for i in items if i.startswith("chance")):
        mean = sum(n for (i, day), n in demand.items() if i == item and day < cut) / (DAYS - 28)
        error += sum(abs(a - f) for (i, _), (a, f) in got.items() if i == item and a is not None)
        usual += sum(abs(a - mean) for (i, _), (a, _) in got.items() if i == item and a is not None)
    assert error <= 1.1 * usual


def test_tested_days_are_not_read(spark, sales):
    cut = FIRST + timedelta(DAYS - 28)
    other = forecasts(spark, [(i, d, n * 50 if d >= cut else n) for i, d, n in sales])
    assert all(other[k][1] == f for k, (a, f) in forecasts(spark, sales).items() if a is not None)


def test_short_and_empty_logs(spark, sf0001):
    assert forecasts(spark, []) == {}
    assert len(forecasts(spark, [("tea", FIRST, 2)])) == 29
    assert food_demand_forecast(spark, sf0001).count() == 7 * 56
