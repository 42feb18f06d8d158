"""Gaps in the store log are filled only with what other rows prove, and the log is not shuffled for each kind of proof."""

from __future__ import annotations

from datetime import date

import pytest

from tablewise.plans import store

SCHEMA = "row_id long, order_id string, order_date string, ship_date string, city string, state string, product_id string, category string, sales double"
PROOFS = {"order_id": ["order_date", "ship_date", "city", "state"], "city": ["state"], "product_id": ["category"]}
DAY, DATE = "1/2/2020", date(2020, 1, 2)
# Made up for the test: each line has a gap, a contradiction or an oddity to keep.
ROWS = [
    (1, "a", DAY, DAY, "Rome", "Lazio", "p", "Tea", 1.0),
    (2, "a", None, "soon", None, None, "p", None, None),        # all gaps proven; a text that is no date is a gap
    (2, "a", None, "soon", None, None, "p", None, None),        # and again
    (3, "b", DAY, DAY, None, None, "q", "", 1.0),               # nothing else is known of order b
    (4, None, None, DAY, "Rome", None, None, None, 1.0),        # no order: only the city proves something
    (5, None, DAY, None, None, "Lazio", "q", None, 1.0),        # '' is a value
    (6, "c", DAY, DAY, "Bonn", "NRW", "r", "Tea", 1.0),
    (7, "c", None, DAY, "Bonn", "Rhein", "r", "Rum", 1.0),
    (8, "c", "3/2/2020", DAY, None, None, "r", None, 1.0),      # city proven; state and category contradict
    (9, "d", DAY, None, "Oslo", None, "s", "Tea", 1.0),
    (10, "e", None, None, "Oslo", "Viken", None, "Tea", 1.0),
]
REPAIRED = [
    (1, "a", DATE, DATE, "Rome", "Lazio", "p", "Tea", 1.0),
    (2, "a", DATE, DATE, "Rome", "Lazio", "p", "Tea", None),
    (2, "a", DATE, DATE, "Rome", "Lazio", "p", "Tea", None),
    (3, "b", DATE, DATE, None, None, "q", "", 1.0),
    (4, None, None, DATE, "Rome", "Lazio", None, None, 1.0),
    (5, None, DATE, None, None, "Lazio", "q", "", 1.0),
    (6, "c", DATE, DATE, "Bonn", "NRW", "r", "Tea", 1.0),
    (7, "c", None, DATE, "Bonn", "Rhein", "r", "Rum", 1.0),
    (8, "c", date(2020, 3, 2), DATE, "Bonn", None, "r", None, 1.0),
    (9, "d", DATE, None, "Oslo", "Viken", "s", "Tea", 1.0),
    (10, "e", None, None, "Oslo", "Viken", None, "Tea", 1.0),
]


@pytest.mark.parametrize("most", [0, 10_000], ids=["shuffled", "broadcast"])
def test_only_proven_gaps_are_filled(spark, monkeypatch, most):
    monkeypatch.setattr(store, "BROADCAST_KEYS", most, raising=False)
    got = store.repair_store_of(spark.createDataFrame(ROWS, SCHEMA), PROOFS)
    assert got.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, REPAIRED))
    assert store.repair_store_of(spark.createDataFrame([], SCHEMA), PROOFS).count() == 0


def test_the_log_is_shuffled_for_keys_with_many_values_only(spark, monkeypatch):
    monkeypatch.setattr(store, "BROADCAST_KEYS", 20, raising=False)
    rows = [(n, f"o{n // 2}", DAY, DAY, "Rome", "Lazio" if n % 2 else None, "p", "Tea", 1.0) for n in range(100)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = store.repair_store_of(spark.createDataFrame(rows, SCHEMA), PROOFS)
        plan = result._jdf.queryExecution().sparkPlan().toString()
        assert {r.state for r in result.collect()} == {"Lazio"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (0, 2)  # orders were joined and written before
