"""Connected groups of linked rows, found by passing the smallest id along the links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """From links (a, b), the smallest id reachable from each id that has a link: columns id, component.

    Every round takes the smallest label among an id and its neighbours, then the label of that label, so
    chains shorten by half each time. ``keep`` writes each round to the shared folder, which keeps plans short and
    lets a lost executor cost one round's tasks. Labels are minima, so a hub with most links is
    pre-aggregated before it is shuffled.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = keep(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, F.col("a") == F.col("id")).select("id", "component", F.least("component", "near").alias("next"))
        far = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        moved = step.join(far, "next", "left").select("id", F.col("component").alias("before"), F.least("next", "far").alias("component"))
        moved = keep(moved)
        labels = moved.select("id", "component")
        if moved.where("component <> before").isEmpty():
            return labels
