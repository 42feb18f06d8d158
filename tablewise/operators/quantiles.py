"""Exact quantiles of columns of any size, by looking up ranks in range-partitioned value counts.

Equal values are counted first. The counts are dealt to tasks by ranges of values, so a table with the total of each
range tells in which range a rank lies. Only those few ranges are then put in order. No task holds more than one
range, and a value that fills half of the table is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import materialize, temporary_tables

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(values: DataFrame, key: str, value: str, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """Per ``key`` an array ``quantiles`` of doubles, one for each probability: (key, quantiles).

    Quantile p is the value at position (count - 1) * p of the ascending values, interpolated linearly between its
    neighbours. NULL values do not count; a key without values has no row. Keys must not be NULL.
    """
    counts = (values.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    with temporary_tables(values.sparkSession, "quantiles") as keep:
        counts = keep(counts.repartitionByRange("key", "value").withColumn("range", F.spark_partition_id()))
        ranges = counts.groupBy("key", "range").agg(F.sum("n").alias("rows"))
        ranges = ranges.select("key", "range", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                               F.sum("rows").over(Window.partitionBy("key")).alias("total"))
        position = lambda p: (F.col("total") - 1) * F.lit(float(p))
        ranks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(up).alias("up"), (F.ceil(position(p)) if up else F.floor(position(p))).alias("rank"),
                                   (position(p) - F.floor(position(p))).alias("part")) for i, p in enumerate(probabilities) for up in (False, True)])
        wanted = ranges.select("key", "range", "before", "rows", F.inline(ranks)).where("rank >= before and rank < before + rows").drop("rows")
        upto = Window.partitionBy("key", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ordered = counts.join(wanted.select("key", "range").distinct(), ["key", "range"], "left_semi").withColumn("last", F.sum("n").over(upto))
        found = (ordered.join(wanted, ["key", "range"]).where("before + last > rank and before + last - n <= rank")
                 .groupBy("key", "i", "part").agg(F.min_by("value", "up").alias("low"), F.max_by("value", "up").alias("high")))
        between = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("low") + (F.col("high") - F.col("low")) * F.col("part"))
        out = found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("i", between.alias("q")))).alias("q"))
        return materialize(out.select(F.col("key").alias(key), F.col("q.q").alias("quantiles")), "quantiles")
