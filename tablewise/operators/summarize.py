"""Grouped counts, sums, means and shares: the numbers behind count, pie, bar and line charts.

Each summary aggregates on the executors (partial aggregation before the shuffle), so a key that
holds a third of all rows costs one partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.numeric import percent_half_up


def value_counts(df: DataFrame, column: str, value_name: str = "value") -> DataFrame:
    """Rows per distinct non-NULL value, compared exactly: (value, n)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias(value_name))
            .agg(F.count(F.lit(1)).alias("n")))


def value_shares(df: DataFrame, column: str, value_name: str = "value", digits: int = 1) -> DataFrame:
    """Rows per distinct non-NULL value and its share of all non-NULL rows: (value, n, pct).

    pct is 100 * n / total, rounded half up. The total is a scalar subquery over the same counts.
    """
    counts = value_counts(df, column, value_name)
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("pct", percent_half_up(F.col("n"), total, digits))


def group_sum(df: DataFrame, key: str, measure: str, value_name: str = "value",
              sum_name: str | None = None) -> DataFrame:
    """Sum of the non-NULL measure per non-NULL key, 0 for a group whose values are all NULL."""
    out = sum_name or measure
    return (df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(value_name))
            .agg(F.coalesce(F.sum(measure), F.lit(0)).cast(df.schema[measure].dataType).alias(out)))


def mean_series(df: DataFrame, keys: Sequence[str], measure: str,
                key_names: Sequence[str] | None = None) -> DataFrame:
    """Mean and count of the non-NULL measure per key combination; NULL keys are left out."""
    names = list(key_names or keys)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (present.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)])
            .agg(F.avg(F.col(measure).cast("double")).alias("mean"),
                 F.count(measure).alias("n")))


def group_extremes(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Mean, maximum and minimum of each measure per non-NULL key, in long form.

    One pass computes every measure; the result has one row per (key, measure).
    """
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*[
        agg
        for m in measures
        for agg in (F.avg(F.col(m).cast("double")).alias(f"{m}__mean"),
                    F.max(F.col(m).cast("double")).alias(f"{m}__max"),
                    F.min(F.col(m).cast("double")).alias(f"{m}__min"))
    ])
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__mean").alias("mean"),
                 F.col(f"{m}__max").alias("max"), F.col(f"{m}__min").alias("min"))
        for m in measures
    ])
    return grouped.select(F.col(key), F.inline(rows))


def crosstab_long(df: DataFrame, row: str, col: str, blocks: int = 32) -> DataFrame:
    """Two-way counts in long form with every (row value, column value) pair listed, 0 if empty.

    Rows with a NULL in either column are left out. The distinct column values are dealt to numbered blocks, and each row
    value meets them block by block, so neither a task nor the driver ever holds them all.
    """
    both = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = both.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    dealt = counts.select(col).distinct().withColumn("__block", F.pmod(F.xxhash64(col), F.lit(blocks)).cast("int"))
    grid = counts.select(row).distinct().withColumn("__block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(dealt, "__block")
    return (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def most_frequent(df: DataFrame, column: str) -> DataFrame:
    """One-row, one-column frame: the most frequent non-NULL value, ties to the smallest.

    Empty when every value is NULL.
    """
    counts = value_counts(df, column, "value")
    return counts.orderBy(F.desc("n"), F.asc("value")).limit(1).select("value")
