"""Cleaning: blank filters, mode imputation, forward fill in file order and value subtraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.relate import exclude_keys
from tablewise.operators.summarize import most_frequent

# Rows per order bucket in the forward fill and the file-order numbering. Each bucket is ordered
# inside one task, so this bounds the memory of that sort.
DEFAULT_ROWS_PER_BUCKET = 1_000_000


def non_blank(col: str) -> Column:
    """True when the value is neither NULL nor ''. White space is not trimmed."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def fill_with_mode(df: DataFrame, column: str) -> DataFrame:
    """Replace NULLs of ``column`` with its most frequent value (ties: smallest); all-NULL stays NULL.

    The mode is a scalar subquery, computed once by a distributed aggregate.
    """
    mode = most_frequent(df, column).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), mode))


def with_order_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[DataFrame, int]:
    """Add ``__bucket``, which rises with ``order_col``, and return the number of buckets with it.

    Buckets are cut at approximate quantiles of the key, so each holds about ``rows_per_bucket`` rows wherever the keys lie; a
    few far ones do not push all others together. Rows that share a key share a bucket.
    """
    buckets = -(-df.count() // rows_per_bucket)
    if buckets <= 1:
        return df.withColumn("__bucket", F.lit(0)), 1
    cuts = df.agg(F.percentile_approx(order_col, [k / buckets for k in range(1, buckets)], 20 * buckets)).scalar()
    # Binary search for the number of cuts that are not beyond the key.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range((buckets - 1).bit_length()))])
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("__cuts", at + step - 1) <= F.col(order_col), at + step).otherwise(at))
    return df.withColumn("__cuts", cuts).withColumn("__bucket", place).drop("__cuts"), buckets


def forward_fill(
    df: DataFrame,
    order_col: str,
    columns: Sequence[str] | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Carry each column's last present value down in ``order_col`` order; leading gaps remain.

    Distributed without ever moving the table into one partition:

    1. rows fall into buckets of even size that rise with the order key (``with_order_bucket``);
    2. one aggregate finds each bucket's last present value of every column, and a window over that table of a row for
       each bucket carries them on to later buckets;
    3. a window by bucket fills each bucket from its own rows. Its output is already dealt out by bucket, so joining the
       carried values moves only the small table.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c != order_col]
    tagged, buckets = with_order_bucket(df, order_col, rows_per_bucket)
    running = Window.partitionBy("__bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = tagged.select("__bucket", *[F.last(c, ignorenulls=True).over(running).alias(c) if c in cols else F.col(c) for c in df.columns])
    if buckets == 1:
        return filled.drop("__bucket")

    last = tagged.groupBy("__bucket").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in cols])
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("__bucket", *[F.last(c, ignorenulls=True).over(earlier).alias(f"__carry_{c}") for c in cols])
    joined = filled.join(carried, "__bucket", "left")
    return joined.select(*[F.coalesce(c, f"__carry_{c}").alias(c) if c in cols else F.col(c) for c in df.columns])


def subtract_values(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Remove every occurrence of each value found in ``other``, keeping the survivors' repeats."""
    return exclude_keys(df, other, column)
