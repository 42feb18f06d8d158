"""Joins, exclusions and orderings.

Joins that could broadcast one side only do so after checking that side's row count against a
limit; beyond it they fall back to a shuffle join, which adaptive execution may still turn into a
broadcast once it has measured the real sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count of a side that a join broadcasts without further thought.
DEFAULT_BROADCAST_ROWS = 200_000
# Hash values that ``mark_listed`` tells apart, one bit each, and how many of them make a row.
LISTED_HASHES, LISTED_ROW = 1 << 27, 1 << 15


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` holds at most ``max_rows`` rows. Stops counting once the limit is passed."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_bounded(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    bound_by: DataFrame | None = None,
) -> DataFrame:
    """Join, broadcasting ``right`` only when its row count is proven to be at most ``max_rows``.

    ``bound_by`` may give a cheaper frame with at least as many rows as ``right`` (such as the
    distinct join keys, read from one column), whose count is checked instead.
    """
    proof = right if bound_by is None else bound_by
    side = F.broadcast(right) if has_at_most(proof, max_rows) else right
    return left.join(side, on, how)


def mark_listed(df: DataFrame, keys: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with a boolean ``name``: true wherever ``column`` equals a value in ``keys[column]``, and false for most other rows.

    For a join of wide rows with few keys: rows marked false have no partner and need no shuffle. A bit for each
    hash of a key goes to every executor, 16 MB in all at most. Both columns must have the same type.
    """
    hashed = F.pmod(F.xxhash64(column), F.lit(LISTED_HASHES))
    row, place = F.floor(hashed / LISTED_ROW), hashed % LISTED_ROW
    bits = keys.groupBy(row.alias("__row")).agg(F.bitmap_construct_agg(place).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return df.join(F.broadcast(bits), row == F.col("__row"), "left").select(*df.columns, found.alias(name))


def exclude_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals no value in ``keys[column]``; repeats are kept.

    NULL keys on either side match each other, so a value that also occurs on the right is removed
    with every one of its occurrences.
    """
    right = keys.select(F.col(column).alias("__key")).distinct()
    return df.join(right, F.col(column).eqNullSafe(F.col("__key")), "left_anti")


def sort_by_measure(df: DataFrame, measure: str, key: str | Sequence[str]) -> DataFrame:
    """Largest measure first; the key, ascending in byte order, breaks ties."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.desc(measure), *[F.asc(k) for k in keys])


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows of ``sort_by_measure``; rows tied with the k-th are not added."""
    return sort_by_measure(df, measure, key).limit(k)


def first_rows_per_group(df: DataFrame, group: str, order: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` in each group.

    A row-number filter lets Spark cut each group to ``n`` rows on the map side, before the
    shuffle, so a group holding most of the table never travels whole.
    """
    w = Window.partitionBy(group).orderBy(F.col(order).asc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def spine_join(spine: DataFrame, counts: DataFrame, key: str, fill: dict[str, object]) -> DataFrame:
    """Every spine row, with the matching counts and ``fill`` for spine rows that have none.

    ``counts`` must already be aggregated down to at most one row per spine key.
    """
    joined = spine.join(F.broadcast(counts), key, "left")
    return joined.fillna(fill)


def flag_top(df: DataFrame, measure: str, key: str, flag: str = "is_top") -> DataFrame:
    """Mark the single row with the greatest measure; the smallest key wins a tie."""
    winner = (df.where(F.col(measure).isNotNull())
              .orderBy(F.desc(measure), F.asc(key)).limit(1).select(key))
    return df.withColumn(flag, F.coalesce(F.col(key) == winner.scalar(), F.lit(False)))
