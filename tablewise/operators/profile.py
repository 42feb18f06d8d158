"""Table profiling: schema, gaps, duplicates, summaries, correlations and where gaps lie.

Every profile is one or two distributed aggregates whose results are a handful of rows; nothing is
gathered on the driver beyond the schema, which Spark already holds there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablewise.functions.dates import midnight_seconds, seconds_to_local_datetime
from tablewise.functions.numeric import pearson, percent
from tablewise.operators.clean import DEFAULT_ROWS_PER_BUCKET, with_order_bucket
from tablewise.operators.quantiles import QUARTILES, exact_quantiles


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position (1-based), column_name, data_type and non_null count."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
                 F.lit(field.dataType.simpleString()).alias("data_type"),
                 F.col(f"__n{i}").cast("bigint").alias("non_null"))
        for i, field in enumerate(df.schema.fields)
    ])
    return counts.select(F.inline(rows))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: missing (NULL count; '' is a value) and pct of all rows, unrounded."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__m{i}") for i, c in enumerate(df.columns)
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").cast("bigint").alias("missing"))
        for i, c in enumerate(df.columns)
    ])
    return (counts.select("__rows", F.inline(rows))
            .select("column_name", "missing", percent(F.col("missing"), F.col("__rows")).alias("pct")))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every column (NULLs equal): rows minus distinct rows."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer, decimal and floating-point columns in table order, keys included unless excluded."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def text_columns(df: DataFrame) -> list[str]:
    """Text columns in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def stacked(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """All values of the columns in one: (column_name, value), with ``value`` cast to ``kind``."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(kind).alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs) if pairs else F.array().cast(f"array<struct<column_name:string,value:{kind}>>")))


def summarize_numbers(values: DataFrame, key: str = "column_name") -> DataFrame:
    """Per key of (key, value): count, mean, std (sample), min, q25, q50, q75 and max; all but count NULL without values."""
    moments = values.groupBy(key).agg(F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                                      F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(values, key, "value").select(key, *[F.get("quantiles", F.lit(i)).alias(q) for i, q in enumerate(("q25", "q50", "q75"))])
    return moments.join(quartiles, key, "left").select(key, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def summarize_texts(values: DataFrame, key: str = "column_name") -> DataFrame:
    """Per key of (key, value): count, unique, top (most frequent; ties to the smallest) and freq; keys without values are left out.

    Values are counted on the map side first, so only distinct ones cross the shuffle.
    """
    counts = values.where(F.col("value").isNotNull()).groupBy(key, "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
                                   F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("top"), F.max("n").alias("freq"))


def _in_order(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The summary with a row for each column, in the given order."""
    names = summary.sparkSession.createDataFrame(list(enumerate(columns)), "__pos int, column_name string")
    return names.join(summary, "column_name", "left").orderBy("__pos").drop("__pos").withColumn("count", F.coalesce("count", F.lit(0).cast("bigint")))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count, mean, std (sample), min, q25, q50, q75 and max, with exact quartiles at any size."""
    return _in_order(summarize_numbers(stacked(df, columns, "double")), columns)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, with the statistics that suit the column's type.

    Returns table_name, column_name and count (non-NULL values) for all; unique, top and freq for text; mean, std, min,
    q25, q50, q75 and max for numbers. What does not apply is NULL; unique is 0 for text without values. The
    values of all tables are summarised together, so the number of Spark jobs does not grow with the tables.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, c, c in text_columns(df)) for t, df in tables.items() for c in df.columns]
    key = F.concat_ws("\0", "table_name", "column_name")

    def together(choose, kind: str) -> DataFrame:
        parts = [stacked(df, choose(df), kind).withColumn("table_name", F.lit(t)) for t, df in tables.items()]
        return reduce(DataFrame.unionByName, parts).select(key.alias("key"), "value")

    def others(df: DataFrame) -> list[str]:
        return [c for c in df.columns if c not in numeric_columns(df) + text_columns(df)]

    present = [df.select(*[F.col(f"`{c}`").isNotNull().cast("int").alias(c) for c in others(df)] or [F.lit(0).alias("__none")]) for df in tables.values()]
    rest = reduce(DataFrame.unionByName, [stacked(p, others(df), "int").withColumn("table_name", F.lit(t)) for (t, df), p in zip(tables.items(), present)])
    rest = rest.groupBy(key.alias("key")).agg(F.sum("value").alias("count"))
    found = (summarize_numbers(together(numeric_columns, "double"), "key")
             .unionByName(summarize_texts(together(text_columns, "string"), "key"), allowMissingColumns=True).unionByName(rest, allowMissingColumns=True))
    names = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean").withColumn("key", key)
    unique = F.coalesce("unique", F.when(F.col("is_text"), F.lit(0)))
    return names.join(found, "key", "left").select("table_name", "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), unique.cast("bigint").alias("unique"),
                                                   "top", "freq", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_temporal(df: DataFrame, column: str) -> DataFrame:
    """count, mean, min, quartiles and max of a date column, each date taken as its midnight.

    Results are local date-times (TIMESTAMP_NTZ) rounded to the second, independent of time zone.
    """
    s = midnight_seconds(column)
    stats = df.agg(F.count(F.col(column)).alias("count"), F.avg(s).alias("mean"),
                   F.min(s).alias("min"), F.percentile(s, list(QUARTILES)).alias("q"), F.max(s).alias("max"))

    def as_time(c):
        return seconds_to_local_datetime(F.round(c, 0))

    return stats.select("count", as_time(F.col("mean")).alias("mean"), as_time(F.col("min")).alias("min"),
                        as_time(F.col("q")[0]).alias("q25"), as_time(F.col("q")[1]).alias("q50"),
                        as_time(F.col("q")[2]).alias("q75"), as_time(F.col("max")).alias("max"))


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: count, unique, top (most frequent; ties to the smallest) and freq."""
    return _in_order(summarize_texts(stacked(df, columns, "string")), columns).withColumn("unique", F.coalesce("unique", F.lit(0).cast("bigint")))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, a column with itself included: (col_a, col_b, r).

    One aggregate computes the co-moments of each unordered pair; r is NULL for a constant column
    or fewer than two complete rows.
    """
    cols = list(columns)
    aggs, names = [], {}
    for i, a in enumerate(cols):
        for b in cols[i:]:
            name = f"__r{len(aggs)}"
            aggs.append(pearson(a, b).alias(name))
            names[(a, b)] = names[(b, a)] = name
    rows = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(names[(a, b)]).alias("r"))
        for a in cols for b in cols
    ])
    return df.agg(*aggs).select(F.inline(rows))


def _ceil_div(a, b):
    return F.floor((a + b - F.lit(1)) / b).cast("long")


def missing_map(df: DataFrame, order_col: str, bands: int = 100,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Missing share per column in ``bands`` consecutive bands of rows taken in ``order_col`` order.

    Rows are numbered r = 1..N by the order key and row r falls in band floor((r-1)*bands/N) + 1.
    Rows sharing an order key are first collapsed to one row with a count (they are copies), so
    repeated keys cost nothing. The number of rows before each key is a distributed prefix sum:
    within order buckets by a window, across buckets by a small carry table joined to rows that the
    window has already partitioned by bucket. A collapsed key that
    straddles band edges is split by arithmetic, never by expanding its rows.
    """
    cols = df.columns
    per_key = df.groupBy(order_col).agg(F.count(F.lit(1)).alias("__m"), *[
        F.sum(F.col(f"`{c}`").isNull().cast("long")).alias(f"__z{i}") for i, c in enumerate(cols)
    ])
    keyed, _ = with_order_bucket(per_key, order_col, rows_per_bucket)
    before_bucket = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("__bucket").agg(F.sum("__m").alias("__bm"))
               .select("__bucket", F.coalesce(F.sum("__bm").over(before_bucket), F.lit(0)).alias("__off")))
    before_key = Window.partitionBy("__bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("__within", F.coalesce(F.sum("__m").over(before_key), F.lit(0)))
    located = keyed.join(offsets, "__bucket", "inner")

    total = per_key.agg(F.sum("__m")).scalar()
    nb = F.lit(bands).cast("long")
    start = F.col("__off") + F.col("__within")            # rows before this key
    first_band = F.floor(start * nb / total).cast("long") + 1
    last_band = F.floor((start + F.col("__m") - 1) * nb / total).cast("long") + 1
    spread = located.select("*", F.explode(F.sequence(first_band, last_band)).alias("band"))
    b = F.col("band")
    lo = F.greatest(start + 1, _ceil_div((b - 1) * total, nb) + 1)
    hi = F.least(start + F.col("__m"), _ceil_div(b * total, nb))
    # With fewer rows than bands some bands hold no rows; a key's span may pass over them.
    spread = spread.withColumn("__rows", (hi - lo + 1).cast("double")).where(F.col("__rows") > 0)

    sums = spread.groupBy("band").agg(F.sum("__rows").alias("__rows"), *[
        F.sum(F.col("__rows") * F.col(f"__z{i}") / F.col("__m")).alias(f"__z{i}") for i in range(len(cols))
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(f"__z{i}") / F.col("__rows")).alias("missing_fraction"))
        for i, c in enumerate(cols)
    ])
    return sums.select(F.col("band").cast("int").alias("band"), F.inline(rows))
