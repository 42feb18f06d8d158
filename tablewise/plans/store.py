"""Office-supply store analyses: forward-fill cleaning, profiles, shares, totals, trends and shapes.

``clean_store_of`` fills every gap from the nearest earlier row in file order (ascending row_id), and
only then reads the order and ship dates, so text that is no date stays missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import STORE_DATE_FORMATS, read_date_formats
from tablewise.functions.numeric import pearson
from tablewise.operators.clean import DEFAULT_ROWS_PER_BUCKET, forward_fill
from tablewise.operators.distribution import (
    approx_quartiles,
    bootstrap_mean_ci,
    kernel_density,
    measure_densities,
    pair_bins,
    stacked_histogram,
)
from tablewise.operators.profile import missing_profile, numeric_columns, schema_profile
from tablewise.operators.relate import sort_by_measure
from tablewise.operators.summarize import crosstab_long, group_extremes, group_sum, mean_series, value_counts, value_shares
from tablewise.session import load_table, materialize
from tablewise.sources.catalog import save_table
from tablewise.sources.csv import read_csv_inferred

ORDER_COLUMN = "row_id"
MEASURES = ["postal_code", "sales", "quantity", "discount", "profit"]
CLEAN_TABLE = "store_orders_clean"
REPAIRED_TABLE = "store_orders_repaired"
#: Columns that an order, a city and a product fix, in the order in which gaps are filled.
PROVEN_BY = {
    "order_id": ["order_date", "ship_date", "ship_mode", "customer_id", "segment", "country", "city", "state", "postal_code", "region"],
    "city": ["state", "postal_code", "region"],
    "product_id": ["category", "sub_category", "product_name"],
}
#: About how many values a key may have for what it proves to be broadcast.
BROADCAST_KEYS = 10_000


# ---------------------------------------------------------------------------------------------
# Analyses over DataFrames
# ---------------------------------------------------------------------------------------------

def fill_store_gaps_of(raw: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every NULL replaced by the nearest earlier present value of its column, by row_id."""
    return forward_fill(raw, ORDER_COLUMN, rows_per_bucket=rows_per_bucket)


def clean_store_of(raw: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Forward-fill, then read order_date and ship_date with the store's formats (else NULL)."""
    return read_store_dates(fill_store_gaps_of(raw, rows_per_bucket))


def read_store_dates(filled: DataFrame) -> DataFrame:
    return (filled.withColumn("order_date", read_date_formats("order_date", STORE_DATE_FORMATS))
            .withColumn("ship_date", read_date_formats("ship_date", STORE_DATE_FORMATS)))


def missing_before_after_of(raw: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Missing count and percentage per column, before ('raw') and after ('filled') the forward fill."""
    before = missing_profile(raw).withColumn("stage", F.lit("raw"))
    after = missing_profile(fill_store_gaps_of(raw, rows_per_bucket)).withColumn("stage", F.lit("filled"))
    return before.unionByName(after).select("column_name", "stage", "missing", "pct")


def sales_by_of(store: DataFrame, key: str) -> DataFrame:
    """Total sales per value of ``key``, largest first: (value, sales)."""
    return sort_by_measure(group_sum(store, key, "sales", "value", "sales"), "sales", "value")


def profit_by_of(store: DataFrame, key: str) -> DataFrame:
    """Total profit and sales per value of ``key`` with the margin, most profitable first.

    Returns (value, profit, sales, margin_pct); margin_pct is 100 * profit / sales, NULL where the
    sales total is 0. One partial-then-final aggregation, so a hot key costs no more than any other.
    """
    totals = (store.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("value"))
              .agg(F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
                   F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")))
    margin = F.when(F.col("sales") != 0, F.col("profit") * 100.0 / F.col("sales"))
    return sort_by_measure(totals.withColumn("margin_pct", margin), "profit", "value")


def measure_correlations_of(clean: DataFrame, key: str = "category", exclude: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """Pearson r of every pair of numeric columns per value of ``key``: (key, col_a, col_b, n, r).

    The columns are chosen by their type. n counts the rows with both values. One partial-then-final aggregate has all pairs.
    """
    pairs = list(combinations(numeric_columns(clean, exclude), 2))
    sums = clean.where(F.col(key).isNotNull()).groupBy(key).agg(*[x for i, (a, b) in enumerate(pairs) for x in (
        F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"__n{i}"), pearson(a, b).alias(f"__r{i}"))])
    return sums.select(key, F.inline(F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"__n{i}").alias("n"), F.col(f"__r{i}").alias("r"))
                                               for i, (a, b) in enumerate(pairs)])))


def ship_delay_of(raw: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode: (ship_mode, days, n, share_within).

    Reads the log as stored: a date filled from another row would give a delay that never was. Counts are taken before the
    running share, so its window sees a row for each number of days only.
    """
    days = F.date_diff(F.col("ship_date"), F.col("order_date"))
    counts = (read_store_dates(raw.select("ship_mode", "order_date", "ship_date")).select("ship_mode", days.alias("days"))
              .dropna().groupBy("ship_mode", "days").agg(F.count(F.lit(1)).alias("n")))
    mode = Window.partitionBy("ship_mode")
    within = F.sum("n").over(mode.orderBy("days")) / F.sum("n").over(mode)
    return counts.withColumn("share_within", within).orderBy("ship_mode", "days")


def daily_totals_of(store: DataFrame) -> DataFrame:
    """Sales and postal-code sums per order date, newest first: (date, sales, postal_code_sum)."""
    return (store.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("date"))
            .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
                 F.coalesce(F.sum("postal_code"), F.lit(0.0)).alias("postal_code_sum"))
            .orderBy(F.desc("date")))


def customer_retention_of(clean: DataFrame) -> DataFrame:
    """What each month's new customers do later: (cohort, months_later, customers, active, retention, sales).

    Orders are first summed per customer and month, so a customer with a great many orders is a few rows when its first
    month is looked up.
    """
    month = F.trunc("order_date", "month")
    active = (clean.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", month.alias("month"))
              .agg(F.sum("sales").alias("sales")).withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = (active.groupBy("cohort", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")))
    customers = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("customers", customers)
            .select("cohort", "months_later", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "sales")
            .orderBy("cohort", "months_later"))


def repair_store_of(raw: DataFrame, proofs: Mapping[str, Sequence[str]] = PROVEN_BY) -> DataFrame:
    """Fill gaps only with what other rows prove; present values stay, and row order does not matter.

    ``proofs`` names, for each key in turn, the columns that it fixes. A gap takes the one value that the rows of its key hold;
    where they differ or hold none, it stays. A step sees what earlier ones filled.

    What a key with few values proves is broadcast; filling a key adds no values, so they are counted before. The join by any
    other key shuffles the whole log, so its result is written once for the later steps.
    """
    store = read_store_dates(raw)
    values = raw.agg(*[F.approx_count_distinct(key).alias(key) for key in proofs]).first()
    for step, (key, columns) in enumerate(proofs.items(), 1):
        agreed = [F.when(F.min(c) == F.max(c), F.min(c)).alias(f"proven_{c}") for c in columns]
        known = store.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("proven_key")).agg(*agreed)
        few = values[key] <= BROADCAST_KEYS
        store = store.join(F.broadcast(known) if few else known, F.col(key) == F.col("proven_key"), "left").select(
            *[F.coalesce(c, f"proven_{c}").alias(c) if c in columns else c for c in raw.columns])
        if not few and step < len(proofs):
            store = materialize(store, "store_repaired")
    return store


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "store_orders")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_store_of(_raw(spark, data_dir))


def _clean_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned log written once, for analyses that read it in several passes."""
    return materialize(_clean(spark, data_dir), "store_clean")


def read_store_csv(spark: SparkSession, path: str, types_if_empty: Mapping[str, str] | None = None) -> DataFrame:
    """The order log from a header CSV: measures and keys as numbers, dates still as text."""
    return read_csv_inferred(spark, path, types_if_empty=types_if_empty)


def store_clean(spark: SparkSession, data_dir: str, table: str = CLEAN_TABLE) -> DataFrame:
    """Clean the store log and save it as a table, replacing an earlier one; returns the saved rows."""
    return save_table(_clean(spark, data_dir), table)


def store_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_before_after_of(_raw(spark, data_dir))


def discount_profit_of(clean: DataFrame) -> DataFrame:
    """Mean profit and margin per discount and category; rows without either are left out."""
    known = clean.where(F.col("discount").isNotNull() & F.col("category").isNotNull())
    totals = known.groupBy("discount", "category").agg(
        F.count("*").alias("n"), F.avg("profit").alias("mean_profit"), F.try_divide(F.sum("profit"), F.sum("sales")).alias("margin"))
    return totals.withColumn("is_loss", F.col("mean_profit") < 0).orderBy("category", "discount")


def store_discount_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which discount the sales of each category turn into losses."""
    return discount_profit_of(_clean(spark, data_dir))


def store_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_profile(_clean(spark, data_dir))


def store_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_by_measure(value_counts(_clean(spark, data_dir), "segment"), "n", "value")


def store_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_by_measure(value_shares(_clean(spark, data_dir), "category"), "n", "value")


def store_postal_distribution(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return stacked_histogram(_clean_written(spark, data_dir), "postal_code", "category", bins)


def store_postal_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    return kernel_density(_clean_written(spark, data_dir), "postal_code", "category", points, 30)


def store_numeric_pairs(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return pair_bins(_clean_written(spark, data_dir), MEASURES, "category", bins)


def store_category_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstab_long(_clean(spark, data_dir), "category", "ship_mode")


def store_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the store's measures move together within each product category."""
    return measure_correlations_of(_clean(spark, data_dir))


def store_ship_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each ship mode takes, and what share is on its way within so many days."""
    return ship_delay_of(_raw(spark, data_dir))


def store_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers order again in later months, and what they spend."""
    return customer_retention_of(_clean(spark, data_dir))


def store_repair(spark: SparkSession, data_dir: str, table: str = REPAIRED_TABLE) -> DataFrame:
    """Save the log with its provable gaps filled, replacing an earlier table; returns the saved rows."""
    return save_table(repair_store_of(_raw(spark, data_dir)), table)


def store_sales_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quartiles(_clean(spark, data_dir), "category", "sales")


def store_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_of(_clean(spark, data_dir), "region")


def store_sales_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_of(_clean(spark, data_dir), "ship_mode")


def store_sales_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_of(_clean(spark, data_dir), "sub_category")


def store_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_of(_clean(spark, data_dir), "category")


def store_profit_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit, sales and margin per sub-category: which product lines earn and which lose money."""
    return profit_by_of(_clean(spark, data_dir), "sub_category")


def store_ship_date_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_series(_clean(spark, data_dir), ["ship_date"], "sales", ["date"]).orderBy("date")


def store_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_series(_clean(spark, data_dir), ["order_date", "segment"], "sales", ["date", "segment"]).orderBy("date", "segment")


def store_segment_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_series(_clean(spark, data_dir), ["segment", "category"], "sales")


def store_segment_category_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_mean_ci(_clean_written(spark, data_dir), ["segment", "category"], "sales")


def store_segment_trend_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    ci = bootstrap_mean_ci(_clean_written(spark, data_dir), ["order_date", "segment"], "sales")
    return ci.withColumnRenamed("order_date", "date").orderBy("date", "segment")


def store_ship_date_trend_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale per ship date with a 95% bootstrap interval, the band around the ship-date line."""
    ci = bootstrap_mean_ci(_clean_written(spark, data_dir), ["ship_date"], "sales")
    return ci.withColumnRenamed("ship_date", "date").orderBy("date")


def store_pair_diagonal_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Per category, the density curve of each numeric measure, the diagonal of the pair grid."""
    return measure_densities(_clean_written(spark, data_dir), MEASURES, "category", points)


def store_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_extremes(_clean(spark, data_dir), "category", ["postal_code", "sales"])


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals_of(_clean(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, over tables named as in a data folder
# ---------------------------------------------------------------------------------------------

STORE_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "segment", "country",
                 "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
                 "product_name", "sales", "quantity", "discount", "profit"]


def _store_date_sql(c: str) -> str:
    return (f"CAST(coalesce(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y') END, "
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d') END) AS DATE) AS {c}")


# The store log filled forward by row_id, then with both dates read.
STORE_CLEAN_CTE = """
filled AS (
  SELECT row_id, """ + ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in STORE_COLUMNS[1:]) + """
  FROM store_orders
  WINDOW w AS (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
store AS (
  SELECT """ + ", ".join(_store_date_sql(c) if c in ("order_date", "ship_date") else c for c in STORE_COLUMNS) + """
  FROM filled
)
"""

STORE_CLEAN_SQL = "WITH " + STORE_CLEAN_CTE + "SELECT * FROM store"

STORE_MISSING_PROFILE_SQL = "WITH " + STORE_CLEAN_CTE + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{stage}' AS stage, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct FROM {table}"
    for stage, table in [("raw", "store_orders"), ("filled", "filled")] for c in STORE_COLUMNS)

STORE_SEGMENT_COUNTS_SQL = "WITH " + STORE_CLEAN_CTE + """
SELECT segment AS value, count(*) AS n FROM store WHERE segment IS NOT NULL GROUP BY segment ORDER BY n DESC, value
"""

STORE_CATEGORY_SHARES_SQL = "WITH " + STORE_CLEAN_CTE + """,
counts AS (SELECT category AS value, count(*) AS n FROM store WHERE category IS NOT NULL GROUP BY category),
total AS (SELECT sum(n) AS t FROM counts)
SELECT value, n, CAST((2000 * n + t) // (2 * t) AS DOUBLE) / 10 AS pct FROM counts, total ORDER BY n DESC, value
"""

STORE_SALES_BY_SQL_TEMPLATE = "WITH " + STORE_CLEAN_CTE + """
SELECT {key} AS value, coalesce(sum(sales), 0.0) AS sales FROM store WHERE {key} IS NOT NULL
GROUP BY {key} ORDER BY sales DESC, value
"""
STORE_SALES_BY_REGION_SQL = STORE_SALES_BY_SQL_TEMPLATE.replace("{key}", "region")
STORE_SALES_BY_SHIP_MODE_SQL = STORE_SALES_BY_SQL_TEMPLATE.replace("{key}", "ship_mode")
STORE_SALES_BY_SUB_CATEGORY_SQL = STORE_SALES_BY_SQL_TEMPLATE.replace("{key}", "sub_category")
STORE_SALES_BY_CATEGORY_SQL = STORE_SALES_BY_SQL_TEMPLATE.replace("{key}", "category")

STORE_PROFIT_BY_SUB_CATEGORY_SQL = "WITH " + STORE_CLEAN_CTE + """,
totals AS (
  SELECT sub_category AS value, coalesce(sum(profit), 0.0) AS profit, coalesce(sum(sales), 0.0) AS sales
  FROM store WHERE sub_category IS NOT NULL GROUP BY sub_category
)
SELECT value, profit, sales, CASE WHEN sales <> 0 THEN profit * 100.0 / sales END AS margin_pct
FROM totals ORDER BY profit DESC, value
"""

STORE_SHIP_DATE_TREND_SQL = "WITH " + STORE_CLEAN_CTE + """
SELECT ship_date AS date, avg(sales) AS mean, count(sales) AS n FROM store WHERE ship_date IS NOT NULL
GROUP BY ship_date ORDER BY date
"""

STORE_SEGMENT_TREND_SQL = "WITH " + STORE_CLEAN_CTE + """
SELECT order_date AS date, segment, avg(sales) AS mean, count(sales) AS n FROM store
WHERE order_date IS NOT NULL AND segment IS NOT NULL
GROUP BY order_date, segment ORDER BY date, segment
"""

STORE_SEGMENT_CATEGORY_MEANS_SQL = "WITH " + STORE_CLEAN_CTE + """
SELECT segment, category, avg(sales) AS mean, count(sales) AS n FROM store
WHERE segment IS NOT NULL AND category IS NOT NULL GROUP BY segment, category
"""

STORE_CATEGORY_STATS_SQL = "WITH " + STORE_CLEAN_CTE + " " + " UNION ALL ".join(
    f"SELECT category, '{m}' AS measure, avg({m}) AS mean, CAST(max({m}) AS DOUBLE) AS max, "
    f"CAST(min({m}) AS DOUBLE) AS min FROM store WHERE category IS NOT NULL GROUP BY category"
    for m in ["postal_code", "sales"])

STORE_DAILY_TOTALS_SQL = "WITH " + STORE_CLEAN_CTE + """
SELECT order_date AS date, coalesce(sum(sales), 0.0) AS sales, coalesce(sum(postal_code), 0.0) AS postal_code_sum
FROM store WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY date DESC
"""

STORE_CATEGORY_BY_SHIP_MODE_SQL = "WITH " + STORE_CLEAN_CTE + """,
both_present AS (SELECT category, ship_mode FROM store WHERE category IS NOT NULL AND ship_mode IS NOT NULL),
cats AS (SELECT DISTINCT category FROM both_present),
modes AS (SELECT DISTINCT ship_mode FROM both_present),
counts AS (SELECT category, ship_mode, count(*) AS n FROM both_present GROUP BY 1, 2)
SELECT c.category, m.ship_mode, CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM cats c CROSS JOIN modes m LEFT JOIN counts n ON n.category = c.category AND n.ship_mode = m.ship_mode
"""

STORE_POSTAL_DISTRIBUTION_SQL = "WITH " + STORE_CLEAN_CTE + """,
present AS (SELECT category, postal_code AS x FROM store WHERE postal_code IS NOT NULL AND category IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM present),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
binned AS (SELECT category, CAST(least(floor((x - lo) / ((hi - lo) / 30)) + 1, 30) AS INT) AS bin FROM present, b),
counts AS (SELECT category, bin, count(*) AS n FROM binned GROUP BY 1, 2),
grid AS (SELECT category, CAST(bin AS INT) AS bin FROM (SELECT DISTINCT category FROM present), range(1, 31) t(bin)),
grid_counts AS (SELECT g.category, g.bin, CAST(coalesce(c.n, 0) AS BIGINT) AS n
                FROM grid g LEFT JOIN counts c USING (category, bin))
SELECT category, bin, lo + (bin - 1) * (hi - lo) / 30 AS lo, lo + bin * (hi - lo) / 30 AS hi, n,
       CAST(coalesce(sum(n) OVER (PARTITION BY bin ORDER BY category
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS stack_base
FROM grid_counts, b
"""

STORE_NUMERIC_PAIRS_SQL = "WITH " + STORE_CLEAN_CTE + """,
present AS (SELECT * FROM store WHERE category IS NOT NULL),
bounds AS (SELECT """ + ", ".join(
    f"min({m}) AS lo0_{m}, max({m}) AS hi0_{m}" for m in MEASURES) + """ FROM present),
adj AS (SELECT """ + ", ".join(
    f"CASE WHEN lo0_{m} = hi0_{m} THEN lo0_{m} - 0.5 ELSE lo0_{m} END AS lo_{m}, "
    f"CASE WHEN lo0_{m} = hi0_{m} THEN hi0_{m} + 0.5 ELSE hi0_{m} END AS hi_{m}" for m in MEASURES) + """ FROM bounds),
binned AS (SELECT category, """ + ", ".join(
    f"CAST(least(floor(({m} - lo_{m}) / ((hi_{m} - lo_{m}) / 20)) + 1, 20) AS INT) AS b_{m}" for m in MEASURES) + """
  FROM present, adj)
""" + " UNION ALL ".join(
    f"SELECT category, '{a}' AS col_a, '{c}' AS col_b, b_{a} AS bin_a, b_{c} AS bin_b, count(*) AS n "
    f"FROM binned WHERE b_{a} IS NOT NULL AND b_{c} IS NOT NULL GROUP BY 1, 2, 3, 4, 5"
    for a in MEASURES for c in MEASURES if a != c)

STORE_SCHEMA_PROFILE_SQL = "WITH " + STORE_CLEAN_CTE + " " + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INT) AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null FROM store"
    for i, (c, t) in enumerate(zip(STORE_COLUMNS, [
        "bigint", "string", "date", "date", "string", "string", "string", "string", "string", "string", "double",
        "string", "string", "string", "string", "string", "double", "bigint", "double", "double"])))

STORE_POSTAL_DENSITY_SQL = "WITH " + STORE_CLEAN_CTE + """,
present AS (SELECT category, postal_code AS x FROM store WHERE postal_code IS NOT NULL AND category IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM present),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
st AS (
  SELECT category, count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h FROM present GROUP BY category
  HAVING count(x) >= 2 AND stddev_samp(x) > 0
),
grid AS (SELECT CAST(k AS INT) AS point, lo0 + (k - 1) * (hi0 - lo0) / 199 AS gx FROM range(1, 201) t(k), b0),
dens AS (
  SELECT st.category, grid.point, grid.gx, any_value(st.n) AS n,
         sum(exp(-0.5 * pow((grid.gx - p.x) / st.h, 2))) / (any_value(st.n) * any_value(st.h) * sqrt(2 * pi())) AS density
  FROM st JOIN present p USING (category) CROSS JOIN grid
  GROUP BY st.category, grid.point, grid.gx
)
SELECT category, point, gx AS x, density, density * n * (hi - lo) / 30 AS scaled FROM dens, b
"""

STORE_CORRELATIONS_SQL = "WITH " + STORE_CLEAN_CTE + " " + " UNION ALL ".join(
    f"""SELECT category, '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
        CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN corr({a}, {b}) END AS r FROM store WHERE category IS NOT NULL GROUP BY category"""
    for a, b in combinations(["postal_code", "sales", "quantity", "discount", "profit"], 2))

STORE_SHIP_DELAY_SQL = f"""
WITH dated AS (SELECT ship_mode, {_store_date_sql("order_date")}, {_store_date_sql("ship_date")} FROM store_orders),
counts AS (
  SELECT ship_mode, CAST(date_diff('day', order_date, ship_date) AS INT) AS days, count(*) AS n FROM dated
  WHERE ship_mode IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL
)
SELECT ship_mode, days, n, sum(n) OVER (PARTITION BY ship_mode ORDER BY days) / sum(n) OVER (PARTITION BY ship_mode) AS share_within
FROM counts ORDER BY ship_mode, days
"""

STORE_CUSTOMER_RETENTION_SQL = "WITH " + STORE_CLEAN_CTE + """,
kept AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sales FROM store WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM kept GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_later, customers, count(DISTINCT customer_id) AS active,
       count(DISTINCT customer_id) / customers AS retention, coalesce(sum(sales), 0.0) AS sales
FROM kept JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, months_later, customers ORDER BY cohort, months_later
"""


def _repair_sql() -> str:
    steps, last = [], "dated"
    for key, columns in PROVEN_BY.items():
        agreed = ", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in columns)
        filled = ", ".join(f"coalesce(s.{c}, k.{c}) AS {c}" if c in columns else f"s.{c}" for c in STORE_COLUMNS)
        steps.append(f"by_{key} AS (SELECT {filled} FROM {last} s LEFT JOIN (SELECT {key}, {agreed} FROM {last} GROUP BY {key}) k ON s.{key} = k.{key})")
        last = f"by_{key}"
    dated = ", ".join(_store_date_sql(c) if c in ("order_date", "ship_date") else c for c in STORE_COLUMNS)
    return f"WITH dated AS (SELECT {dated} FROM store_orders),\n" + ",\n".join(steps) + f"\nSELECT * FROM {last}"


STORE_REPAIR_SQL = _repair_sql()
