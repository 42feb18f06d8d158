"""Food-stall sales analyses: cleaning, profiles, shares, trends, peaks and correlations.

``clean_food_of`` fills missing payment types with the column's mode and reads the two date styles
of the log (month/day/year with '/' or '-'). Every analysis reads its output; the profiles of the raw
log (gaps, duplicates, where gaps lie) read the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.functions.dates import read_mdy_strict
from tablewise.operators.clean import fill_with_mode
from tablewise.operators.distribution import bootstrap_mean_ci
from tablewise.operators.profile import (
    correlation_matrix,
    describe_categorical,
    describe_numeric,
    describe_temporal,
    duplicate_count,
    missing_map,
    missing_profile,
    schema_profile,
)
from tablewise.operators.relate import flag_top, sort_by_measure
from tablewise.operators.summarize import crosstab_long, mean_series, value_counts, value_shares
from tablewise.session import load_table
from tablewise.sources.catalog import save_table
from tablewise.sources.csv import read_csv_inferred

CLEAN_COLUMNS = ["order_id", "date", "item_name", "item_type", "item_price", "quantity",
                 "transaction_amount", "transaction_type", "received_by", "time_of_sale", "month"]
TEXT_COLUMNS = ["item_name", "item_type", "transaction_type", "received_by", "time_of_sale"]
NUMERIC_COLUMNS = ["item_price", "quantity", "transaction_amount", "month"]

DEFAULT_ITEM = "Iced tea"
DEFAULT_RECIPIENT = "Mr."
CLEAN_TABLE = "food_sales_clean"


# ---------------------------------------------------------------------------------------------
# Analyses over DataFrames
# ---------------------------------------------------------------------------------------------

def clean_food_of(raw: DataFrame) -> DataFrame:
    """Fill NULL payment types with the mode, read dates (failing on unreadable text), add month."""
    filled = fill_with_mode(raw, "transaction_type")
    date = read_mdy_strict("date")
    return filled.select(
        "order_id", date.alias("date"), "item_name", "item_type", "item_price", "quantity",
        "transaction_amount", "transaction_type", "received_by", "time_of_sale",
        F.month(date).cast("int").alias("month"))


def amount_trend_of(food: DataFrame) -> DataFrame:
    """Mean and count of the transaction amount per day: (date, mean, n)."""
    return (food.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.avg(F.col("transaction_amount").cast("double")).alias("mean"),
                 F.count("transaction_amount").alias("n"))
            .orderBy("date"))


def amount_trend_ci_of(food: DataFrame, replicates: int = 1000, seed: int | None = None) -> DataFrame:
    """Daily mean amount with a 95% bootstrap interval: (date, mean, n, lo, hi)."""
    return bootstrap_mean_ci(food, ["date"], "transaction_amount", replicates, 0.95, seed).orderBy("date")


def shares_of(food: DataFrame, column: str) -> DataFrame:
    """Transactions per value of ``column`` and their share, commonest first: (value, n, pct)."""
    return sort_by_measure(value_shares(food, column), "n", "value")


def priciest_item_of(food: DataFrame) -> DataFrame:
    """Highest price per item, marking the dearest: (item_name, max_price, is_top)."""
    prices = food.groupBy("item_name").agg(F.max("item_price").alias("max_price"))
    return flag_top(prices, "max_price", "item_name")


def item_by_month_of(food: DataFrame, item: str = DEFAULT_ITEM) -> DataFrame:
    """One item's transactions per calendar month (years pooled), marking the peak: (month, n, is_top)."""
    counts = (food.where(F.col("item_name") == F.lit(item)).where(F.col("month").isNotNull())
              .groupBy("month").agg(F.count(F.lit(1)).alias("n")))
    return flag_top(counts, "n", "month").orderBy("month")


def item_by_time_of_sale_of(food: DataFrame, item: str = DEFAULT_ITEM) -> DataFrame:
    """One item's transactions per time of day: (value, n)."""
    return sort_by_measure(value_counts(food.where(F.col("item_name") == F.lit(item)), "time_of_sale"), "n", "value")


def payment_by_time_of_sale_of(food: DataFrame) -> DataFrame:
    """Transactions per payment type and time of day, every pair listed (0 if none).

    Returns (transaction_type, time_of_sale, n, pct), pct being the pair's share of that payment
    type's transactions; rows missing either value are left out.
    """
    counts = crosstab_long(food, "transaction_type", "time_of_sale")
    per_type = Window.partitionBy("transaction_type")
    return (counts.withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(per_type))
            .orderBy("transaction_type", "time_of_sale"))


def bulk_item_of(food: DataFrame) -> DataFrame:
    """Total quantity per item, marking the largest: (item_name, quantity, is_top)."""
    totals = food.groupBy("item_name").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))
    return flag_top(totals, "quantity", "item_name")


def items_for_recipient_of(food: DataFrame, recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    """Item frequencies among transactions received by one recipient: (value, n)."""
    return sort_by_measure(value_counts(food.where(F.col("received_by") == F.lit(recipient)), "item_name"), "n", "value")


def correlations_of(food: DataFrame) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns, the derived month included."""
    return correlation_matrix(food, NUMERIC_COLUMNS)


def demand_forecast_of(food: DataFrame, horizon: int = 28) -> DataFrame:
    """Units of each item sold a day, forecast for the log's last days and the days after: (item_name, date, actual, forecast).

    Each of the two spans of ``horizon`` days is forecast from the days before it, so the first one tests the method. A
    forecast lies between the item's mean and its mean on that day of the week. How near the latter depends on how much more
    the days of the week differ than chance would have it: not at all for chance alone, fully if every week is the same. Days
    without sales count as 0. An item without earlier sales has a forecast of 0.
    """
    daily = food.where("item_name IS NOT NULL AND date IS NOT NULL").groupBy("item_name", "date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("demand"))
    log = daily.agg(F.struct(F.min("date").alias("first"), F.max("date").alias("last"))).scalar()
    first, last = log["first"], log["last"]
    tested = F.greatest(first, F.date_add(last, 1 - horizon))
    spans = F.array(F.struct(tested.alias("start"), last.alias("stop")),
                    F.struct(F.date_add(last, 1).alias("start"), F.date_add(last, horizon).alias("stop")))
    day = lambda date: F.date_diff(date, first)
    known = F.col("date") < F.col("start")
    sums = daily.select("*", F.inline(spans)).groupBy("item_name", "start", "stop").agg(
        F.coalesce(F.sum(F.when(known, F.col("demand").cast("double") ** 2)), F.lit(0.0)).alias("squares"),
        *[F.coalesce(F.sum(F.when(known & (day(F.col("date")) % 7 == k), F.col("demand"))), F.lit(0)).cast("double").alias(f"sum{k}") for k in range(7)])

    days = day(F.col("start"))
    counts = [F.floor((days + 6 - k) / 7) for k in range(7)]
    means = [F.coalesce(F.try_divide(F.col(f"sum{k}"), n), F.lit(0.0)) for k, n in enumerate(counts)]
    total = sum((F.col(f"sum{k}") for k in range(1, 7)), F.col("sum0"))
    models = sums.select("item_name", "start", "stop", "squares", days.alias("days"), F.array(*counts).alias("n"), F.array(*means).alias("means"),
                         F.coalesce(F.try_divide(total, days), F.lit(0.0)).alias("mean"))
    explained = sum((F.col("n")[k] * (F.col("means")[k] - F.col("mean")) ** 2 for k in range(7)), F.lit(0.0))
    within = F.greatest(F.col("squares") - F.col("days") * F.col("mean") ** 2 - F.col("explained"), F.lit(0.0))
    chance = F.try_divide(within / (F.col("days") - 7), F.col("explained") / 6)
    weight = F.when(F.col("days") > 7, F.greatest(1 - F.coalesce(chance, F.lit(1.0)), F.lit(0.0))).otherwise(0.0)
    models = models.withColumn("explained", explained).withColumn("weight", weight)

    dates = models.select("*", F.explode(F.sequence("start", "stop")).alias("date"))
    usual = F.element_at("means", (day(F.col("date")) % 7 + 1).cast("int"))
    forecast = F.greatest(F.col("mean") + F.col("weight") * (usual - F.col("mean")), F.lit(0.0))
    actual = F.when(F.col("date") <= last, F.coalesce("demand", F.lit(0)))
    return (dates.join(daily.where(F.col("date") >= tested), ["item_name", "date"], "left")
            .select("item_name", "date", actual.alias("actual"), forecast.alias("forecast")).orderBy("item_name", "date"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "food_transactions")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_food_of(_raw(spark, data_dir))


def food_clean(spark: SparkSession, data_dir: str, table: str = CLEAN_TABLE) -> DataFrame:
    """Clean the food log and save it as a table, replacing an earlier one; returns the saved rows."""
    return save_table(_clean(spark, data_dir), table)


def food_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each item for the next 28 days, and a test of the forecast on the last 28."""
    return demand_forecast_of(_clean(spark, data_dir))


def read_food_csv(spark: SparkSession, path: str) -> DataFrame:
    """The food log from a header CSV, with missing-value tokens as NULL and whole numbers as bigint."""
    return read_csv_inferred(spark, path)


def food_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_profile(_clean(spark, data_dir))


def food_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_profile(_raw(spark, data_dir))


def food_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_count(_raw(spark, data_dir))


def food_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(_clean(spark, data_dir), NUMERIC_COLUMNS)


def food_describe_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_temporal(_clean(spark, data_dir), "date")


def food_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_categorical(_clean(spark, data_dir), TEXT_COLUMNS)


def food_missing_map(spark: SparkSession, data_dir: str, bands: int = 100) -> DataFrame:
    return missing_map(_raw(spark, data_dir), "order_id", bands)


def food_amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_trend_of(_clean(spark, data_dir))


def food_amount_trend_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_trend_ci_of(_clean(spark, data_dir))


def food_item_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares_of(_clean(spark, data_dir), "item_name")


def food_item_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares_of(_clean(spark, data_dir), "item_type")


def food_payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares_of(_clean(spark, data_dir), "transaction_type")


def food_recipient_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares_of(_clean(spark, data_dir), "received_by")


def food_time_of_sale_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares_of(_clean(spark, data_dir), "time_of_sale")


def food_priciest_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return priciest_item_of(_clean(spark, data_dir))


def food_item_by_month(spark: SparkSession, data_dir: str, item: str = DEFAULT_ITEM) -> DataFrame:
    return item_by_month_of(_clean(spark, data_dir), item)


def food_item_by_time_of_sale(spark: SparkSession, data_dir: str, item: str = DEFAULT_ITEM) -> DataFrame:
    return item_by_time_of_sale_of(_clean(spark, data_dir), item)


def food_payment_by_time_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each payment type spreads over the times of day, after payment gaps are filled."""
    return payment_by_time_of_sale_of(_clean(spark, data_dir))


def food_bulk_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulk_item_of(_clean(spark, data_dir))


def food_items_for_recipient(spark: SparkSession, data_dir: str, recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    return items_for_recipient_of(_clean(spark, data_dir), recipient)


def food_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations_of(_clean(spark, data_dir))


def food_item_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of the transaction amount per day and item type: (date, item_type, mean, n)."""
    trend = mean_series(_clean(spark, data_dir), ["date", "item_type"], "transaction_amount")
    return trend.orderBy("date", "item_type")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, over tables named as in a data folder
# ---------------------------------------------------------------------------------------------

# The cleaned food log: payment gaps filled with the mode (ties: smallest), dates read as M-d-yyyy.
FOOD_CLEAN_CTE = """
payment_mode AS (
  SELECT transaction_type AS m FROM food_transactions WHERE transaction_type IS NOT NULL
  GROUP BY transaction_type ORDER BY count(*) DESC, transaction_type LIMIT 1
),
food_dates AS (
  SELECT *, CAST(strptime(replace(date, '/', '-'), '%m-%d-%Y') AS DATE) AS parsed FROM food_transactions
),
food AS (
  SELECT order_id, parsed AS date, item_name, item_type, item_price, quantity, transaction_amount,
         coalesce(transaction_type, (SELECT m FROM payment_mode)) AS transaction_type,
         received_by, time_of_sale, CAST(month(parsed) AS INT) AS month
  FROM food_dates
)
"""

FOOD_CLEAN_SQL = "WITH " + FOOD_CLEAN_CTE + "SELECT * FROM food"

FOOD_AMOUNT_TREND_SQL = ("WITH " + FOOD_CLEAN_CTE + """
SELECT date, avg(transaction_amount) AS mean, count(transaction_amount) AS n
FROM food GROUP BY date ORDER BY date
""")

FOOD_SHARES_SQL_TEMPLATE = "WITH " + FOOD_CLEAN_CTE + """,
counts AS (SELECT {column} AS value, count(*) AS n FROM food WHERE {column} IS NOT NULL GROUP BY {column}),
total AS (SELECT sum(n) AS t FROM counts)
SELECT value, n, CAST((2000 * n + t) // (2 * t) AS DOUBLE) / 10 AS pct
FROM counts, total ORDER BY n DESC, value
"""
FOOD_ITEM_SHARES_SQL = FOOD_SHARES_SQL_TEMPLATE.format(column="item_name")
FOOD_ITEM_TYPE_SHARES_SQL = FOOD_SHARES_SQL_TEMPLATE.format(column="item_type")
FOOD_PAYMENT_SHARES_SQL = FOOD_SHARES_SQL_TEMPLATE.format(column="transaction_type")
FOOD_RECIPIENT_SHARES_SQL = FOOD_SHARES_SQL_TEMPLATE.format(column="received_by")
FOOD_TIME_OF_SALE_SHARES_SQL = FOOD_SHARES_SQL_TEMPLATE.format(column="time_of_sale")

FOOD_PAYMENT_BY_TIME_OF_SALE_SQL = "WITH " + FOOD_CLEAN_CTE + """,
both_present AS (SELECT transaction_type, time_of_sale FROM food
                 WHERE transaction_type IS NOT NULL AND time_of_sale IS NOT NULL),
grid AS (SELECT t.transaction_type, s.time_of_sale
         FROM (SELECT DISTINCT transaction_type FROM both_present) t,
              (SELECT DISTINCT time_of_sale FROM both_present) s),
counts AS (SELECT transaction_type, time_of_sale, count(*) AS n FROM both_present
           GROUP BY transaction_type, time_of_sale),
filled AS (SELECT g.transaction_type, g.time_of_sale, coalesce(c.n, 0) AS n
           FROM grid g LEFT JOIN counts c USING (transaction_type, time_of_sale))
SELECT transaction_type, time_of_sale, n,
       n * 100.0 / sum(n) OVER (PARTITION BY transaction_type) AS pct
FROM filled ORDER BY transaction_type, time_of_sale
"""

FOOD_PRICIEST_ITEM_SQL = "WITH " + FOOD_CLEAN_CTE + """,
prices AS (SELECT item_name, max(item_price) AS max_price FROM food GROUP BY item_name),
top AS (SELECT item_name FROM prices ORDER BY max_price DESC, item_name LIMIT 1)
SELECT item_name, max_price, item_name = (SELECT item_name FROM top) AS is_top FROM prices
"""

FOOD_BULK_ITEM_SQL = "WITH " + FOOD_CLEAN_CTE + """,
totals AS (SELECT item_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity FROM food GROUP BY item_name),
top AS (SELECT item_name FROM totals ORDER BY quantity DESC, item_name LIMIT 1)
SELECT item_name, quantity, item_name = (SELECT item_name FROM top) AS is_top FROM totals
"""

FOOD_ITEM_BY_MONTH_SQL = "WITH " + FOOD_CLEAN_CTE + """,
counts AS (SELECT month, count(*) AS n FROM food WHERE item_name = 'Iced tea' GROUP BY month),
top AS (SELECT month FROM counts ORDER BY n DESC, month LIMIT 1)
SELECT month, n, month = (SELECT month FROM top) AS is_top FROM counts ORDER BY month
"""

FOOD_ITEM_BY_TIME_OF_SALE_SQL = "WITH " + FOOD_CLEAN_CTE + """
SELECT time_of_sale AS value, count(*) AS n FROM food
WHERE item_name = 'Iced tea' AND time_of_sale IS NOT NULL
GROUP BY time_of_sale ORDER BY n DESC, value
"""

FOOD_ITEMS_FOR_RECIPIENT_SQL = "WITH " + FOOD_CLEAN_CTE + """
SELECT item_name AS value, count(*) AS n FROM food
WHERE received_by = 'Mr.' AND item_name IS NOT NULL
GROUP BY item_name ORDER BY n DESC, value
"""

FOOD_DUPLICATE_COUNT_SQL = """
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_transactions)) AS BIGINT) AS duplicates
FROM food_transactions
"""

RAW_FOOD_COLUMNS = ["order_id", "date", "item_name", "item_type", "item_price", "quantity",
                    "transaction_amount", "transaction_type", "received_by", "time_of_sale"]

FOOD_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct FROM food_transactions"
    for c in RAW_FOOD_COLUMNS)

FOOD_DESCRIBE_NUMERIC_SQL = "WITH " + FOOD_CLEAN_CTE + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM food"
    for c in NUMERIC_COLUMNS)

FOOD_DESCRIBE_CATEGORICAL_SQL = "WITH " + FOOD_CLEAN_CTE + ", " + ", ".join(
    f"""c_{c} AS (SELECT {c} AS value, count(*) AS n FROM food WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c in TEXT_COLUMNS) + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(sum(n) AS BIGINT) AS count, count(*) AS unique,
        arg_min(value, (-n, value)) AS top, max(n) AS freq FROM c_{c}"""
    for c in TEXT_COLUMNS)

FOOD_CORRELATIONS_SQL = "WITH " + FOOD_CLEAN_CTE + " " + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
        CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
             THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))))
        END AS r FROM food"""
    for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)

FOOD_SCHEMA_PROFILE_SQL = "WITH " + FOOD_CLEAN_CTE + " " + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INT) AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null FROM food"
    for i, (c, t) in enumerate(zip(CLEAN_COLUMNS, ["bigint", "date", "string", "string", "bigint", "bigint",
                                                   "bigint", "string", "string", "string", "int"])))

FOOD_DESCRIBE_DATE_SQL = "WITH " + FOOD_CLEAN_CTE + """,
s AS (SELECT epoch(CAST(date AS TIMESTAMP)) AS t FROM food WHERE date IS NOT NULL)
SELECT count(t) AS count,
       make_timestamp(CAST(round(avg(t)) * 1000000 AS BIGINT)) AS mean,
       make_timestamp(CAST(min(t) * 1000000 AS BIGINT)) AS min,
       make_timestamp(CAST(round(quantile_cont(t, 0.25)) * 1000000 AS BIGINT)) AS q25,
       make_timestamp(CAST(round(quantile_cont(t, 0.5)) * 1000000 AS BIGINT)) AS q50,
       make_timestamp(CAST(round(quantile_cont(t, 0.75)) * 1000000 AS BIGINT)) AS q75,
       make_timestamp(CAST(max(t) * 1000000 AS BIGINT)) AS max
FROM s
"""

FOOD_MISSING_MAP_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY order_id) AS rn, count(*) OVER () AS total FROM food_transactions
),
banded AS (SELECT *, CAST(((rn - 1) * 100) // total + 1 AS INT) AS band FROM numbered)
""" + " UNION ALL ".join(
    f"SELECT band, '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_fraction "
    f"FROM banded GROUP BY band" for c in RAW_FOOD_COLUMNS)

FOOD_ITEM_TYPE_TREND_SQL = "WITH " + FOOD_CLEAN_CTE + """
SELECT date, item_type, avg(transaction_amount) AS mean, count(transaction_amount) AS n FROM food
WHERE date IS NOT NULL AND item_type IS NOT NULL GROUP BY date, item_type ORDER BY date, item_type
"""
