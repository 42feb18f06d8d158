"""Clinical-trial registry analyses: study counts, types, conditions, sponsors and status calendars.

Each analysis is a function of DataFrames; each job of the same name without the ``_of`` suffix
reads the tables it needs from a data folder and runs it. Text compares exactly everywhere: case,
blanks and spelling variants are kept, so that the status tabulation can expose them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import MONTH_LABELS, month_spine, month_text, read_date_cast, valid_month_numbers, year_text
from tablewise.functions.text import scrub
from tablewise.operators.clean import non_blank
from tablewise.operators.profile import schema_profile
from tablewise.operators.relate import exclude_keys, sort_by_measure, spine_join, top_k
from tablewise.operators.summarize import value_shares
from tablewise.session import load_table
from tablewise.sources.delimited import PENALTY_FIELDS, parse_penalty_lines

# Status spellings each monthly report counts, matched exactly.
COMPLETED = ["COMPLETED", "Completed"]
RECRUITING = ["RECRUITING", "Recruiting"]
NOT_YET_RECRUITING = ["NOT_YET_RECRUITING", "Not_Yet_Recruiting"]
TERMINATED = ["TERMINATED", "Terminated"]

# A study-type value equal to its own header name is a header row, not data.
TYPE_HEADER_VALUE = "Type"


# ---------------------------------------------------------------------------------------------
# Analyses over DataFrames
# ---------------------------------------------------------------------------------------------

def study_count_of(trials: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct non-NULL study ids: (total_studies)."""
    return trials.agg(F.count_distinct(F.col(id_col)).alias("total_studies"))


def study_count_approx_of(trials: DataFrame, id_col: str = "id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct study ids: (approx_studies), within ``rsd`` typically."""
    return trials.agg(F.approx_count_distinct(F.col(id_col), rsd).cast("double").alias("approx_studies"))


def studies_by_type_of(trials: DataFrame, type_col: str = "study_type") -> DataFrame:
    """Rows per non-blank study type, commonest first: (type, frequency)."""
    kept = trials.where(non_blank(type_col) & (F.col(type_col) != F.lit(TYPE_HEADER_VALUE)))
    counts = kept.groupBy(F.col(type_col).alias("type")).agg(F.count(F.lit(1)).alias("frequency"))
    return sort_by_measure(counts, "frequency", "type")


def top_conditions_of(trials: DataFrame, k: int = 5, conditions_col: str = "conditions") -> DataFrame:
    """The k commonest whole condition strings: (conditions, frequency)."""
    counts = (trials.where(non_blank(conditions_col))
              .groupBy(F.col(conditions_col).alias("conditions")).agg(F.count(F.lit(1)).alias("frequency")))
    return top_k(counts, "frequency", "conditions", k)


def condition_pairs_of(trials: DataFrame, id_col: str = "id", conditions_col: str = "conditions") -> DataFrame:
    """Conditions that are studied together: (condition_a, condition_b, studies, studies_a, studies_b, lift).

    Conditions are the ``|``-separated parts, without outer blanks and in lower case; a study has those of all its rows. lift
    is how much more often the two meet than if they were independent. Studies with the same conditions are
    counted as one set first, so pairs are made once for each set and not for each study.
    """
    part = F.explode(F.split(conditions_col, "[|]"))
    parts = trials.select(F.col(id_col).alias("id"), part.alias("part")).select("id", F.lower(F.trim("part")).alias("part")).where("part <> ''")
    sets = parts.groupBy("id").agg(F.sort_array(F.collect_set("part")).alias("parts")).groupBy("parts").agg(F.count(F.lit(1)).alias("n"))
    total = sets.agg(F.sum("n")).scalar()
    single = sets.select(F.explode("parts").alias("part"), "n").groupBy("part").agg(F.sum("n").alias("studies"))
    later = F.slice("parts", F.col("at") + 2, F.size("parts"))
    pairs = (sets.select("parts", "n", F.posexplode("parts").alias("at", "condition_a")).select("condition_a", F.explode(later).alias("condition_b"), "n")
             .groupBy("condition_a", "condition_b").agg(F.sum("n").alias("studies")))
    known = pairs.join(single.toDF("condition_a", "studies_a"), "condition_a").join(single.toDF("condition_b", "studies_b"), "condition_b")
    lift = F.col("studies").cast("double") * total / (F.col("studies_a").cast("double") * F.col("studies_b"))
    return sort_by_measure(known.select("condition_a", "condition_b", "studies", "studies_a", "studies_b", lift.alias("lift")), "studies", ["condition_a", "condition_b"])


def penalties_by_parent_of(penalties: DataFrame) -> DataFrame:
    """Penalty money per parent company and offense group: (parent_company, offense_group, penalties, unreadable, amount, share).

    Equal records count once. An amount is plain digits after an optional ``$``; other text counts as unreadable. share is the
    group's part of the parent company's money.
    """
    money = F.regexp_replace("penalty_amount_adjusted_for_eliminating_multiple_counting", r"^[$]", "")
    amount = F.when(money.rlike(r"^[0-9]+([.][0-9]+)?\z"), money.cast("double"))
    totals = penalties.select(*PENALTY_FIELDS).distinct().groupBy("parent_company", "offense_group").agg(
        F.count(F.lit(1)).alias("penalties"), F.count_if(amount.isNull()).alias("unreadable"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"))
    whole = F.sum("amount").over(Window.partitionBy("parent_company"))
    shares = totals.withColumn("share", F.when(whole > 0, F.col("amount") / whole))
    return sort_by_measure(shares, "amount", ["parent_company", "offense_group"])


def sponsor_key(col: str = "sponsor"):
    """A sponsor's join key: commas and quotes deleted, NULL read as ''."""
    return scrub(F.coalesce(F.col(col), F.lit("")))


def sponsor_counts_of(trials: DataFrame, sponsor_col: str = "sponsor") -> DataFrame:
    """Trial rows per sponsor key: (sponsor, trials). Counting first removes the skew of big sponsors."""
    return trials.groupBy(sponsor_key(sponsor_col).alias("sponsor")).agg(F.count(F.lit(1)).alias("trials"))


def top_non_pharma_sponsors_of(trials: DataFrame, penalties: DataFrame, k: int = 10) -> DataFrame:
    """The k sponsors with most trial rows among those that are no penalty-table parent company."""
    counts = sponsor_counts_of(trials)
    parents = penalties.select(F.col("parent_company").alias("sponsor"))
    kept = exclude_keys(counts, parents, "sponsor")
    return top_k(kept.select("sponsor", F.col("trials").alias("total_trials")), "total_trials", "sponsor", k)


def sponsor_penalties_of(trials: DataFrame, penalties: DataFrame) -> DataFrame:
    """Per trial sponsor key: trial rows, penalty records of the matching parent company, is_pharma."""
    counts = sponsor_counts_of(trials)
    records = (penalties.groupBy(F.col("parent_company").alias("sponsor"))
               .agg(F.count(F.lit(1)).alias("penalty_records")))
    joined = counts.join(records, "sponsor", "left")
    n = F.coalesce(F.col("penalty_records"), F.lit(0)).cast("bigint")
    return joined.select("sponsor", "trials", n.alias("penalty_records"), (n > 0).alias("is_pharma"))


def monthly_status_counts_of(trials: DataFrame, statuses: Sequence[str], year: str = "2023",
                             status_col: str = "status", date_col: str = "completion_date") -> DataFrame:
    """Rows per completion month of ``year`` among rows with one of ``statuses``, all 12 months listed.

    The month is read from the text: characters 1-4 must equal the year and characters 6-7,
    left-padded with '0', name the month. Counts are aggregated down to at most 12 rows before
    they meet the calendar, so the join is trivially small.
    """
    month = month_text(date_col)
    counted = trials.where(F.col(status_col).isin(list(statuses)) & (year_text(date_col) == F.lit(year)))
    counts = (counted.select(month.alias("month_num")).where(F.col("month_num").isin(valid_month_numbers()))
              .groupBy("month_num").agg(F.count(F.lit(1)).alias("studies")))
    spine = month_spine(trials.sparkSession)
    return spine_join(spine, counts, "month_num", {"studies": 0}).orderBy("month_num")


def monthly_status_counts_cast_of(trials: DataFrame, statuses: Sequence[str], year: int = 2023,
                                  status_col: str = "status", date_col: str = "completion_date") -> DataFrame:
    """As ``monthly_status_counts_of`` but with the completion text read as a date.

    A year alone reads as 1 January, so it counts in January; text that is no date counts nowhere.
    """
    d = read_date_cast(date_col)
    counted = trials.where(F.col(status_col).isin(list(statuses)) & (F.year(d) == F.lit(year)))
    counts = (counted.select(F.lpad(F.month(d).cast("string"), 2, "0").alias("month_num"))
              .groupBy("month_num").agg(F.count(F.lit(1)).alias("studies")))
    spine = month_spine(trials.sparkSession)
    return spine_join(spine, counts, "month_num", {"studies": 0}).orderBy("month_num")


def status_calendar_of(trials: DataFrame, status_col: str = "status", date_col: str = "completion_date") -> DataFrame:
    """Rows per (raw status, completion year, completion month) over all years, in one pass."""
    y, m = year_text(date_col), month_text(date_col)
    valid = (F.col(status_col).isNotNull() & F.col(date_col).isNotNull()
             & y.rlike("^[0-9]{4}$") & m.isin(valid_month_numbers()))
    return (trials.where(valid)
            .groupBy(F.col(status_col).alias("status"), y.alias("year"), m.alias("month_num"))
            .agg(F.count(F.lit(1)).alias("studies")))


def status_values_of(trials: DataFrame, status_col: str = "status") -> DataFrame:
    """Raw status values with counts and shares, commonest first: (value, n, pct)."""
    return sort_by_measure(value_shares(trials, status_col), "n", "value")


def running_studies_of(trials: DataFrame, id_col: str = "id", start_col: str = "start_date", end_col: str = "completion_date") -> DataFrame:
    """Studies under way in each month, both ends included: (month, running, starting, ending).

    A study runs from the earliest start to the latest completion that its rows name. Only starts and ends are counted,
    never the months between: the running sum over at most one row a month gives the rest, however long studies last.
    """
    def number(date_col: str):
        named = F.col(date_col).rlike("^[0-9]{4}-(0[1-9]|1[0-2])")
        return F.when(named, F.substring(date_col, 1, 4).cast("int") * 12 + F.substring(date_col, 6, 2).cast("int") - 1)

    studies = trials.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(number(start_col)).alias("first"), F.max(number(end_col)).alias("last"))
    ends = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("stops")),
                   F.struct(F.col("last").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("stops")))
    months = (studies.where("first <= last").select(F.inline(ends)).groupBy("at")
              .agg(F.sum("starts").alias("starting"), F.sum("stops").alias("ending")))
    order = Window.orderBy("at")
    months = months.select("at", "starting", "ending", F.sum(F.col("starting") - F.col("ending")).over(order).alias("staying"),
                           F.lead("at").over(order).alias("next"))
    # Months in which nothing starts or ends, but studies go on, follow the month before them.
    until = F.when(F.col("staying") > 0, F.col("next") - 1).otherwise(F.col("at"))
    months = months.select("*", F.explode(F.sequence("at", until)).alias("month"))
    own = F.col("month") == F.col("at")
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return months.select(name.alias("month"), (F.col("staying") + F.when(own, F.col("ending")).otherwise(0)).alias("running"),
                         F.when(own, F.col("starting")).otherwise(0).alias("starting"), F.when(own, F.col("ending")).otherwise(0).alias("ending")).orderBy("month")


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trials")


def _penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_penalty_lines(load_table(spark, data_dir, "penalty_lines"))


def trials_study_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct studies in the registry."""
    return study_count_of(_trials(spark, data_dir))


def trials_study_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast estimate of the number of distinct studies, within about 1% (at most 5%)."""
    return study_count_approx_of(_trials(spark, data_dir))


def trials_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank study type with its number of registry rows, commonest first."""
    return studies_by_type_of(_trials(spark, data_dir))


def trials_top_conditions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five commonest whole condition strings."""
    return top_conditions_of(_trials(spark, data_dir), k)


def trials_condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which conditions are studied together, how often, and how much more often than chance."""
    return condition_pairs_of(_trials(spark, data_dir))


def penalties_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who paid most in penalties, and for which kinds of offenses."""
    return penalties_by_parent_of(_penalties(spark, data_dir))


def trials_top_non_pharma_sponsors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten biggest sponsors that are not a parent company in the penalty tracker."""
    return top_non_pharma_sponsors_of(_trials(spark, data_dir), _penalties(spark, data_dir), k)


def trials_sponsor_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sponsor's trial rows and the penalty records of the parent company it matches."""
    return sponsor_penalties_of(_trials(spark, data_dir), _penalties(spark, data_dir))


def trials_completed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed studies per completion month of 2023, zeros included."""
    return monthly_status_counts_of(_trials(spark, data_dir), COMPLETED)


def trials_recruiting_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recruiting studies per completion month of 2023, zeros included."""
    return monthly_status_counts_of(_trials(spark, data_dir), RECRUITING)


def trials_not_yet_recruiting_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies not yet recruiting per completion month of 2023, zeros included."""
    return monthly_status_counts_of(_trials(spark, data_dir), NOT_YET_RECRUITING)


def trials_terminated_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminated studies per completion month of 2023, zeros included."""
    return monthly_status_counts_of(_trials(spark, data_dir), TERMINATED)


def trials_completed_by_month_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed studies per month of 2023 with completion text read as a date."""
    return monthly_status_counts_cast_of(_trials(spark, data_dir), COMPLETED)


def trials_running_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies under way, starting and ending in every month."""
    return running_studies_of(_trials(spark, data_dir))


def trials_status_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw status, completion year and month, over all years."""
    return status_calendar_of(_trials(spark, data_dir))


def trials_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status values with counts and shares."""
    return status_values_of(_trials(spark, data_dir))


def trials_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and present-value count of every registry column."""
    return schema_profile(_trials(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, over tables named as in a data folder
# ---------------------------------------------------------------------------------------------

# The twelve-row calendar as a VALUES list.
MONTHS_VALUES_SQL = ", ".join(f"('{i + 1:02d}', '{label}')" for i, label in enumerate(MONTH_LABELS))

STUDY_COUNT_SQL = "SELECT count(DISTINCT id) AS total_studies FROM trials"

STUDIES_BY_TYPE_SQL = """
SELECT study_type AS type, count(*) AS frequency
FROM trials
WHERE study_type IS NOT NULL AND study_type <> '' AND study_type <> 'Type'
GROUP BY study_type
ORDER BY frequency DESC, type
"""

TOP_CONDITIONS_SQL = """
SELECT conditions, count(*) AS frequency
FROM trials
WHERE conditions IS NOT NULL AND conditions <> ''
GROUP BY conditions
ORDER BY frequency DESC, conditions
LIMIT 5
"""

MONTHLY_STATUS_SQL_TEMPLATE = """
WITH months(month_num, month_name) AS (VALUES {months}),
counts AS (
  SELECT lpad(substring(completion_date, 6, 2), 2, '0') AS month_num, count(*) AS studies
  FROM trials
  WHERE status IN ({statuses}) AND substring(completion_date, 1, 4) = '2023'
  GROUP BY 1
)
SELECT m.month_num, m.month_name, CAST(coalesce(c.studies, 0) AS BIGINT) AS studies
FROM months m LEFT JOIN counts c USING (month_num)
ORDER BY m.month_num
"""
COMPLETED_BY_MONTH_SQL = MONTHLY_STATUS_SQL_TEMPLATE.format(months=MONTHS_VALUES_SQL, statuses="'COMPLETED', 'Completed'")
RECRUITING_BY_MONTH_SQL = MONTHLY_STATUS_SQL_TEMPLATE.format(months=MONTHS_VALUES_SQL, statuses="'RECRUITING', 'Recruiting'")
NOT_YET_RECRUITING_BY_MONTH_SQL = MONTHLY_STATUS_SQL_TEMPLATE.format(
    months=MONTHS_VALUES_SQL, statuses="'NOT_YET_RECRUITING', 'Not_Yet_Recruiting'")
TERMINATED_BY_MONTH_SQL = MONTHLY_STATUS_SQL_TEMPLATE.format(months=MONTHS_VALUES_SQL, statuses="'TERMINATED', 'Terminated'")

# A completion text read as a date: yyyy, yyyy-M or yyyy-M-d (trailing ' ...' or 'T...' allowed).
COMPLETED_BY_MONTH_CAST_SQL = """
WITH months(month_num, month_name) AS (VALUES {months}),
parts AS (
  SELECT regexp_extract(trim(completion_date), '^([0-9]{{4}})(?:-([0-9]{{1,2}})(?:-([0-9]{{1,2}})(?:[ T].*)?)?)?$', ['y', 'm', 'd']) AS p
  FROM trials
  WHERE status IN ('COMPLETED', 'Completed')
),
dates AS (
  SELECT try_cast(make_date(CAST(p.y AS INT), CAST(coalesce(nullif(p.m, ''), '1') AS INT),
                            CAST(coalesce(nullif(p.d, ''), '1') AS INT)) AS DATE) AS d
  FROM parts WHERE p.y <> ''
    AND CAST(coalesce(nullif(p.m, ''), '1') AS INT) BETWEEN 1 AND 12
    AND CAST(coalesce(nullif(p.d, ''), '1') AS INT) BETWEEN 1 AND 31
),
counts AS (
  SELECT lpad(CAST(month(d) AS VARCHAR), 2, '0') AS month_num, count(*) AS studies
  FROM dates WHERE year(d) = 2023 GROUP BY 1
)
SELECT m.month_num, m.month_name, CAST(coalesce(c.studies, 0) AS BIGINT) AS studies
FROM months m LEFT JOIN counts c USING (month_num)
ORDER BY m.month_num
""".format(months=MONTHS_VALUES_SQL)

STATUS_CALENDAR_SQL = """
SELECT status, substring(completion_date, 1, 4) AS year,
       lpad(substring(completion_date, 6, 2), 2, '0') AS month_num, count(*) AS studies
FROM trials
WHERE status IS NOT NULL AND completion_date IS NOT NULL
  AND regexp_full_match(substring(completion_date, 1, 4), '[0-9]{4}')
  AND lpad(substring(completion_date, 6, 2), 2, '0') IN
      ('01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')
GROUP BY 1, 2, 3
"""

STATUS_VALUES_SQL = """
WITH counts AS (SELECT status AS value, count(*) AS n FROM trials WHERE status IS NOT NULL GROUP BY status),
total AS (SELECT sum(n) AS t FROM counts)
SELECT value, n, CAST((2000 * n + t) // (2 * t) AS DOUBLE) / 10 AS pct
FROM counts, total
ORDER BY n DESC, value
"""

# Parent companies of the well-formed penalty records (header dropped, quotes honoured, scrubbed).
PENALTY_PARENTS_CTE = """
penalty_headers AS (
  SELECT file_name, arg_min(line, line_no) AS header FROM penalty_lines GROUP BY file_name
),
penalty_fields AS (
  SELECT regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS f
  FROM penalty_lines l JOIN penalty_headers h USING (file_name)
  WHERE l.line <> h.header
    AND regexp_full_match(l.line, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')
),
parents AS (
  SELECT replace(replace(f[2], ',', ''), '"', '') AS parent_company FROM penalty_fields WHERE len(f) = 34
)
"""

TOP_NON_PHARMA_SPONSORS_SQL = """
WITH """ + PENALTY_PARENTS_CTE + """,
keys AS (SELECT replace(replace(coalesce(sponsor, ''), ',', ''), '"', '') AS sponsor FROM trials)
SELECT sponsor, count(*) AS total_trials
FROM keys
WHERE sponsor NOT IN (SELECT parent_company FROM parents)
GROUP BY sponsor
ORDER BY total_trials DESC, sponsor
LIMIT 10
"""

SPONSOR_PENALTIES_SQL = """
WITH """ + PENALTY_PARENTS_CTE + """,
keys AS (SELECT replace(replace(coalesce(sponsor, ''), ',', ''), '"', '') AS sponsor FROM trials),
counts AS (SELECT sponsor, count(*) AS trials FROM keys GROUP BY sponsor),
records AS (SELECT parent_company AS sponsor, count(*) AS penalty_records FROM parents GROUP BY 1)
SELECT c.sponsor, c.trials, CAST(coalesce(r.penalty_records, 0) AS BIGINT) AS penalty_records,
       coalesce(r.penalty_records, 0) > 0 AS is_pharma
FROM counts c LEFT JOIN records r USING (sponsor)
"""

CONDITION_PAIRS_SQL = """
WITH parts AS (
  SELECT DISTINCT id, lower(trim(unnest(string_split(conditions, '|')), ' ')) AS part FROM trials
),
held AS (SELECT * FROM parts WHERE part <> ''),
single AS (SELECT part, count(*) AS n FROM held GROUP BY part),
pairs AS (SELECT a.part AS a, b.part AS b, count(*) AS n FROM held a JOIN held b ON a.id = b.id AND a.part < b.part GROUP BY ALL)
SELECT a AS condition_a, b AS condition_b, pairs.n AS studies, x.n AS studies_a, y.n AS studies_b,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT id) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN single x ON x.part = a JOIN single y ON y.part = b
ORDER BY studies DESC, condition_a, condition_b
"""

PENALTIES_BY_PARENT_SQL = "WITH " + PENALTY_PARENTS_CTE + """,
records AS (SELECT DISTINCT list_transform(f, lambda x: replace(replace(x, ',', ''), '"', '')) AS f FROM penalty_fields WHERE len(f) = 34),
priced AS (
  SELECT f[2] AS parent_company, f[8] AS offense_group,
         CASE WHEN regexp_full_match(f[5], '[$]?[0-9]+([.][0-9]+)?') THEN CAST(ltrim(f[5], '$') AS DOUBLE) END AS amount FROM records
),
totals AS (
  SELECT parent_company, offense_group, count(*) AS penalties, count(*) - count(amount) AS unreadable, coalesce(sum(amount), 0.0) AS amount
  FROM priced GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY parent_company), 0) AS share FROM totals
ORDER BY amount DESC, parent_company, offense_group
"""

RUNNING_BY_MONTH_SQL = """
WITH named AS (
  SELECT id, CASE WHEN regexp_matches(start_date, '^[0-9]{4}-(0[1-9]|1[0-2])') THEN substring(start_date, 1, 7) END AS s,
         CASE WHEN regexp_matches(completion_date, '^[0-9]{4}-(0[1-9]|1[0-2])') THEN substring(completion_date, 1, 7) END AS e
  FROM trials WHERE id IS NOT NULL
),
studies AS (SELECT id, min(s) AS s, max(e) AS e FROM named GROUP BY id HAVING min(s) <= max(e)),
running AS (
  SELECT s, e, strftime(unnest(generate_series(CAST(s || '-01' AS TIMESTAMP), CAST(e || '-01' AS TIMESTAMP), INTERVAL 1 MONTH)), '%Y-%m') AS month
  FROM studies
)
SELECT month, count(*) AS running, count(*) FILTER (WHERE month = s) AS starting, count(*) FILTER (WHERE month = e) AS ending
FROM running GROUP BY month ORDER BY month
"""
