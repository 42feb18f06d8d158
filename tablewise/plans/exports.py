"""Ingest of the raw registry exports and the penalty tracker, and first looks at raw tables.

Raw exports arrive as lines (file_name, line_no, line) or as zip archives. These jobs parse them into
registry and penalty tables, save and copy those tables in the catalog, merge yearly exports into one
current record per study, and report the shape, the token widths and the first lines of raw files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.dates import MONTH_LABELS, month_text, year_text
from tablewise.operators.profile import profile_tables
from tablewise.operators.relate import first_rows_per_group
from tablewise.plans.registry import COMPLETED, NOT_YET_RECRUITING, RECRUITING, TERMINATED
from tablewise.session import load_table, source_token
from tablewise.sources.archives import archive_lines
from tablewise.sources.catalog import copy_table, list_databases, list_tables, save_table
from tablewise.sources.delimited import (
    PENALTY_FIELDS,
    REGISTRY_FIELDS,
    REGISTRY_HEADER,
    parse_penalty_lines,
    parse_registry_lines,
    parse_registry_lines_ragged,
    registry_body_text,
    registry_width_profile,
    rejected_registry_lines,
)

RAW_TABLES = ["trials", "trial_lines", "trial_archives", "penalty_lines", "food_transactions", "store_orders"]
REGISTRY_TABLE = "registry_trials"
PENALTY_TABLE = "pharma_penalties"
QUARANTINE_TABLE = "registry_quarantine"
REPORTS = {"completed": COMPLETED, "recruiting": RECRUITING, "not_yet_recruiting": NOT_YET_RECRUITING, "terminated": TERMINATED}
MERGED_COLUMNS = ["id", *REGISTRY_FIELDS[1:], "export_year", "file_name", "line_no"]


# ---------------------------------------------------------------------------------------------
# Analyses over DataFrames
# ---------------------------------------------------------------------------------------------

def export_year(file_name_col: str = "file_name"):
    """The four characters after 'exports/' in a file name, as an integer."""
    name = F.col(file_name_col)
    return F.substring(name, F.instr(name, "exports/") + F.lit(8), 4).try_cast("int")


def latest_records_of(records: DataFrame) -> DataFrame:
    """One row per study id: the record of the latest export year, then greatest file name and line.

    ``records`` has the registry fields plus file_name and line_no, optionally export_year. A
    ``max_by`` aggregate keeps one winner per id; it combines partially on the map side, so an id
    repeated across many exports costs one row per task before the shuffle.
    """
    if "export_year" not in records.columns:
        records = records.withColumn("export_year", export_year())
    rank = F.struct("export_year", "file_name", "line_no")
    rest = [c for c in MERGED_COLUMNS if c != "id"]
    best = records.groupBy("id").agg(F.max_by(F.struct(*rest), rank).alias("__best"))
    return best.select("id", *[F.col(f"__best.{c}").alias(c) for c in rest])


def upsert_latest(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge new export records into the current registry table ``table`` and return it.

    New ids are inserted and known ids replaced by later records; nothing is deleted. The merge of
    the stored table with the new records under the same rule as ``latest_records_of`` gives the
    same rows as merging all input at once, and repeating it with the same input changes nothing.
    The result is written to a new folder before the table name moves to it.
    """
    merged_input = incoming if "export_year" in incoming.columns else incoming.withColumn("export_year", export_year())
    merged_input = merged_input.select(*MERGED_COLUMNS)
    if spark.catalog.tableExists(table):
        merged_input = spark.table(table).select(*MERGED_COLUMNS).unionByName(merged_input)
    return save_table(latest_records_of(merged_input), table)


def quarantine_of(lines: DataFrame) -> DataFrame:
    """Rejected export lines with ``lost``: whether the line names a study that no accepted record has.

    Only the ids of rejected lines are looked up among the records, so the large side is read for one column.
    """
    rejected = rejected_registry_lines(lines)
    named = rejected.where(F.col("id") != "").select("id").distinct()
    lost = named.join(parse_registry_lines(lines).select("id"), "id", "left_anti").withColumn("lost", F.lit(True))
    return rejected.join(lost, "id", "left").select("file_name", "line_no", "line", "fields", "reason", "id", F.coalesce("lost", F.lit(False)).alias("lost"))


def monthly_reports_of(records: DataFrame, statuses: Mapping[str, Sequence[str]] = REPORTS, years: Sequence[int] | None = None) -> DataFrame:
    """Records per export year, report and completion month of that same year, every month listed.

    ``statuses`` gives each report's spellings, matched exactly; ``years`` limits the export years. One pass counts all
    reports; the calendar is only joined to the counts.
    """
    records = records.withColumn("export_year", export_year()).where(F.col("export_year").isNotNull())
    if years is not None:
        records = records.where(F.col("export_year").isin(list(years)))
    reports = F.array(*[F.struct(F.lit(name).alias("report"), F.col("status").isin(list(spelled)).alias("listed")) for name, spelled in statuses.items()])
    in_year = year_text("completion") == F.format_string("%04d", "export_year")
    counts = (records.where(in_year).select("export_year", month_text("completion").alias("month_num"), F.inline(reports)).where("listed")
              .groupBy("export_year", "report", "month_num").agg(F.count(F.lit(1)).alias("studies")))
    months = F.array(*[F.struct(F.lit(f"{i + 1:02d}").alias("month_num"), F.lit(label).alias("month_name")) for i, label in enumerate(MONTH_LABELS)])
    calendar = (records.select("export_year").distinct().withColumn("report", F.explode(F.array(*map(F.lit, statuses))))
                .select("export_year", "report", F.inline(months)))
    return (calendar.join(counts, ["export_year", "report", "month_num"], "left")
            .select("export_year", "report", "month_num", "month_name", F.coalesce("studies", F.lit(0)).cast("bigint").alias("studies")))


def raw_file_preview_of(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n first lines (smallest line_no) of every file: (file_name, line_no, line)."""
    first = first_rows_per_group(lines.select("file_name", "line_no", "line"), "file_name", "line_no", n)
    return first.orderBy("file_name", "line_no")


def table_shapes_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table: (table_name, rows, columns)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_changes_of(records: DataFrame) -> DataFrame:
    """What each yearly export changed against the one before: (export_year, id, field, change, old_value, new_value).

    A study only in the later export is ``new``, one only in the earlier is ``gone``; in both, every field whose value differs
    is ``changed``. Exports join lists differently, so spaces and ``|`` do not count. Each record goes once to its own year and
    once to the next, where one grouping puts both states of a study side by side; the exports are never joined.
    """
    fields = REGISTRY_FIELDS[1:]
    records = records.withColumn("export_year", export_year()).where(F.col("export_year").isNotNull())
    latest = (records.groupBy("export_year", "id").agg(F.max_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("record")))
    years = records.select("export_year").distinct()
    order = Window.orderBy("export_year")
    years = years.select("export_year", F.lag("export_year").over(order).alias("before"), F.lead("export_year").over(order).alias("after"))
    sides = F.array(F.struct(F.when(F.col("before").isNotNull(), F.col("export_year")).alias("year"), F.lit(True).alias("later")),
                    F.struct(F.col("after").alias("year"), F.lit(False).alias("later")))
    states = latest.join(years, "export_year").select("id", "record", F.inline(sides)).where("year IS NOT NULL")
    both = states.groupBy("year", "id").agg(F.max(F.when(~F.col("later"), F.col("record"))).alias("old"), F.max(F.when(F.col("later"), F.col("record"))).alias("new"))

    def difference(field, change, old, new):
        return F.struct(F.lit(field).alias("field"), F.lit(change).alias("change"), old.alias("old_value"), new.alias("new_value"))

    none = F.lit(None).cast("string")
    differences = F.array(*[difference(f, "changed", F.col(f"old.{f}"), F.col(f"new.{f}")) for f in fields])
    plain = lambda value: F.translate(value, "| ", "")
    changed = F.filter(differences, lambda d: ~plain(d["old_value"]).eqNullSafe(plain(d["new_value"])))
    found = (F.when(F.col("old").isNull(), F.array(difference("id", "new", none, F.col("id"))))
             .when(F.col("new").isNull(), F.array(difference("id", "gone", F.col("id"), none))).otherwise(changed))
    return both.select(F.col("year").alias("export_year"), "id", F.inline(found))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trial_lines")


def trials_ingest(spark: SparkSession, data_dir: str, table: str = REGISTRY_TABLE) -> DataFrame:
    """Parse raw registry export lines into records and save them as a table, replacing an earlier one."""
    return save_table(parse_registry_lines(_lines(spark, data_dir)), table)


def trials_quarantine(spark: SparkSession, data_dir: str, table: str = QUARANTINE_TABLE) -> DataFrame:
    """Save the lines that ingest drops as a table of their own, replacing an earlier one, to be mended or asked about."""
    return save_table(quarantine_of(_lines(spark, data_dir)), table)


def trials_reports_by_export_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four monthly status reports for every yearly export, each counted in its own year."""
    return monthly_reports_of(parse_registry_lines(_lines(spark, data_dir)))


def trials_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, gone and changed studies of every yearly registry export."""
    return export_changes_of(parse_registry_lines(_lines(spark, data_dir)))


def trials_ingest_ragged(spark: SparkSession, data_dir: str, min_tokens: int = 11) -> DataFrame:
    """Parse registry lines keeping lines with at least ``min_tokens`` tokens, missing fields NULL."""
    return parse_registry_lines_ragged(_lines(spark, data_dir), min_tokens)


def trial_lines_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per export file and token count, with header counts and the width verdict."""
    return registry_width_profile(_lines(spark, data_dir))


def trials_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw registry line texts other than header lines."""
    return registry_body_text(_lines(spark, data_dir)).agg(F.count_distinct("text").alias("total_lines"))


def raw_file_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n lines of every raw export and tracker file, in file order."""
    lines = _lines(spark, data_dir).select("file_name", "line_no", "line").unionByName(
        load_table(spark, data_dir, "penalty_lines").select("file_name", "line_no", "line"))
    return raw_file_preview_of(lines, n)


def penalties_ingest(spark: SparkSession, data_dir: str, table: str = PENALTY_TABLE) -> DataFrame:
    """Parse the quoted penalty tracker into 34-field records and save them as a table."""
    return save_table(parse_penalty_lines(load_table(spark, data_dir, "penalty_lines")), table)


def trials_table_copy(spark: SparkSession, data_dir: str, table: str = "trials_2023",
                      database: str = "registry") -> DataFrame:
    """Save the ingested registry as ``table``, copy it into ``database`` and read the copy back."""
    save_table(parse_registry_lines(_lines(spark, data_dir)), table)
    copy_table(spark, table, database)
    if database not in list_databases(spark) or table not in list_tables(spark, database):
        raise RuntimeError(f"copy of {table} is not listed in database {database}")
    return spark.table(f"{database}.{table}")


def trials_export_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the registry exports of all years into one current record per study id (an upsert).

    Without a table name, each data folder has one registry table, which later runs update.
    """
    name = table or f"registry_current_{source_token(data_dir)}"
    return upsert_latest(spark, parse_registry_lines(_lines(spark, data_dir)), name)


def registry_year_counts_of(merged: DataFrame) -> DataFrame:
    """Current records per export year and status: (export_year, status, studies)."""
    return merged.groupBy("export_year", "status").agg(F.count(F.lit(1)).alias("studies"))


def trials_registry_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """After merging all exports into one record per study, count records per export year and status.

    Shows from which year's export each study's current record comes, and in which status.
    """
    merged = latest_records_of(parse_registry_lines(_lines(spark, data_dir)))
    return registry_year_counts_of(merged).orderBy("export_year", "status")


def trials_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every member of the zipped registry exports."""
    return archive_lines(load_table(spark, data_dir, "trial_archives"))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of every raw table."""
    return table_shapes_of({name: load_table(spark, data_dir, name) for name in RAW_TABLES})


def tables_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every column of every raw table: the first look at data that nobody has described."""
    return profile_tables({name: load_table(spark, data_dir, name) for name in RAW_TABLES})


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, over tables named as in a data folder
# ---------------------------------------------------------------------------------------------

# Registry lines without one trailing carriage return, split by their file's delimiter, with the
# file's header (its smallest line_no) and its scrubbed header names.
REGISTRY_LINES_CTE = """
texts AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text,
         CASE WHEN suffix(file_name, '.tsv') THEN chr(9) ELSE '|' END AS delim
  FROM trial_lines
),
headers AS (
  SELECT file_name, arg_min(text, line_no) AS header, any_value(delim) AS delim FROM texts GROUP BY file_name
),
names AS (
  SELECT file_name, header,
         list_transform(string_split(header, delim), lambda x: replace(replace(x, ',', ''), '"', '')) AS names
  FROM headers
),
body AS (
  SELECT t.file_name, t.line_no, t.text, string_split(t.text, t.delim) AS tok, n.names, n.header
  FROM texts t JOIN names n USING (file_name)
)
"""


def _registry_field_sql(header: str, field: str) -> str:
    return f"replace(replace(tok[list_position(names, '{header}')], ',', ''), '\"', '') AS {field}"


REGISTRY_FIELDS_SQL = ",\n       ".join(_registry_field_sql(h, f) for h, f in zip(REGISTRY_HEADER, REGISTRY_FIELDS))

INGEST_SQL = ("WITH " + REGISTRY_LINES_CTE + "SELECT file_name, line_no,\n       " + REGISTRY_FIELDS_SQL
              + "\nFROM body WHERE text <> header AND len(tok) = 14")

INGEST_RAGGED_SQL = ("WITH " + REGISTRY_LINES_CTE + "SELECT file_name, line_no, CAST(len(tok) AS INT) AS tokens,\n       "
                     + REGISTRY_FIELDS_SQL + "\nFROM body WHERE text <> header AND len(tok) >= 11")

QUARANTINE_SQL = ("WITH " + REGISTRY_LINES_CTE + """,
kept AS (SELECT replace(replace(tok[list_position(names, 'Id')], ',', ''), '"', '') AS id FROM body WHERE text <> header AND len(tok) = 14),
rejected AS (SELECT *, replace(replace(tok[list_position(names, 'Id')], ',', ''), '"', '') AS id FROM body WHERE text <> header AND len(tok) <> 14)
SELECT file_name, line_no, line, CAST(len(tok) AS INT) AS fields,
       CASE WHEN text = '' THEN 'blank' WHEN len(tok) < 14 THEN 'short' ELSE 'long' END AS reason, id,
       coalesce(id <> '' AND id NOT IN (SELECT id FROM kept WHERE id IS NOT NULL), false) AS lost
FROM rejected JOIN trial_lines USING (file_name, line_no)
""")

REPORTS_BY_EXPORT_YEAR_SQL = ("WITH " + REGISTRY_LINES_CTE + """,
records AS (SELECT file_name, """ + REGISTRY_FIELDS_SQL + """ FROM body WHERE text <> header AND len(tok) = 14),
dated AS (SELECT *, substring(file_name, strpos(file_name, 'exports/') + 8, 4) AS year FROM records),
spelled(report, status) AS (VALUES """ + ", ".join(f"('{name}', '{s}')" for name, spelled in REPORTS.items() for s in spelled) + """),
months(month_num, month_name) AS (VALUES """ + ", ".join(f"('{i + 1:02d}', '{m}')" for i, m in enumerate(MONTH_LABELS)) + """),
counts AS (SELECT year, report, lpad(substring(completion, 6, 2), 2, '0') AS month_num, count(*) AS n
           FROM dated JOIN spelled USING (status) WHERE substring(completion, 1, 4) = year GROUP BY ALL)
SELECT CAST(year AS INT) AS export_year, report, month_num, month_name, CAST(coalesce(n, 0) AS BIGINT) AS studies
FROM (SELECT DISTINCT year FROM dated) CROSS JOIN (SELECT DISTINCT report FROM spelled) CROSS JOIN months LEFT JOIN counts USING (year, report, month_num)
""")

WIDTH_PROFILE_SQL = ("WITH " + REGISTRY_LINES_CTE + """
SELECT file_name, CAST(len(tok) AS INT) AS fields, count(*) AS lines,
       count(*) FILTER (WHERE text = header) AS headers, len(tok) = 14 AS kept
FROM body GROUP BY file_name, len(tok)
""")

DISTINCT_LINES_SQL = "WITH " + REGISTRY_LINES_CTE + "SELECT count(DISTINCT text) AS total_lines FROM body WHERE text <> header"

EXPORT_MERGE_SQL = ("WITH " + REGISTRY_LINES_CTE + """,
records AS (
  SELECT file_name, line_no, """ + REGISTRY_FIELDS_SQL + """,
         CAST(substring(file_name, strpos(file_name, 'exports/') + 8, 4) AS INT) AS export_year
  FROM body WHERE text <> header AND len(tok) = 14
)
SELECT """ + ", ".join(MERGED_COLUMNS) + """
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_year DESC, file_name DESC, line_no DESC) AS rn
      FROM records)
WHERE rn = 1
""")

RAW_PREVIEW_SQL = """
SELECT file_name, line_no, line FROM (
  SELECT file_name, line_no, line, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn
  FROM (SELECT file_name, line_no, line FROM trial_lines UNION ALL SELECT file_name, line_no, line FROM penalty_lines)
) WHERE rn <= 5
ORDER BY file_name, line_no
"""

PENALTIES_INGEST_SQL = """
WITH penalty_headers AS (
  SELECT file_name, arg_min(line, line_no) AS header FROM penalty_lines GROUP BY file_name
),
penalty_fields AS (
  SELECT l.line_no, regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS f
  FROM penalty_lines l JOIN penalty_headers h USING (file_name)
  WHERE l.line <> h.header
    AND regexp_full_match(l.line, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')
)
SELECT line_no, """ + ", ".join(
    f"replace(replace(f[{i + 1}], ',', ''), '\"', '') AS {name}" for i, name in enumerate(PENALTY_FIELDS)) + """
FROM penalty_fields WHERE len(f) = 34
"""

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, CAST({width} AS INT) AS columns FROM {name}"
    for name, width in [("trials", 14), ("trial_lines", 4), ("trial_archives", 4), ("penalty_lines", 4),
                        ("food_transactions", 10), ("store_orders", 20)])

PROFILED_TEXTS = {
    "trials": ["id", "study_title", "acronym", "status", "conditions", "interventions", "sponsor", "collaborators", "enrollment",
               "funder_type", "study_type", "study_design", "start_date", "completion_date"],
    "trial_lines": ["file_name", "line"], "trial_archives": ["path"], "penalty_lines": ["file_name", "line"],
    "food_transactions": ["date", "item_name", "item_type", "transaction_type", "received_by", "time_of_sale"],
    "store_orders": ["order_id", "order_date", "ship_date", "ship_mode", "customer_id", "segment", "country", "city", "state", "region", "product_id",
                     "category", "sub_category", "product_name"],
}
PROFILED_NUMBERS = {
    "trial_lines": ["line_id", "line_no"], "trial_archives": ["length"], "penalty_lines": ["line_id", "line_no"],
    "food_transactions": ["order_id", "item_price", "quantity", "transaction_amount"],
    "store_orders": ["row_id", "postal_code", "sales", "quantity", "discount", "profit"],
}
_NO_NUMBERS = ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in ("mean", "std", "min", "q25", "q50", "q75", "max"))
TABLES_PROFILE_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS count, count(*) AS unique,
        arg_min(value, (-n, value)) AS top, max(n) AS freq, {_NO_NUMBERS}
        FROM (SELECT {c} AS value, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})""" for t, cs in PROFILED_TEXTS.items() for c in cs]
    + [f"""SELECT '{t}', '{c}', count({c}), NULL, NULL, NULL, avg({c}), stddev_samp({c}), min({c}), quantile_cont(CAST({c} AS DOUBLE), 0.25),
        quantile_cont(CAST({c} AS DOUBLE), 0.5), quantile_cont(CAST({c} AS DOUBLE), 0.75), max({c}) FROM {t}""" for t, cs in PROFILED_NUMBERS.items() for c in cs]
    + [f"SELECT 'trial_archives', '{c}', count({c}), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM trial_archives"
       for c in ("modification_time", "content")])

REGISTRY_YEAR_COUNTS_SQL = ("WITH merged AS (" + EXPORT_MERGE_SQL + """)
SELECT export_year, status, count(*) AS studies FROM merged GROUP BY export_year, status
ORDER BY export_year, status
""")

EXPORT_CHANGES_SQL = ("WITH " + REGISTRY_LINES_CTE + """,
records AS (SELECT file_name, line_no, """ + REGISTRY_FIELDS_SQL + """ FROM body WHERE text <> header AND len(tok) = 14),
dated AS (SELECT *, CAST(substring(file_name, strpos(file_name, 'exports/') + 8, 4) AS INT) AS year FROM records),
latest AS (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY year, id ORDER BY file_name DESC, line_no DESC) = 1),
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS before FROM (SELECT DISTINCT year FROM dated)),
later AS (SELECT l.*, before FROM latest l JOIN years USING (year) WHERE before IS NOT NULL),
earlier AS (SELECT l.* REPLACE (y.year AS year) FROM latest l JOIN years y ON l.year = y.before)
SELECT year AS export_year, id, 'id' AS field, 'new' AS change, NULL AS old_value, id AS new_value
FROM later n WHERE NOT EXISTS (SELECT 1 FROM earlier o WHERE o.year = n.year AND o.id IS NOT DISTINCT FROM n.id)
UNION ALL
SELECT year, id, 'id', 'gone', id, NULL FROM earlier o
WHERE NOT EXISTS (SELECT 1 FROM later n WHERE o.year = n.year AND o.id IS NOT DISTINCT FROM n.id)
""" + "".join(f"""UNION ALL
SELECT n.year, n.id, '{f}', 'changed', o.{f}, n.{f} FROM later n JOIN earlier o ON o.year = n.year AND o.id IS NOT DISTINCT FROM n.id
WHERE translate(o.{f}, '| ', '') IS DISTINCT FROM translate(n.{f}, '| ', '')
""" for f in REGISTRY_FIELDS[1:]))
