"""From zipped registry exports to answers, in one run.

Archives are unpacked once and their records saved as a table; every question is then asked of that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.plans.exports import REPORTS
from tablewise.plans.registry import monthly_status_counts_of, studies_by_type_of, study_count_of, top_conditions_of, top_non_pharma_sponsors_of
from tablewise.session import load_table, temporary_tables
from tablewise.sources.archives import archive_lines
from tablewise.sources.catalog import save_table
from tablewise.sources.delimited import complete_headers, parse_penalty_lines, parse_registry_lines

ARCHIVE_TABLE = "registry_archive_records"


def save_archive_records(archives: DataFrame, table: str = ARCHIVE_TABLE) -> DataFrame:
    """Parse every member of every archive that has the header of a registry export, and save the records as a table.

    file_name is the archive's path and the member's name. Other members, such as notes, give no records.
    """
    lines = archive_lines(archives).select(F.concat_ws("/", "archive", "member").alias("file_name"), "line_no", "line")
    with temporary_tables(archives.sparkSession, "archive_lines") as keep:
        lines = keep(lines)
        return save_table(parse_registry_lines(lines, complete_headers(lines)), table)


def registry_answers_of(records: DataFrame, penalties: DataFrame) -> DataFrame:
    """All questions of the registry in one table: (question, label, n).

    ``records`` has the fields of a registry export. Questions are study_count, type, condition, non_pharma_sponsor and
    the monthly reports, with the label that each counts by (``all`` for the study count).
    """
    answers = {
        "study_count": study_count_of(records).select(F.lit("all"), "total_studies"),
        "type": studies_by_type_of(records, "type"),
        "condition": top_conditions_of(records),
        "non_pharma_sponsor": top_non_pharma_sponsors_of(records, penalties),
    }
    for report, statuses in REPORTS.items():
        answers[report] = monthly_status_counts_of(records, statuses, date_col="completion").select("month_num", "studies")
    return reduce(DataFrame.union, [df.toDF("label", "n").select(F.lit(question).alias("question"), "label", "n") for question, df in answers.items()])


def trials_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to all registry questions from the zipped exports and the penalty tracker."""
    records = save_archive_records(load_table(spark, data_dir, "trial_archives"))
    return registry_answers_of(records, parse_penalty_lines(load_table(spark, data_dir, "penalty_lines")))
