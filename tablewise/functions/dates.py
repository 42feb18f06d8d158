"""Date reading and calendar expressions.

Spark never guesses a date format from the data here: every reader names its formats, in the order
they are tried, so the result cannot depend on which row happens to come first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Month labels of the calendar reports, January to December; September is written "Sept".
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sept", "Oct", "Nov", "Dec"]

# Formats tried, in order, when a store order or ship date is read.
STORE_DATE_FORMATS = ["M/d/yyyy", "yyyy-MM-dd"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_spine(spark: SparkSession) -> DataFrame:
    """The twelve-row calendar dimension: month_num '01'..'12' and its label."""
    rows = [(f"{i + 1:02d}", label) for i, label in enumerate(MONTH_LABELS)]
    return spark.createDataFrame(rows, "month_num string, month_name string")


def year_text(col: Column | str) -> Column:
    """Characters 1-4 of a date held as text."""
    return F.substring(_c(col), 1, 4)


def month_text(col: Column | str) -> Column:
    """Characters 6-7 of a date held as text, left-padded with '0' to two characters."""
    return F.lpad(F.substring(_c(col), 6, 2), 2, "0")


def valid_month_numbers() -> list[str]:
    return [f"{i:02d}" for i in range(1, 13)]


def _try_read(c: Column, fmt: str) -> Column:
    """Read text that has exactly the digits a format names: one or two for M and d, four for yyyy."""
    digits = {"M": "[0-9]{1,2}", "d": "[0-9]{1,2}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "yyyy": "[0-9]{4}"}
    form = re.sub(r"[A-Za-z]+", lambda m: digits[m[0]], fmt)
    return F.when(c.rlike(rf"\A{form}\z"), F.try_to_date(c, fmt))


def read_mdy_strict(col: Column | str) -> Column:
    """Read month-day-year text ('/' or '-' separated) as a date; unreadable text fails the job."""
    c = _c(col)
    parsed = _try_read(F.replace(c, F.lit("/"), F.lit("-")), "M-d-yyyy")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable date: "), c))).otherwise(parsed)


def read_date_formats(col: Column | str, formats: Sequence[str] = STORE_DATE_FORMATS) -> Column:
    """Read text with the first format that yields a real date; anything else becomes NULL."""
    c = _c(col)
    return F.coalesce(*[_try_read(c, fmt) for fmt in formats])


def read_date_cast(col: Column | str) -> Column:
    """Read text the way a SQL cast to DATE does: yyyy, yyyy-M or yyyy-M-d, with trailing time text.

    A missing month or day means the first, so a year alone reads as 1 January.
    """
    form = r"(?s)\A\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*\z"
    return F.when(_c(col).rlike(form), _c(col).try_cast("date"))


def midnight_seconds(col: Column | str) -> Column:
    """Seconds since the epoch of a date's midnight, as a double."""
    return F.unix_date(_c(col)).cast("double") * F.lit(86400.0)


def seconds_to_local_datetime(seconds: Column) -> Column:
    """Turn whole seconds since the epoch into a TIMESTAMP_NTZ, independent of the session time zone."""
    s = seconds.cast("long")
    days = F.floor(s / F.lit(86400)).cast("int")
    rest = (s - days.cast("long") * F.lit(86400)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)
