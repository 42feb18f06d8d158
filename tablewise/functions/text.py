"""Text column expressions used when raw export lines are turned into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the export scrub deletes from every token: comma and double quote.
SCRUB_CHARS = ',"'


def strip_one_cr(col: Column | str) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"\r\z", "")


def literal_pattern(delimiter: str) -> str:
    """A Java regular expression that matches ``delimiter`` literally (a bare pipe would not)."""
    return r"\Q" + delimiter + r"\E"


def split_literal(col: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping every empty token, trailing ones included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, literal_pattern(delimiter), -1)


def scrub(col: Column | str) -> Column:
    """Delete every comma and double quote from a text value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, SCRUB_CHARS, "")


def field_name(header_name: str) -> str:
    """Column name for a header field: lower case, spaces as underscores."""
    return header_name.strip().lower().replace(" ", "_")
