"""Raw export lines to fields.

Two readers share one shape: lines arrive as rows (file_name, line_no, line); each file's first
line is its header; every line equal to the header is dropped; the rest are split into tokens and
bound to named fields.

- Registry exports split on a literal delimiter chosen by the file name (tab for ``.tsv``, pipe
  otherwise); quotes are not special. Fields are bound by the names in each file's own header, so
  files that order their columns differently still land in the same columns.
- The penalty tracker is comma-separated with double-quoted fields (quotes doubled inside). A line
  is checked against the grammar with one regular expression and its fields are extracted with
  another, both in the JVM; malformed lines are dropped.

Header lookup is one aggregate (a partial row per task and file) and the header table, one row per
file, is joined back with a size-checked broadcast, so a file holding most of the lines causes no
skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.text import field_name, scrub, split_literal, strip_one_cr
from tablewise.operators.relate import join_bounded

# Header names of a registry export, in the order of the registry table's columns.
REGISTRY_HEADER = [
    "Id", "Study Title", "Acronym", "Status", "Conditions", "Interventions", "Sponsor",
    "Collaborators", "Enrollment", "Funder Type", "Type", "Study Design", "Start", "Completion",
]
REGISTRY_FIELDS = [field_name(h) for h in REGISTRY_HEADER]

# Header names of the pharma penalty tracker, in file order.
PENALTY_HEADER = [
    "Company", "Parent_Company", "Penalty_Amount", "Subtraction_From_Penalty",
    "Penalty_Amount_Adjusted_For_Eliminating_Multiple_Counting", "Penalty_Year", "Penalty_Date",
    "Offense_Group", "Primary_Offense", "Secondary_Offense", "Description", "Level_of_Government",
    "Action_Type", "Agency", "Civil_Criminal", "Prosecution_Agreement", "Court", "Case_ID",
    "Private_Litigation_Case_Title", "Lawsuit_Resolution", "Facility_State", "City", "Address", "Zip",
    "NAICS_Code", "NAICS_Translation", "HQ_Country_of_Parent", "HQ_State_of_Parent",
    "Ownership_Structure", "Parent_Company_Stock_Ticker", "Major_Industry_of_Parent",
    "Specific_Industry_of_Parent", "Info_Source", "Notes",
]
PENALTY_FIELDS = [field_name(h) for h in PENALTY_HEADER]

# One comma-separated field: either quoted (inner quotes doubled) or free of quotes and commas.
# Possessive quantifiers keep the JVM matcher linear on kilobyte-long quoted descriptions.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_LINE_PATTERN = "^" + _CSV_FIELD + "(?:," + _CSV_FIELD + r")*+\z"
CSV_FIELD_PATTERN = "," + "(" + _CSV_FIELD + ")"

# Largest number of files whose header rows are broadcast to the line scan.
HEADER_BROADCAST_FILES = 500_000


def _file_names(lines: DataFrame) -> DataFrame:
    """Distinct file names: one row per header, read from the file_name column alone."""
    return lines.select("file_name").distinct()


def registry_tokens(file_name: Column, text: Column) -> Column:
    """Tokens of a registry line: tab-split for ``.tsv`` files, pipe-split for any other file."""
    return F.when(file_name.endswith(".tsv"), split_literal(text, "\t")).otherwise(split_literal(text, "|"))


def registry_token_count(file_name: Column, text: Column) -> Column:
    """How many tokens ``registry_tokens`` gives, told by the delimiters alone."""
    def tokens(delimiter: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(delimiter))) + 1

    return F.when(file_name.endswith(".tsv"), tokens("\t")).otherwise(tokens("|"))


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``__text``, the line without one trailing carriage return."""
    return lines.withColumn("__text", strip_one_cr(F.col("line")))


def file_headers(lines: DataFrame, text_col: str = "__text") -> DataFrame:
    """One row per file: the text of its line with the smallest line_no."""
    return lines.groupBy("file_name").agg(F.min_by(F.col(text_col), F.col("line_no")).alias("__header"))


def registry_header_positions(headers: DataFrame) -> DataFrame:
    """Per file: its header text and each field's 0-based token index in it (NULL when absent).

    ``headers`` holds (file_name, __header), the header text without its carriage return.
    """
    htokens = F.transform(registry_tokens(F.col("file_name"), F.col("__header")), lambda t: scrub(t))
    return headers.select("file_name", "__header", *[
        (F.array_position(htokens, name) - F.lit(1)).alias(f"__pos_{f}")
        for name, f in zip(REGISTRY_HEADER, REGISTRY_FIELDS)
    ])


def registry_lines_with_fields(lines: DataFrame, headers: DataFrame | None = None, files: DataFrame | None = None) -> DataFrame:
    """Header-free registry lines with their tokens and each field's token index in their file.

    Headers are each file's first line unless ``headers`` (file_name, __header) is given. ``files`` may give
    their file names where these are saved, so that the lines need no reading to count them. Adds
    ``__tokens`` (raw tokens), ``__n`` (token count) and ``__pos_<field>``. Lines of files without a
    known header are left out.
    """
    text = with_text(lines)
    known = registry_header_positions(headers if headers is not None else file_headers(text))
    names = _file_names(lines if files is None else files)
    joined = join_bounded(text, known, "file_name", "inner", HEADER_BROADCAST_FILES, names)
    body = joined.where(F.col("__text") != F.col("__header"))
    tokens = registry_tokens(F.col("file_name"), F.col("__text"))
    # Spark moves filters on the count below the join, where it would split every line once more.
    return body.withColumn("__tokens", tokens).withColumn("__n", registry_token_count(F.col("file_name"), F.col("line")))


def _field_value(pos: Column) -> Column:
    return scrub(F.get(F.col("__tokens"), F.when(pos >= 0, pos)))


def parse_registry_lines(lines: DataFrame, headers: DataFrame | None = None, files: DataFrame | None = None) -> DataFrame:
    """Registry records of exactly 14 tokens, one row per kept line.

    Columns: file_name, line_no, then the 14 fields as text (scrubbed, never trimmed).
    """
    body = registry_lines_with_fields(lines, headers, files).where(F.col("__n") == len(REGISTRY_FIELDS))
    return body.select("file_name", "line_no", *[
        _field_value(F.col(f"__pos_{f}")).alias(f) for f in REGISTRY_FIELDS
    ])


def rejected_registry_lines(lines: DataFrame, width: int = len(REGISTRY_FIELDS)) -> DataFrame:
    """The lines that ``parse_registry_lines`` leaves out, other than headers: what they are and why.

    Returns file_name, line_no, line, fields (tokens), reason (``blank``, ``short`` or ``long``) and id, the token where the
    file's header has the study id, if the line reaches that far.
    """
    rejected = registry_lines_with_fields(lines).where(F.col("__n") != width)
    reason = F.when(F.col("__text") == "", "blank").when(F.col("__n") < width, "short").otherwise("long")
    return rejected.select("file_name", "line_no", "line", F.col("__n").cast("int").alias("fields"), reason.alias("reason"),
                           _field_value(F.col(f"__pos_{REGISTRY_FIELDS[0]}")).alias("id"))


def complete_headers(lines: DataFrame) -> DataFrame:
    """Headers (file_name, __header) of the files whose first line has every field name of a registry export."""
    headers = file_headers(with_text(lines))
    # Scrubbed as a whole: what the scrub deletes is no delimiter.
    missing = F.array_except(F.array(*map(F.lit, REGISTRY_HEADER)), registry_tokens(F.col("file_name"), scrub("__header")))
    return headers.where(F.size(missing) == 0)


def parse_registry_lines_ragged(lines: DataFrame, min_tokens: int = 11) -> DataFrame:
    """Registry records with at least ``min_tokens`` tokens; missing trailing fields are NULL.

    Tokens past the header's width are ignored. Adds ``tokens``, the line's token count.
    """
    body = registry_lines_with_fields(lines).where(F.col("__n") >= min_tokens)
    return body.select("file_name", "line_no", F.col("__n").cast("int").alias("tokens"), *[
        _field_value(F.col(f"__pos_{f}")).alias(f) for f in REGISTRY_FIELDS
    ])


def registry_width_profile(lines: DataFrame, width: int = len(REGISTRY_FIELDS)) -> DataFrame:
    """Per file and token count: lines, header lines among them, and whether the width check keeps them."""
    text = with_text(lines)
    headers = file_headers(text)
    joined = join_bounded(text, headers, "file_name", "inner", HEADER_BROADCAST_FILES, _file_names(lines))
    fields = F.size(registry_tokens(F.col("file_name"), F.col("__text"))).cast("int")
    return (joined.groupBy("file_name", fields.alias("fields"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("__text") == F.col("__header")).alias("headers"))
            .withColumn("kept", F.col("fields") == F.lit(width)))


def registry_body_text(lines: DataFrame) -> DataFrame:
    """Text of every line that is not equal to its file's header (one carriage return removed)."""
    text = with_text(lines)
    headers = file_headers(text)
    joined = join_bounded(text, headers, "file_name", "inner", HEADER_BROADCAST_FILES, _file_names(lines))
    return joined.where(F.col("__text") != F.col("__header")).select(F.col("__text").alias("text"))


def parse_penalty_lines(lines: DataFrame) -> DataFrame:
    """Penalty records of exactly 34 well-formed comma-separated fields, one row per kept line.

    Columns: line_no, then the 34 fields as text with commas and quotes deleted.
    """
    headers = file_headers(lines, "line")
    joined = join_bounded(lines, headers, "file_name", "inner", HEADER_BROADCAST_FILES, _file_names(lines))
    body = joined.where((F.col("line") != F.col("__header")) & F.col("line").rlike(CSV_LINE_PATTERN))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(CSV_FIELD_PATTERN), 1)
    body = body.withColumn("__fields", fields).where(F.size("__fields") == len(PENALTY_FIELDS))
    return body.select("line_no", *[
        scrub(F.col("__fields")[i]).alias(f) for i, f in enumerate(PENALTY_FIELDS)
    ])
