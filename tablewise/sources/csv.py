"""CSV files with a header, read the way analysts expect from a data-frame library.

Spark's CSV reader knows one null token, so files are read as text first: the common missing-value
tokens become NULL, then each column takes the narrowest type that all its present values read as: ``bigint``,
``double`` or text. Type inference is one distributed aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field texts read as missing values.
NA_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "<NA>"]

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header, quoting where needed; NULL becomes an empty field.

    Values are written exactly: Spark's writer would otherwise trim surrounding white space.
    """
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def files_with_broken_lines(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Files in which a quoted value may hold a line break, and the other files with a line.

    A line that opens a quote without closing it has an odd number of quote characters; doubled ones inside a value
    do not change that. The lines are counted where they lie, and only file names come back.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("open"))
    files = lines.groupBy("file").agg(F.bool_or("open").alias("open")).collect()
    return sorted(unquote(f.file) for f in files if f.open), sorted(unquote(f.file) for f in files if not f.open)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every field as text, named by the header; quoted fields may hold commas, doubled quotes and line breaks.

    Files without a quoted line break are cut into parts that many tasks read. One with such a break cannot be cut at
    lines, so one task reads it as a stream. All files have the same header.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("inferSchema", False).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    broken, plain = files_with_broken_lines(spark, path)
    if not broken:
        return reader.csv(path)
    whole = reader.option("multiLine", True).csv(broken)
    if not plain:
        return whole
    return whole.unionByName(reader.option("multiLine", False).csv(plain))


def null_tokens(df: DataFrame, tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Turn the missing-value tokens into NULL in every text column."""
    return df.select(*[
        F.when(F.col(f"`{c}`").isin(list(tokens)), F.lit(None).cast("string"))
        .otherwise(F.col(f"`{c}`")).alias(c)
        for c in df.columns
    ])


def infer_types(df: DataFrame) -> dict[str, str | None]:
    """Per text column ``bigint``, ``double`` or ``string``, whichever fits all its values first; None without values.

    Whole numbers beyond 64 bits read as ``double``.
    """
    checks = df.agg(*[check for i, c in enumerate(df.columns) for v in [F.col(f"`{c}`")] for check in (
        F.bool_and(F.when(v.isNotNull(), v.rlike(_INTEGER_TEXT) & v.try_cast("bigint").isNotNull())).alias(f"__i{i}"), F.bool_and(v.rlike(_NUMBER_TEXT)).alias(f"__d{i}"))]).first()
    return {c: None if checks[f"__d{i}"] is None else "bigint" if checks[f"__i{i}"] else "double" if checks[f"__d{i}"] else "string"
            for i, c in enumerate(df.columns)}


def read_csv_inferred(spark: SparkSession, path: str, tokens: Sequence[str] = NA_TOKENS, types_if_empty: Mapping[str, str] | None = None) -> DataFrame:
    """Read a header CSV with missing-value tokens as NULL, and whole and decimal numbers as numbers.

    A column without any value takes its type from ``types_if_empty``, or else is text.
    """
    text = null_tokens(read_csv_text(spark, path), tokens)
    known = types_if_empty or {}
    return text.select(*[F.col(f"`{c}`").cast(kind or known.get(c, "string")).alias(c) for c, kind in infer_types(text).items()])
