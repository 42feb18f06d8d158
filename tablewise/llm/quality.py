"""Quality rules whose limits come from the data.

Two fixed rules reject a text outright: too few words, or too many words inside repeated passages. All
other limits are learned: every language and source has a quantile sketch of each measure, and a text is
rejected when a measure lies far outside the middle half of its own group.

A sketch is a histogram with buckets that grow by a constant factor, held as plain rows
(group, measure, bucket, count). Any two sketches merge by adding counts, so partial aggregation works,
a source with a third of all rows costs a few hundred rows per task, and the outcome does not depend on
the order in which rows arrive. Sources with few texts use the merged sketches of their language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import materialize

GAP = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Measure: (upper side, lower side, smallest distance from the middle half that can be an outlier).
MEASURES = {
    "symbol_share": (True, False, 0.05),
    "repeated_line_share": (True, False, 0.25),
    "repeated_word_share": (True, False, 0.10),
    "mean_word_length": (True, True, 2.0),
}
#: Buckets grow by this factor, so a quantile is right within one per cent of its value.
GROWTH = 1.02


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use to every row; all other columns stay.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word), n_dup_lines
    (those equal to an earlier line) and n_repeat_words (words in windows of five words that the text
    has twice or more). A null text counts as empty: all counts are 0.
    """
    far = F.lit(2**30)
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumns({
        "__words": F.transform(F.array_remove(F.split(body, GAP + "+"), ""), lambda w: F.xxhash64(w)),
        "__lines": lines,
        "word_chars": (F.char_length(body) - F.regexp_count(body, F.lit(GAP))).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
    })
    starts = F.when(F.size("__words") >= WINDOW, F.sequence(F.lit(1), F.size("__words") - WINDOW + 1))
    df = df.withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.transform(starts, lambda i: F.xxhash64(F.slice("__words", i, WINDOW))),
    }).drop("__words", "__lines")
    # Only texts with a repeated window go on: sorted by hash, equal windows stand side by side.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    df = df.withColumn("__windows", F.when(repeats, F.sort_array(
        F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("__windows", F.zip_with("__windows", F.slice("__windows", F.lit(2), far), same))
    df = df.withColumn("__windows", F.sort_array(F.array_distinct(F.flatten("__windows"))))
    # Each repeated window adds its words up to the start of the next one.
    steps = F.zip_with("__windows", F.slice("__windows", F.lit(2), far),
                       lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("__windows")


def _shares() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbol_share": share("n_symbols", "word_chars"),
            "repeated_line_share": share("n_dup_lines", "n_lines"),
            "repeated_word_share": share("n_repeat_words", "n_words"),
            "mean_word_length": share("word_chars", "n_words")}


def quantile_sketches(rows: DataFrame, by: list[str], measures: list[str]) -> DataFrame:
    """One row (group, measure, bucket, n) for each bucket that holds values of 0 or more."""
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    bucket = F.when(F.col("p.value") > 1e-6, F.ceil(F.log("p.value") / F.log(F.lit(GROWTH))))
    return (rows.select(*by, pairs.alias("p"))
            .groupBy(*by, F.col("p.measure").alias("measure"), F.coalesce(bucket, F.lit(-(10**6))).alias("bucket"))
            .agg(F.count("*").alias("n")))


def merge_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Sketches of larger groups, from those of their parts."""
    return sketches.groupBy(*by, "measure", "bucket").agg(F.sum("n").alias("n"))


def sketch_quartiles(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Per group and measure: n, and the first and third quartile as q1 and q3."""
    group = Window.partitionBy(*by, "measure")
    upto = F.sum("n").over(group.orderBy("bucket"))
    value = F.when(F.col("bucket") == -(10**6), 0.0).otherwise(F.pow(F.lit(GROWTH), F.col("bucket") - 0.5))
    ranked = sketches.select(*by, "measure", value.alias("value"), upto.alias("upto"), F.sum("n").over(group).alias("all"))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("value")))
    return ranked.groupBy(*by, "measure").agg(F.max("all").alias("n"), at(0.25).alias("q1"), at(0.75).alias("q3"))


def learned_limits(rows: DataFrame, reach: float = 4.0, least_rows: int = 50) -> DataFrame:
    """Columns lang, source and, for each measure, low_ and high_: the range that rows may have.

    The range reaches ``reach`` times the distance between the quartiles beyond them, and at least the
    distance named in ``MEASURES``. A source with fewer than ``least_rows`` rows takes the limits of its
    language. Null is a language and a source of its own.
    """
    own = quantile_sketches(rows, ["lang", "source"], list(MEASURES))
    wide = sketch_quartiles(merge_sketches(own, ["lang"]), ["lang"]).select(
        F.col("lang").alias("__lang"), F.col("measure").alias("__measure"), F.col("q1").alias("__q1"), F.col("q3").alias("__q3"))
    each = sketch_quartiles(own, ["lang", "source"]).join(
        wide, F.col("lang").eqNullSafe(F.col("__lang")) & (F.col("measure") == F.col("__measure")))
    few = F.col("n") < least_rows
    q1, q3 = F.when(few, F.col("__q1")).otherwise(F.col("q1")), F.when(few, F.col("__q3")).otherwise(F.col("q3"))
    slack = F.create_map(*[F.lit(x) for m, (_, _, s) in MEASURES.items() for x in (m, s)])[F.col("measure")]
    beyond = F.greatest(reach * (q3 - q1), slack)
    each = each.select("lang", "source", "measure", (q1 - beyond).alias("low"), (q3 + beyond).alias("high"))
    pick = lambda side, m: F.max(F.when(F.col("measure") == m, F.col(side))).alias(f"{side}_{m}")
    return each.groupBy("lang", "source").agg(*[pick(s, m) for m in MEASURES for s in ("low", "high")])


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source", least_words: int = 10, repeat_percent: int = 20) -> DataFrame:
    """The verdict on every row: its id, counts, ``base_failed``, ``outlier`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``repeat_percent`` per cent of them in
    repeated windows. ``outlier``: some measure lies outside the learned limits of the row's language and
    source; limits are learned from rows that pass the fixed rules. Null and empty texts have no words
    and fail; repeated rows get equal verdicts; an empty table gives an empty one; other columns, whatever
    their names, play no part.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"),
                        F.col(source).alias("source"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    rows = text_measures(plain).drop("text").withColumn("base_failed", failed).withColumns(_shares())
    rows = materialize(rows, "quality")
    limits = learned_limits(rows.where(~F.col("base_failed")))
    limits = limits.withColumnsRenamed({"lang": "__lang", "source": "__source"})
    joined = rows.join(limits, F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source")), "left")
    out = F.lit(False)
    for m, (upper, lower, _) in MEASURES.items():
        if upper:
            out = out | (F.col(m) > F.col(f"high_{m}"))
        if lower:
            out = out | (F.col(m) < F.col(f"low_{m}"))
    outlier = ~F.col("base_failed") & F.coalesce(out, F.lit(False))
    return joined.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~outlier).alias("kept"), outlier.alias("outlier"),
                         *MEASURES)
