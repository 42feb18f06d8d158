"""Find benchmark items inside documents, and cut them out.

A window is ``size`` consecutive words of an item (the whole item, if it is shorter). A document contains
an item when one of its windows occurs in the document word for word.

The search is a prefix-filtered set join. Windows and documents are read as shingles of a few words. A
window can only occur where all of its shingles do, so looking up one of them is enough: the rarest one,
counted over all documents. Each find gives the place where the window would have to start; places too
near the edge of the document are dropped, and the rest must match in every word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.operators.relate import has_at_most
from tablewise.session import materialize, temporary_tables

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Benchmark shingles are sent to every executor up to this number, at 12 bytes each; beyond it both sides shuffle.
BROADCAST_SHINGLES = 2_000_000


def _words(text: Column | str) -> Column:
    """Words in order, A-Z lower-cased; none for null."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(body, UPPER, UPPER.lower()), BETWEEN_WORDS), "")


def _runs(df: DataFrame) -> DataFrame:
    """One row per word: its position ``at``, and in ``h`` the hashes of all words of the text."""
    return df.withColumn("h", F.transform("__words", lambda w: F.xxhash64(w))).drop("__words").select("*", F.posexplode("h").alias("at", "first"))


def _hash_of(words: int) -> Column:
    """Hash of the given number of words from ``at`` on; past the end of a text it has no use."""
    return F.xxhash64("first", *[F.get("h", F.col("at") + k) for k in range(1, words)])


def find_items(docs: DataFrame, items: DataFrame, keep: Callable[[DataFrame], DataFrame], id_col: str = "doc_id", text: str = "text",
               item_col: str = "item_id", item_text: str = "text", size: int = 10, shingle: int = 4) -> DataFrame:
    """Every occurrence of an item's window: ``id_col``, item, start (word position from 0) and words (its length).

    Null and empty texts and items have no words and match nothing. An item without an id is searched for, and
    its occurrences have a null item. Equal windows of several items give a row for each item.
    """
    # Ids may be null or repeat, so each distinct text goes by a hash of its words; ids come back at the end.
    named = items.select(F.col(item_col).cast("string").alias("item"), _words(item_text).alias("__words")).withColumn("key", F.xxhash64("__words"))
    words = named.select("key", "__words").distinct().withColumn("n", F.size("__words")).where("n > 0")
    lengths = [r.m for r in words.select(F.least("n", F.lit(size)).alias("m")).distinct().orderBy("m").collect()]
    if not lengths:
        return docs.select(F.col(id_col), F.lit(None).cast("string").alias("item"), F.lit(0).alias("start"), F.lit(0).alias("words")).limit(0)
    widths = sorted({min(shingle, m) for m in lengths})

    runs = _runs(words).withColumn("m", F.least("n", F.lit(size)))
    whole = F.coalesce(*[F.when(F.col("m") == m, _hash_of(m)) for m in lengths])
    windows = runs.where("at + m <= n").select("key", F.col("at").alias("k"), "m", whole.alias("window"))
    part = F.coalesce(*[F.when(F.least("m", F.lit(shingle)) == w, _hash_of(w)) for w in widths])
    parts = runs.where(F.col("at") + F.least("m", F.lit(shingle)) <= F.col("n")).select(
        F.col("key").alias("__key"), "at", F.least("m", F.lit(shingle)).alias("width"), part.alias("part"))
    windows = keep(windows)
    parts = keep(parts)

    # All places in documents that hold a shingle of some item, with the hashes of what starts there.
    known = parts.select("width", "part").distinct()
    if has_at_most(known, BROADCAST_SHINGLES):
        known = F.broadcast(known)
    heads = [F.struct(F.lit(w).alias("width"), _hash_of(w).alias("part")) for w in widths]
    head = F.explode(F.array(*heads)) if len(heads) > 1 else heads[0]
    placed = _runs(docs.select(F.col(id_col).alias("doc"), _words(text).alias("__words")).withColumn("size", F.size("__words")))
    placed = placed.select("*", head.alias("head")).select("doc", "size", "h", "at", "first", "head.*").where("at + width <= size")
    whole = [F.when(F.col("at") + m <= F.col("size"), _hash_of(m)).alias(f"window{m}") for m in lengths]
    columns = ["doc", "size", "at", "width", "part"]
    if has_at_most(known, BROADCAST_SHINGLES):  # only places found need the hash of a whole window
        places = placed.join(F.broadcast(known), ["width", "part"], "left_semi").select(*columns, *whole)
    else:  # rows that move between machines must not carry the whole text
        places = placed.select(*columns, *whole).join(known, ["width", "part"], "left_semi")
    places = keep(places)

    # The rarest shingle of each window stands for it.
    seen = places.groupBy("width", "part").agg(F.count("*").alias("seen"))
    inside = ((F.col("key") == F.col("__key")) & (F.col("at") >= F.col("k"))
              & (F.col("at") + F.col("width") <= F.col("k") + F.col("m")))
    rarest = (parts.join(seen, ["width", "part"]).join(windows, inside)
              .groupBy("key", "k", "m", "window")
              .agg(F.min_by(F.struct("width", "part", (F.col("at") - F.col("k")).alias("offset")), F.struct("seen", "at")).alias("rare")))
    rarest = rarest.join(named.select("key", "item").distinct(), "key")
    rarest = rarest.groupBy("rare.width", "rare.part", "rare.offset", "m", "window").agg(F.collect_set(F.coalesce("item", F.lit("\0"))).alias("items"))
    starts = (places.select("doc", "size", "at", "width", "part").join(rarest, ["width", "part"])
              .withColumn("start", F.col("at") - F.col("offset"))
              .where("start >= 0 and start + m <= size"))

    # Verify the whole window at that start.
    there = F.coalesce(*[F.when(F.col("m") == m, F.col(f"window{m}")) for m in lengths])
    full = places.select("doc", F.col("at").alias("start"), *[f"window{m}" for m in lengths]).dropDuplicates(["doc", "start"])
    found = starts.join(full, ["doc", "start"]).where(there == F.col("window"))
    return found.select(F.col("doc").alias(id_col), F.explode("items").alias("item"), "start", F.col("m").alias("words")).replace("\0", None, "item")


def _covered(spans: Column) -> Column:
    """Words inside a sorted array of (start, words), each counted once."""
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["start"] + s["words"] - F.greatest(acc["end"], s["start"]))).alias("n"),
        F.greatest(acc["end"], s["start"] + s["words"]).alias("end"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: n_words, n_hit (words inside an occurring window), the items found and ``contaminated``.

    Documents without words, or without an item, have n_hit 0 and no items. Ids are taken to be unique.
    """
    with temporary_tables(docs.sparkSession, "decontaminate") as keep:
        found = materialize(find_items(docs, items, keep, id_col, text, **options), "decontaminate")
    each = found.groupBy(F.col(id_col).alias("__id")).agg(
        F.sort_array(F.collect_set(F.struct("start", "words"))).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    each = each.select("__id", _covered(F.col("spans")).cast("long").alias("n_hit"), "items", "spans")
    n_words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    return (docs.select(F.col(id_col), n_words.alias("n_words")).join(each, F.col(id_col) == F.col("__id"), "left").drop("__id")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>"))})
            .withColumn("contaminated", F.col("n_hit") > 0))
