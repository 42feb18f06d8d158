"""Find license notices in texts by an exact set-similarity join with templates.

Texts are read in blocks: for a template of L words, runs of 2L words that start at every L-th word, so any L
consecutive words lie in one block. A block matches when it holds enough of the template's distinct words.

Words are ordered by how often they occur in all texts, rarest first. A template that may lack k of its n words
must share one of its k + 1 rarest with a matching block, so only those are looked up (prefix filter). From a
word found, the rest of the block in that order must still be long enough (length and positional filter). What
is left is compared word by word. Short phrases, whose words are common, must also stand in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.textbytes import PUNCTUATION, column_bytes, word_hashes
from tablewise.session import materialize, temporary_tables

#: Words of a text that are searched together.
SEGMENT = 1024


@dataclass(frozen=True)
class Template:
    """Words that stand for a license; ``share`` of the distinct ones must be in a block, 1 means all and in order."""

    label: str
    words: str
    share: float = 1.0


#: Names of licenses, and the sentences by which the common ones are known when they are quoted in full.
NOTICES = [
    Template("gpl", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("cc0", "cc0 1 0 universal"),
    Template("cc-by", "creative commons attribution"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
                    "files to deal in the software without restriction", 0.8),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at www apache org", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
                    "conditions are met", 0.8),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.8),
]


def _hashes(texts: list[str]) -> list[list[int]]:
    hashes, first = word_hashes(*column_bytes(pa.array(texts, pa.string())), PUNCTUATION)
    return [hashes[a:b].tolist() for a, b in zip(first[:-1], first[1:])]


def _known_words(vocabulary: np.ndarray, overlap: int):
    """From (key, id, text), segments with the places of words of the sorted vocabulary and their index in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                hashes, first = word_hashes(*column_bytes(part.column(2)), PUNCTUATION)
                index = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[index] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
                size = np.diff(first)
                segments = np.maximum(-(-size // SEGMENT), 1)
                row = np.repeat(np.arange(len(size)), segments)
                start = (np.arange(len(row)) - np.repeat(segments.cumsum() - segments, segments)) * SEGMENT
                low = np.searchsorted(known, first[row] + start)
                high = np.searchsorted(known, np.minimum(first[row] + start + SEGMENT + overlap, first[row + 1]))
                ends = np.concatenate([[0], np.cumsum(high - low)])
                picked = known[np.arange(ends[-1]) + np.repeat(low - ends[:-1], high - low)]
                places = picked - np.repeat(first[row], high - low)
                lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(x.astype(np.int32))) for x in (places, index[picked])]
                yield pa.record_batch([part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(size[row].astype(np.int64)),
                                       pa.array(start.astype(np.int64)), *lists], names=["key", "id", "n_words", "start", "at", "word"])
    return run


def find_notices(segments: DataFrame, templates: list[Template], words: list[list[int]]) -> DataFrame:
    """From segments of texts, every block (key, template, start, words, share) that a template matches.

    ``words`` has the words of each template as indices into the vocabulary. For a template whose words must stand
    in order, start and words are those of the phrase, for others those of the block.
    """
    spark = segments.sparkSession
    # No more rows than the templates have words.
    counts = {r.word: r["count"] for r in segments.select(F.explode("word").alias("word")).groupBy("word").count().collect()}
    order = sorted({w for ws in words for w in ws}, key=lambda w: (counts.get(w, 0), w))
    rank = {w: k for k, w in enumerate(order)}
    rows, heads = [], []
    for t, (template, ws) in enumerate(zip(templates, words)):
        distinct = sorted({rank[w] for w in ws})
        need = max(math.ceil(round(template.share * len(distinct), 9)), 1)
        rows.append((t, len(ws), need, template.share == 1, distinct, [rank[w] for w in ws]))
        heads += [(t, r) for r in distinct[:len(distinct) - need + 1]]
    known = spark.createDataFrame(rows, "template int, length int, need int, in_order boolean, distinct_words array<int>, phrase array<int>")
    known = known.join(spark.createDataFrame(heads, "template int, head int"), "template")

    ranks = F.array(*[F.lit(rank.get(w, -1)) for w in range(len(order))])
    marks = F.transform(F.arrays_zip("at", "word"), lambda m: F.struct(m["at"].alias("at"), F.get(ranks, m["word"]).alias("rank")))
    wanted = F.array(*[F.lit(r) for r in sorted({r for _, r in heads})])
    hits = segments.select("key", "start", marks.alias("marks")).withColumn("hit", F.explode(F.filter("marks", lambda m: F.array_contains(wanted, m["rank"]))))
    hits = hits.join(F.broadcast(known), F.col("hit.rank") == F.col("head"))
    block = (F.floor(F.col("hit.at") / F.col("length")) * F.col("length")).cast("int")
    hits = hits.withColumn("block", F.explode(F.array(block, block - F.col("length"))))
    hits = hits.where("block >= start").where(F.col("block") < F.col("start") + SEGMENT)

    near = F.filter("marks", lambda m: (m["at"] >= F.col("block")) & (m["at"] < F.col("block") + 2 * F.col("length")))
    hits = hits.withColumn("near", near).withColumn("inside", F.array_distinct(F.transform("near", lambda m: m["rank"])))
    hits = hits.where(F.size(F.filter("inside", lambda r: r >= F.col("head"))) >= F.col("need"))
    hits = hits.withColumn("common", F.size(F.array_intersect("distinct_words", "inside"))).where("common >= need")

    stands = lambda p: F.size(F.array_except(F.transform("phrase", lambda r, k: F.struct((p + k).cast("int").alias("at"), r.alias("rank"))), "near")) == 0
    places = F.when(F.col("in_order"), F.filter(F.sequence("block", F.col("block") + F.col("length") - 1), stands)).otherwise(F.array("block"))
    return hits.select("key", "template", F.explode(places).alias("start"), F.when(F.col("in_order"), F.col("length")).otherwise(2 * F.col("length")).alias("words"),
                       (F.col("common") / F.size("distinct_words")).alias("share")).distinct()


def scan_licenses(docs: DataFrame, templates: list[Template] = NOTICES, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: id, n_words and notices, an array of (template, label, start, words, share) sorted by template and place.

    ``template`` is the position in ``templates``. Words are runs of letters, digits and characters beyond ASCII; A-Z
    count as a-z. Blocks of one template overlap, so a notice may show in two of them. Null and empty texts have
    no words; repeated rows and null ids are scanned like others, and other columns are left out.
    """
    hashes = _hashes([t.words for t in templates])
    if not all(hashes):
        raise ValueError("a template needs a word")
    vocabulary = sorted({h for hs in hashes for h in hs})
    index = {h: k for k, h in enumerate(vocabulary)}
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), F.col(text).alias("text"))
    with temporary_tables(docs.sparkSession, "licenses") as keep:
        segments = keep(rows.mapInArrow(_known_words(np.array(vocabulary, np.uint64), 2 * max(map(len, hashes), default=0)),
                                        f"key long, id {kind}, n_words long, start long, at array<int>, word array<int>"))
        found = find_notices(segments, templates, [[index[h] for h in hs] for hs in hashes])
        labels = F.array(*[F.lit(t.label) for t in templates])
        notice = F.struct("template", F.get(labels, F.col("template")).alias("label"), "start", "words", "share")
        found = found.groupBy("key").agg(F.sort_array(F.collect_list(notice)).alias("notices"))
        out = segments.where("start = 0").join(found, "key", "left").select("id", "n_words", F.coalesce("notices", F.array().cast(found.schema["notices"].dataType)).alias("notices"))
        return materialize(out, "licenses").withColumnRenamed("id", id_col)
