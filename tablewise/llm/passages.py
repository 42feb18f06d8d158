"""Remove passages that repeat anywhere in a collection of texts.

A byte goes when it lies in a string of ``length`` bytes that also starts elsewhere. The search is a suffix
array over anchors (see ``anchors``) instead of all bytes:

1. Anchors whose whole surroundings are equal, such as those of copied texts, are settled by counting hashes.
2. One anchor of each kind goes into a list with those that share its gram. Each list is sorted twice by
   deep-shallow sorting: by the bytes after the anchor, and by the bytes before it, read backwards. Neighbours
   in the two orders give the longest strings that an anchor shares with any other in its list.
3. A list that grows too long for one task, such as that of a passage found in every text, is first split
   by where strings start relative to the anchor, as often as needed. Strings that start in a narrow range
   have more bytes in common, and most places are settled by hashes on the way.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.anchors import GRAM, find_anchors
from tablewise.llm.suffix_order import Text, common, suffix_order
from tablewise.llm.textbytes import column_bytes
from tablewise.operators.relate import has_at_most, mark_listed
from tablewise.session import materialize, temporary_tables

LONG_LIST = 500
PARTS = 8
#: Places to read in texts are sent to every executor up to this number, at about 100 bytes each.
BROADCAST_PLACES = 200_000


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = find_anchors(*column_bytes(part.column(1)), length)
                keep = found["before"] + found["after"] >= length
                found = {k: v[keep] for k, v in found.items()}
                yield pa.record_batch(
                    [part.column(0).take(pa.array(found["text"].astype(np.int64))), pa.array(found["at"].astype(np.int64)), _signed(found["key"]),
                     _signed(found["context"]), pa.array(found["before"].astype(np.int32)), pa.array(found["after"].astype(np.int32))],
                    names=["id", "at", "key", "context", "before", "after"])
    return run


AROUND = "list long, id long, at long, low long, high long, left binary, right binary"


def _surroundings(length: int):
    """From (id, text, places) a row for each place (list, at, low, high) with the bytes around it, those before it read backwards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column(1)[row].as_py().encode()
                places = batch.column(2)[row].values
                for k in range(0, len(places), 5000):
                    some = places.slice(k, 5000)
                    at = some.field("at").to_pylist()
                    yield pa.record_batch(
                        [some.field("list"), pa.array([batch.column(0)[row].as_py()] * len(some), pa.int64()), some.field("at"), some.field("low"), some.field("high"),
                         pa.array([data[max(0, p - length + GRAM):p][::-1] for p in at], pa.binary()), pa.array([data[p:p + length] for p in at], pa.binary())],
                        names=["list", "id", "at", "low", "high", "left", "right"])
    return run


def _around(docs: DataFrame, lists: DataFrame, length: int) -> DataFrame:
    """The members of lists with their surroundings, read from the texts when they are needed and never stored."""
    places = lists.groupBy("id").agg(F.collect_list(F.struct("list", "at", "low", "high")).alias("places"))
    if has_at_most(lists, BROADCAST_PLACES):
        places = F.broadcast(places)
    else:
        docs = mark_listed(docs, lists, "id", "read").where("read")
    return docs.join(places, "id").select("id", "text", "places").mapInArrow(_surroundings(length), AROUND)


def _shared_strings(length: int):
    """From one list (id, at, left, right) the span around each anchor that other members share."""
    def run(table: pa.Table) -> pa.Table:
        ids, ats = table["id"].to_pylist(), table["at"].to_pylist()
        right = [Text(b, length) for b in table["right"].to_pylist()]
        left = [Text(b, length) for b in table["left"].to_pylist()]
        n = len(ids)
        order = suffix_order(right, length, GRAM)
        rank = [0] * n
        back = suffix_order(left, length)
        for r, i in enumerate(back):
            rank[i] = r
        before, after = [0] * n, [0] * n
        # Joining neighbours from the longest common string down: each group keeps its members by left order,
        # and a newcomer shares most with the one next to it.
        depths = [common(right[a], right[b], length) for a, b in zip(order, order[1:])]
        group = {i: [rank[i]] for i in order}
        head = list(range(n))

        def find(i: int) -> int:
            while head[i] != i:
                head[i] = head[head[i]]
                i = head[i]
            return i

        for k in sorted(range(n - 1), key=depths.__getitem__, reverse=True):
            ahead = depths[k]
            a, b = find(order[k]), find(order[k + 1])
            if len(group[a]) < len(group[b]):
                a, b = b, a
            large = group[a]
            for r in group.pop(b):
                at, i = bisect_left(large, r), back[r]
                for near in large[max(at - 1, 0):at + 1]:
                    j = back[near]
                    behind = common(left[i], left[j], length)
                    if behind + ahead >= length:
                        for x in (i, j):
                            before[x], after[x] = max(before[x], behind), max(after[x], ahead)
                large.insert(at, r)
            head[b] = a
        hit = [i for i in range(n) if after[i]]
        return pa.table({"id": pa.array([ids[i] for i in hit], pa.int64()), "start": pa.array([ats[i] - before[i] for i in hit], pa.int64()),
                         "end": pa.array([ats[i] + after[i] for i in hit], pa.int64())})
    return run


def _split(length: int):
    """From members of long lists and a range of starts (id, at, low, high, left, right), narrower ranges.

    Strings start ``low`` to ``high`` bytes before the anchor. ``list`` is the hash of the bytes that all of them
    have in common, ``reach`` that of all bytes of those that lie inside the text, which are ``start`` to ``end``.
    """
    def digest(data: bytes, *place: int) -> int:
        return int.from_bytes(hashlib.blake2b(data, digest_size=8, salt=b"%d,%d" % place).digest(), "big", signed=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, at, low, high, left, right in zip(*[c.to_pylist() for c in batch.columns]):
                data, zero, width = left[::-1] + right, len(left), -(-(high - low + 1) // PARTS)
                for a in range(low, high + 1, width):
                    b = min(a + width - 1, high)
                    first, last = max(a, length - len(right)), min(b, zero)
                    if first <= last:
                        out.append((i, at, a, b, digest(data[zero - a:zero - b + length], a, b),
                                    digest(data[zero - last:zero - first + length], first, last), at - last, at - first + length))
            names = ["id", "at", "low", "high", "list", "reach", "start", "end"]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 8)], names=names)
    return run


def repeated_spans(docs: DataFrame, length: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Spans (id, start, end) in bytes that cover every repeated string; spans of an id may overlap."""
    rows = keep(docs.mapInArrow(_anchor_rows(length), "id long, at long, key long, context long, before int, after int"))
    kinds = keep(rows.groupBy("key", "context").agg(F.count("*").alias("n"), F.min(F.struct("id", "at")).alias("first")))
    spans = rows.join(kinds.where("n > 1").select("key", "context"), ["key", "context"]).select(
        "id", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))

    several = kinds.groupBy(F.col("key").alias("list")).agg(F.count("*").alias("members")).where("members > 1")
    lists = kinds.select("first.*", F.col("key").alias("list"), F.lit(0).cast("long").alias("low"), F.lit(length - GRAM).cast("long").alias("high"))
    lists = keep(lists.join(several, "list"))

    while True:
        short = _around(docs, lists.where(F.col("members") <= LONG_LIST), length).select("list", "id", "at", "left", "right")
        # Written in each round, so that an executor holds the places of one round only.
        spans = spans.union(keep(short.groupBy("list").applyInArrow(_shared_strings(length), "id long, start long, end long")))
        crowded = lists.where(F.col("members") > LONG_LIST)
        if crowded.isEmpty():
            return spans
        parts = _around(docs, crowded, length).select("id", "at", "low", "high", "left", "right")
        parts = keep(parts.mapInArrow(_split(length), "id long, at long, low long, high long, list long, reach long, start long, end long"))
        alike = parts.groupBy("list", "reach").agg(F.count("*").alias("n"), F.min(F.struct("id", "at", "low", "high")).alias("first"))
        alike = keep(alike)
        spans = spans.union(parts.join(alike.where("n > 1").select("list", "reach"), ["list", "reach"]).select("id", "start", "end"))
        several = alike.groupBy("list").agg(F.count("*").alias("members")).where("members > 1")
        lists = keep(alike.select("list", "first.*").join(several, "list").select("id", "at", "list", "low", "high", "members"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text, spans) the text without its spans, which are joined where they meet."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts, sizes, removed, runs, digests = [], [], [], [], []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                data, kept, end, n = (text or "").encode(), [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if span[0] > end or not n:
                        kept.append(data[end:span[0]])
                        n += 1
                    end = max(end, span[1])
                rest = b"".join(kept) + data[end:]
                sizes.append(len(data))
                removed.append(len(data) - len(rest))
                runs.append(n)
                digests.append(hashlib.sha256(rest).hexdigest())
                texts.append(text if not n else rest.decode("utf-8", "ignore"))
            yield pa.record_batch([part.column(0), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(runs, pa.int64()), pa.array(digests, pa.string())], names=["id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """One row per text: id, text (what is left), n_bytes, n_removed, n_spans and kept_sha256 of the bytes left.

    Removes every byte inside a string of ``length`` bytes that starts at another place too, in the same text
    or another; strings are judged on the input. Strings are bytes, so a cut can fall inside a character: the
    digest has all bytes that are left, ``text`` leaves out the broken character. A null text has no bytes and
    stays null. Ids must be integers without repeats or nulls; ``length`` must exceed that of an anchor.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    with temporary_tables(docs.sparkSession, "passages") as keep:
        spans = repeated_spans(plain, length, keep).distinct().groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        spans = materialize(spans, "passages")
    marked = mark_listed(plain, spans, "id", "cut")  # the other texts stay where they are
    some = marked.where("cut").join(spans, "id", "left").select("id", "text", "spans")
    rest = marked.where("not cut").select("id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    out = some.union(rest).mapInArrow(
        _cut, "id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return out.withColumnRenamed("id", id_col)
