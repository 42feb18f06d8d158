"""Near-duplicate texts by bottom-k sketches of their word shingles.

One hash function orders all shingles; a text's sketch is its ``SKETCH`` smallest values. Two texts whose
sets agree in at least three quarters of their union have about three quarters of the smallest values of
that union in both sketches, and fewer than ``SHARED`` of them with a chance below one in a hundred million.

Candidates come from inverted lists, value to texts. Each text enters only the lists of its rarest values:
so many that two texts with ``SHARED`` common values must meet in one of them. A line or passage found in
a great many texts therefore brings no pairs, unless texts consist mostly of such matter. Those few are
searched again by their whole sets, with the same prefix rule and exact bounds. In long lists that are left,
texts are compared with a leader first; Jaccard distance obeys the triangle inequality, and texts that are
closer to each other than to the leader share many of their differences from it. Both rule out nearly all
other pairs. All candidates are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.components import connected_components
from tablewise.llm.textbytes import column_bytes, mix, word_hashes
from tablewise.operators.relate import has_at_most
from tablewise.session import materialize, temporary_tables

SHINGLE = 5
SKETCH = 32
SHARED = 10
LONG_LIST = 32
LEADER_ROUNDS = 3
#: Ids of texts to compare are sent to every executor up to this number, at 8 bytes each.
BROADCAST_IDS = 1_000_000

Keep = Callable[[DataFrame], DataFrame]
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles."""
    hashes, first = word_hashes(*column_bytes(column))
    n = max(len(hashes) - SHINGLE + 1, 0)
    windows = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        windows = windows * _STEP + hashes[k:n + k]
    windows = mix(windows).view(np.int64)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE:
            yield np.unique(windows[a:b - SHINGLE + 1])
        elif b > a:  # fewer words: all of them are one shingle
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = np.uint64((int(whole) * int(_STEP) + int(h)) & (2**64 - 1))
            yield mix(np.array([whole])).view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64)))


def _pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        sizes, prints, checks, parts = [], [], [], []
        for s in _shingle_sets(batch.column(1)):
            u = s.view(np.uint64)
            sizes.append(len(s))
            prints.append(int(u.sum(dtype=np.uint64).view(np.int64)))
            checks.append(int(mix(u).sum(dtype=np.uint64).view(np.int64)))
            parts.append(s[:SKETCH])
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(checks, pa.int64()), _lists(parts)],
                              names=["id", "n", "print", "check", "sketch"])


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        yield pa.record_batch([batch.column(0), _lists(list(_shingle_sets(batch.column(1))))], names=["id", "shingles"])


def _rarest(postings: DataFrame, keep: Column) -> DataFrame:
    """Postings (value, id, n) of each text's rarest values, with the length of their lists; single ones go."""
    lists = postings.groupBy("value").agg(F.count("*").alias("texts"))
    ranked = postings.join(lists, "value").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("values"))
    return ranked.select("id", "n", F.explode(F.slice("values", F.lit(1), keep)).alias("v")).select("id", "n", "v.*").where("texts > 1")


def _pairs(postings: DataFrame) -> DataFrame:
    """All pairs a < b within short lists whose sizes allow the similarity."""
    right = postings.select("value", F.col("id").alias("b"), F.col("n").alias("nb"))
    left = postings.select("value", F.col("id").alias("a"), F.col("n").alias("na"))
    fits = (F.col("a") < F.col("b")) & (4 * F.least("na", "nb") >= 3 * F.greatest("na", "nb"))
    return left.join(right, "value").where(fits).select("a", "b").distinct()


def _measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs with the size of the intersection and of the union of their full sets."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b").withColumn("common", common)
            .withColumn("all", F.size("sa") + F.size("sb") - F.col("common")).drop("sa", "sb"))


LINKED = "100 * common >= 75 * `all`"


def _by_leaders(lists: DataFrame, sets: DataFrame, keep: Keep) -> tuple[DataFrame, DataFrame]:
    """From long lists (value, id, n), links to leaders and the distances (leader, id, n, d) to them.

    The last texts that no leader is linked with form lists of their own, which come back as the pairs in them.
    """
    links = distances = None
    for _ in range(LEADER_ROUNDS):
        if lists.isEmpty():
            break
        leaders = lists.groupBy("value").agg(F.min("id").alias("leader"))
        led = lists.join(leaders, "value").where("id <> leader")
        measured = _measure(led.select(F.col("leader").alias("a"), F.col("id").alias("b"), "n").distinct(), sets)
        measured = keep(measured.select(F.col("a").alias("leader"), F.col("b").alias("id"), "n", (1 - F.col("common") / F.col("all")).alias("d"),
                                        F.expr(LINKED).alias("linked")))
        lists = keep(led.join(measured.where("not linked").select("leader", "id"), ["leader", "id"]).select("value", "id", "n"))
        links = measured if links is None else links.union(measured)
    return links, lists


def _differences(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (leader, id, n, d) once for each shingle that only the text or only its leader has.

    ``differ`` is the number of these shingles and ``led`` the leader's number of shingles.
    """
    own = sets.select("id", F.col("shingles").alias("own"))
    led = sets.select(F.col("id").alias("leader"), F.col("shingles").alias("others"))
    both = rows.join(own, "id").join(led, "leader")
    values = F.concat(F.array_except("own", "others"), F.array_except("others", "own"))
    both = both.select("leader", "id", "n", "d", F.size("others").alias("led"), values.alias("values"))
    return both.select("leader", "id", "n", "d", "led", F.size("values").alias("differ"), F.explode("values").alias("value"))


def _without_commonest(differences: DataFrame, lists: DataFrame, spare: str) -> DataFrame:
    """Each text's differences that occur in ``lists``, less the ``spare`` commonest of them."""
    counted = differences.join(lists, ["leader", "value"]).withColumn("spare", F.expr(spare).cast("int"))
    ranked = counted.groupBy("leader", "id", "n", "d", "spare").agg(F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("values"))
    first = F.slice("values", F.lit(1), F.greatest(F.size("values") - F.col("spare"), F.lit(0)))
    return ranked.select("leader", "id", "n", "d", F.explode(first).alias("v")).select("leader", "id", "n", "d", "v.value")


def _beyond_leaders(measured: DataFrame, groups: DataFrame, sets: DataFrame, keep: Keep) -> DataFrame:
    """Pairs that may still join two groups: a text linked with a leader, and one near that leader in another group.

    Texts within a quarter of each other differ by at most a quarter in their distance to any leader. They also
    share differences from it. Sets of sizes A and B are linked if at most (A + B) / 7 shingles are in only one of
    them. So if B differs from the leader's L by more than (B + L) / 7 and A in x shingles, a linked pair shares more than
    (7x + L - A) / 14 of these differences; seen from B with y, at least (7y - L - B) / 14. Each side therefore looks up
    its rarest differences only and can spare that many less one: mostly those words that a text alone has changed remain.
    """
    group = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"{name}_group"))
    outer = measured.where("not linked and d <= 0.5000001").join(group("leader"), "leader", "left").join(group("id"), "id", "left")
    outer = outer.where("coalesce(leader_group, leader) <> coalesce(id_group, id)").select("leader", "id", "n", "d")
    outer = keep(_differences(outer, sets))
    lists = keep(outer.groupBy("leader", "value").agg(F.count("*").alias("texts")))
    inner = measured.where("linked").select("leader", "id", "n", "d").join(lists.select("leader").distinct(), "leader", "left_semi")
    inner = _without_commonest(_differences(inner, sets), lists, "floor((7 * differ + led - n) / 14)")
    outer = _without_commonest(outer, lists, "greatest(ceil((7 * differ - led - n) / 14) - 1, 0)")
    inner = inner.select("leader", "value", F.col("id").alias("a"), F.col("n").alias("na"), F.col("d").alias("da"))
    outer = outer.select("leader", "value", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("d").alias("db"))
    near = inner.join(outer, ["leader", "value"]).where("db - da <= 0.2500001 and 4 * least(na, nb) >= 3 * greatest(na, nb)")
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: id, n_shingles and component (the smallest id reachable over links).

    A link joins two texts whose sets of distinct five-word shingles agree in 75 per cent of their union or
    more; A-Z count as a-z. A text of fewer than five words is one shingle. Null and empty texts have no
    shingles and no links. Texts with equal sets share a component. Ids must be integers without repeats or nulls.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    with temporary_tables(docs.sparkSession, "near_duplicates") as keep:
        return materialize(_linked(plain, keep), "near_duplicates").withColumnRenamed("id", id_col)


def _linked(plain: DataFrame, keep: Keep) -> DataFrame:
    texts = keep(plain.mapInArrow(_sketch, "id long, n long, print long, check long, sketch array<long>"))
    classes = texts.where("n > 0").groupBy("n", "print", "check").agg(F.min("id").alias("class"))
    firsts = keep(texts.join(classes.select("class"), F.col("id") == F.col("class")).select("id", "n", "sketch"))

    postings = firsts.select("id", "n", F.explode("sketch").alias("value"))
    shared = F.least(F.lit(SHARED), F.ceil(F.col("n") * 0.75).cast("int"))
    rare = keep(_rarest(postings, F.least(F.col("n"), F.lit(SKETCH)).cast("int") - shared + 1))
    candidates = _pairs(rare.where(F.col("texts") <= LONG_LIST))
    # The sketch of the union estimates how similar two texts are.
    left = firsts.select(F.col("id").alias("a"), F.col("sketch").alias("sa"))
    right = firsts.select(F.col("id").alias("b"), F.col("sketch").alias("sb"))
    smallest = F.slice(F.sort_array(F.array_union("sa", "sb")), 1, SKETCH)
    common = F.size(F.array_intersect(smallest, F.array_intersect("sa", "sb")))
    enough = common >= F.least(F.lit(SHARED), F.ceil(F.size(smallest) * 0.75))
    candidates = keep(candidates.join(left, "a").join(right, "b").where(enough).select("a", "b"))

    common_matter = rare.where(F.col("texts") > LONG_LIST).select("id").distinct()
    wanted = keep(candidates.select(F.explode(F.array("a", "b")).alias("id")).union(common_matter).distinct())
    wanted = F.broadcast(wanted) if has_at_most(wanted, BROADCAST_IDS) else wanted
    sets = keep(plain.join(wanted, "id", "left_semi").mapInArrow(_full, "id long, shingles array<long>"))

    heavy = sets.join(common_matter, "id", "left_semi").select("id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("value"))
    rest = keep(_rarest(heavy, (F.col("n") - F.ceil(F.col("n") * 0.75) + 1).cast("int")))
    measured, last = _by_leaders(rest.where(F.col("texts") > LONG_LIST).select("value", "id", "n"), sets, keep)
    candidates = candidates.union(_pairs(rest.where(F.col("texts") <= LONG_LIST))).union(_pairs(last))
    found = _measure(candidates.distinct(), sets).where(LINKED).select("a", "b")
    if measured is not None:
        found = keep(found.union(measured.where("linked").select("leader", "id")).distinct())
        further = _beyond_leaders(measured, connected_components(found, keep), sets, keep)
        found = found.union(_measure(further, sets).where(LINKED).select("a", "b"))

    groups = connected_components(found, keep).withColumnRenamed("id", "class")
    classes = classes.join(groups, "class", "left").select("n", "print", "check", F.coalesce("component", "class").alias("component"))
    return texts.join(classes, ["n", "print", "check"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
