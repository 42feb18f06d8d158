"""Near-duplicates, repeated passages and benchmark items against brute force, on invented texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from tablewise.llm import near_duplicates, passages
from tablewise.llm.decontaminate import contamination
from tablewise.llm.suffix_order import Text, common, suffix_order
from tablewise.operators.relate import mark_listed

SCHEMA = "doc_id long, text string, id long, n long, spans string, value string"


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a line that most texts share, and odd rows; all made up for the test."""
    r = random.Random(7)
    words = lambda n: [r.choice("abcdefgh") + r.choice("aeiouéß") + r.choice(["", "n", "st"]) for _ in range(n)]
    line = " ".join(words(90))
    out = [None, "", "  \n\t ", "one", "one two three", "One  two\nTHREE", "x" * 30_000, "be " * 400]
    base = words(120)
    for k in range(40):  # a family of near copies
        w = list(base)
        for _ in range(k % 5):
            w[r.randrange(len(w))] = "edit" + str(r.randrange(9))
        out.append(" ".join(w))
    out += [line + "\n" + " ".join(words(r.randint(5, 60))) for _ in range(30)]
    out += [" ".join(words(r.randint(1, 200))) for _ in range(20)]
    return list(enumerate(out + out[50:55]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, "x", "y") for i, t in texts], SCHEMA)


@pytest.mark.parametrize("long_list", [32, 3])
def test_components_equal_brute_force(docs, texts, monkeypatch, long_list):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", long_list)
    sets = {}
    for i, t in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", lower(t or "")) if x]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component) for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("long_list", [500, 4])
def test_passages_equal_brute_force(docs, texts, monkeypatch, long_list):
    monkeypatch.setattr(passages, "LONG_LIST", long_list)
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[k:k + 400] for b in data.values() for k in range(len(b) - 399))
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        left = bytes(x for x, g in zip(b, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(b), len(b) - len(left), runs, hashlib.sha256(left).hexdigest()), i


def test_only_texts_with_places_to_read_or_cut_are_marked_for_the_joins(spark):
    rows = spark.range(-500, 20_000).union(spark.sql("select cast(null as long) id"))
    marked = mark_listed(rows, rows.where("id % 7 = 0"), "id", "listed")
    assert marked.count() == 20_501
    assert marked.where("id % 7 = 0 and not listed").isEmpty()
    assert marked.where("listed and (id is null or id % 7 != 0)").count() < 20


def test_passages_are_the_same_when_places_are_too_many_to_send(docs, monkeypatch):
    few = passages.remove_repeated_passages(docs).collect()
    monkeypatch.setattr(passages, "BROADCAST_PLACES", 0)
    assert sorted(passages.remove_repeated_passages(docs).collect(), key=lambda r: r.doc_id) == sorted(few, key=lambda r: r.doc_id)


def test_strings_sort_in_byte_order():
    for seed in range(300):
        r = random.Random(seed)
        base = bytes(r.choices(b"ab", k=60))
        rows = [base[:r.randint(0, 60)] + bytes(r.choices(b"ab\0", k=r.randint(0, 3))) for _ in range(r.randint(1, 30))]
        rows = [x[:60] for x in rows]
        built = [Text(x, 60) for x in rows]
        assert [rows[i] for i in suffix_order(built, 60)] == sorted(rows)
        assert common(built[0], built[0], 60) == len(rows[0])


def test_items_equal_brute_force(spark, docs, texts):
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    long = next(t for i, t in texts if i == 60)
    items = [(1, " ".join(long.split()[20:45])), (2, "One, two THREE!"), (2, "one"), (3, None), (4, "?!"), (None, "be be be"), (5, " ".join(long.split()[20:45]))]
    windows = {}
    for item, t in items:
        w = find(lower(t or ""))
        m = min(10, len(w))
        for k in range(len(w) - m + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + m]), set()).add(item)
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination(docs, frame).collect()}
    assert len(got) == len(texts)
    for i, t in texts:
        w, hit, found = find(lower(t or "")), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(str(x) for x in found if x is not None)), i


def test_items_that_share_an_id_are_all_found(spark):
    # The second item's shingles are rarer, at the same places in the item.
    first, second = (" ".join(f"{c}{k}" for k in range(10)) for c in "ab")
    docs = spark.createDataFrame([(1, first), (2, "x " + first), (3, second), (4, "a0 a1 a2")], "doc_id long, text string")
    for item in (7, None):
        items = spark.createDataFrame([(item, first), (item, second)], "item_id long, text string")
        got = {r.doc_id: (r.contaminated, r["items"]) for r in contamination(docs, items).collect()}
        names = [] if item is None else ["7"]
        assert got == {1: (True, names), 2: (True, names), 3: (True, names), 4: (False, [])}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.link_near_duplicates(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert contamination(none, items).count() == 0
    assert not any(r.contaminated for r in contamination(docs, items).collect())
