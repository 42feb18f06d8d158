"""Fill-in-the-middle examples and license notices against plain readings of the rules, on invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from tablewise.llm.infill import LineTree, infill_examples, restored_text
from tablewise.llm.licenses import NOTICES, SEGMENT, Template, scan_licenses
from tablewise.llm.textbytes import column_bytes

SCHEMA = "doc_id long, text string, id long, form string, n_words long, output string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "clash", 2, None) for i, t in enumerate(texts)], SCHEMA)


def test_lines_end_where_a_plain_count_says():
    r = random.Random(1)
    for text in ["", "\n", "a", "a\n", "\n\né", *("".join(r.choices("a é\n漢😀", k=r.randint(1, 200))) for _ in range(60))]:
        tree = LineTree(column_bytes(pa.array([text]))[0], block=r.choice([1, 3, 16]))
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert tree.lines == len(lines)
        for k in range(len(lines) + 1):
            head = "".join(lines[:k])
            assert tree.after(k) == (len(head.encode()), len(head))


def test_examples_follow_the_draws_and_restore_the_text(spark):
    r = random.Random(2)
    texts = [None, "", "one line", "a <S> inside\nb\n", "\n" * 5, "é\r\nü\n<", "漢字\n" * 20_000]
    texts += ["".join(r.choices("ab <PSM>\n\né", k=r.randint(1, 80))) for _ in range(200)]
    docs = table(spark, texts)
    got = {x.doc_id: x for x in infill_examples(docs, rate=90).withColumn("restored", restored_text()).collect()}
    forms = set()
    for i, text in enumerate(t or "" for t in texts):
        h = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        h = [int(h[k:k + 8], 16) for k in range(0, 32, 8)]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 50:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        x = got[i]
        assert (x.n, x.form, x.prefix_chars, x.middle_chars, x.output, x.restored) == (len(lines), *want, text)
        forms.add(x.form)
    assert forms == {"plain", "spm", "psm"} and len(got) == len(texts)
    assert infill_examples(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        infill_examples(docs, marks=("<P>", "<<S>", "<M>"))


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_notices_equal_brute_force(spark):
    r = random.Random(3)
    templates = [Template("p", "a b a"), Template("q", "c"), Template("long", "a b c d e f g a h", 0.75), Template("twin", "h g f e d c", 0.8), *NOTICES]
    texts = [None, "", " .,\n", "A-b.a b a", "c " * (2 * SEGMENT + 5), "a b " * SEGMENT + "a", NOTICES[6].words.upper(), "GNU\nGeneral Public, License é"]
    texts += [" ".join(r.choices("a b c d e f g h x y é Z".split(), k=r.randint(0, 60))) for _ in range(80)]
    texts += [" ".join(r.choices("a b c d e f g h x y".split() + ["w"] * 20, k=3 * SEGMENT))]
    got = {x.doc_id: (x.n_words, [tuple(n) for n in x.notices]) for x in scan_licenses(table(spark, texts), templates).collect()}
    for i, text in enumerate(texts):
        words, want = words_of(text), []
        for t, template in enumerate(templates):
            phrase = words_of(template.words)
            size, distinct = len(phrase), set(phrase)
            if template.share == 1:
                want += [(t, template.label, k, size, 1.0) for k in range(len(words)) if words[k:k + size] == phrase]
                continue
            for k in range(0, len(words), size):
                share = len(distinct & set(words[k:k + 2 * size])) / len(distinct)
                if share >= template.share:
                    want.append((t, template.label, k, 2 * size, share))
        assert got[i] == (len(words), sorted(want)), i
    assert scan_licenses(table(spark, texts).limit(0)).count() == 0
    assert scan_licenses(spark.createDataFrame([(None, "cc0 1.0 universal"), (None, "cc0 1.0 universal")], "doc_id string, text string")).count() == 2
