"""Tokens, quality rules, shards, chats, urls and scores on small invented rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tablewise.llm import byte_pairs, token_counts
from tablewise.llm.chats import render_conversations
from tablewise.llm.quality import judge_quality
from tablewise.llm.scoring import PART, Subwords, score_texts, training_parts
from tablewise.llm.shards import assign_shards
from tablewise.llm.urls import judge_urls

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    odd = [None, "", " ", "  a  b ", "漢字 😀\n\n x's", "<|endoftext|>", "ab" * 20_000, "a", "a"]
    return list(enumerate(odd + ["".join(r.choices(" \n\tabcdeéñthionß12 .#|", k=r.randint(0, 300))) for _ in range(60)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", 1, 2.0) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_words long, measure double")


def test_ids_equal_those_of_the_library_and_decode_to_the_text(docs, texts):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # of the vocabulary's own library
    with open(RANKS) as lines:
        encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_pairs.parse_ranks(lines.read()), special_tokens={})
    coded = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, RANKS), RANKS)
    got = {r.doc_id: (r.tokens, bytes(r.decoded)) for r in coded.collect()}
    assert got == {i: (encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts}
    assert byte_pairs.encode_texts(docs.limit(0), RANKS).count() == 0


def test_short_pre_tokens_merge_as_long_ones_do(monkeypatch):
    with open(RANKS) as lines:
        ranks = byte_pairs.parse_ranks(lines.read())
    r = random.Random(3)
    parts = [bytes(r.choices(b"aaeinth s\xc3\xa9", k=k)) for k in range(1, byte_pairs.SHORT + 1) for _ in range(20)]
    scanned = [byte_pairs.merge_bytes(p, ranks) for p in parts]
    monkeypatch.setattr(byte_pairs, "SHORT", 0)
    assert scanned == [byte_pairs.merge_bytes(p, ranks) for p in parts]


def test_counts_equal_those_of_the_library(docs, texts):
    pieces = token_counts.read_pieces(PIECES)
    low = min(s for _, s in pieces)
    model = models.Unigram([("<unk>", low), *pieces, *((f"<0x{i:02X}>", low) for i in range(256))], unk_id=0, byte_fallback=True)
    library = Tokenizer(model)
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="\u2581", prepend_scheme="always", split=False)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, PIECES).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts}
    assert token_counts.WordCounts(pieces).of("a    b") == 3


def test_quality_counts_and_verdicts(spark):
    clean = [f"{' '.join(f'w{(i * 7 + k * k) % 97}x{k}' for k in range(40))}." for i in range(80)]
    rows = [None, "", "few words", "a b c d e " * 9, "# $ % & | " + clean[0].replace(" ", " ### "), *clean]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, t in enumerate(rows):
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", t or "") if x]
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert got[i].base_failed == (len(w) < 10 or 5 * len(repeated) > len(w))
        assert got[i].kept == (i > 4)
    assert judge_quality(docs.limit(0)).count() == 0


def test_shards_hold_their_limit(docs):
    rows = assign_shards(docs, limit=2_000).collect()
    assert len(rows) == docs.count()
    held = Counter()
    for r in rows:
        held[r.shard] += r.n_bytes
    for r in rows:
        assert held[r.shard] == r.shard_bytes and r.fits == (r.shard_bytes <= 2_000)
        assert not any(o != r.shard and o.startswith(r.shard) for o in held)
    assert [r.n_bytes for r in rows if not r.fits] == [40_000]
    assert assign_shards(docs.limit(0)).count() == 0


def test_only_the_longest_snapshot_of_a_chat_is_rendered(spark):
    # Turns are made up for the test.
    chat = [("user", "hi"), ("assistant", None), (None, "more"), ("user", "hi")]
    rows = [(c, k, *chat[k]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for k in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("k", F.lit("clash"))
    got = {r.conv_id: (r.n_turns, r.copies, r.text) for r in render_conversations(turns).collect()}
    assert got == {2: (4, 2, "<|user|>\nhi<|end|>\n<|assistant|>\n<|end|>\n<|unknown|>\nmore<|end|>\n<|user|>\nhi<|end|>\n"),
                   5: (1, 1, "<|user|>\nother<|end|>\n")}
    assert render_conversations(turns.limit(0)).count() == 0


def test_a_missing_role_is_not_a_missing_text(spark):
    # Turns are made up for the test.
    rows = [(1, 0, None, "user"), (2, 0, "user", None), (2, 1, "assistant", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id for r in render_conversations(turns).collect()} == {1, 2}


def test_rules_decide_and_trees_learn_from_them(spark):
    urls = [None, "", "no address", "http://A.com", "http://a.com/x?y", "https://m.example.com/en/1", "http://www.EXAMPLE.com/en/2#z", "x://b.net/fr/", "x://bnet/fr/"]
    urls += [f"http://s{i}.example.com/{'en' if i % 2 else 'de'}/{i}" for i in range(60)] + [f"http://t{i}.org/en/{i}" for i in range(9)]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(9)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.com", "", None), ("a.com", "/x", "com/"), ("m.example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/2", "www.example.com/en/"), ("b.net", "/fr/", "net/fr/"), ("bnet", "/fr/", None)]
    assert all(rows[i].verdict == "block" for i in range(69, 78))  # other hosts, but in a folder that is blocked
    assert {r.verdict for r in judge_urls(pages.limit(3), rules).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_scores_of_texts(spark, docs, texts):
    got = {r.doc_id: r for r in score_texts(docs, RANKS, F.col("doc_id") % 5 == 1).collect()}
    words = {i: [w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if w] + [None] for i, t in texts}
    known = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in got.items()} == {
        i: (len(ws), sum(known[w] > 0 for w in ws), sum(known.values())) for i, ws in words.items()}
    assert all(r.score < 0 and r.base_score < 0 for r in got.values())
    assert score_texts(docs.limit(0), RANKS, F.lit(False)).count() == 0


def test_scores_learn_from_whole_texts_and_more_of_them_from_more(spark):
    with open(RANKS) as file:
        lines = spark.sparkContext.broadcast(file.read())
    subwords = Subwords(lines.value)
    text = " ".join(f"w{k % 77:03}" for k in range(8 * PART // 5))
    docs = spark.createDataFrame([(i, text) for i in range(400)], "id long, text string").repartition(4)
    classes = np.arange(subwords.end + 1) % 96
    whole = sorted(training_parts(docs.where("id = 3"), lines, classes, 1).collect(), key=lambda r: (not r.opens, r.closes))
    ids = subwords.of(text)
    assert sum(len(r.classes) for r in whole) == len(ids) and whole[0].classes == (classes[ids[:PART]]).astype(np.uint8).tobytes()
    few, many = (training_parts(docs.where(f"id < {n}"), lines, classes, 3).count() for n in (100, 400))
    assert few == 100 * len(whole) and many == 400 * len(whole)
