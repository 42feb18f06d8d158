"""Byte-level BPE encoding and decoding with public rank files.

A text is cut into pre-tokens, and each of them starts as single bytes. The two neighbours whose union has
the lowest rank merge first, the leftmost of equals. A pre-token can be as long as its text, so the next merge
must be found without a scan: every rank has a bucket of positions in a linked list, and a bitmap in two
levels of 256-bit words marks the ranks with a bucket. Two find-first-set steps give the lowest rank; an
entry whose neighbours have merged since is stale and skipped. Short pre-tokens, which are nearly all, are
scanned instead: that costs less than the buckets.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are cut into pre-tokens. Words come first: no other part can start with a letter, so the order is free.
PATTERN = r""" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
#: Encoded pre-tokens that a worker remembers; about 180 bytes each.
REMEMBERED = 1_000_000
#: Pre-tokens of up to this many bytes are scanned for the next merge.
SHORT = 64


def parse_ranks(lines: str) -> dict[bytes, int]:
    """Ranks by token, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line.strip())}


def _merge_short(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    get, never = ranks.get, 1 << 62
    parts = [token[i:i + 1] for i in range(len(token))]
    pairs = [get(token[i:i + 2], never) for i in range(len(token) - 1)]  # rank of each part and the next together
    while pairs and (lowest := min(pairs)) != never:
        at = pairs.index(lowest)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = get(parts[at] + parts[at + 1], never)
        if at:
            pairs[at - 1] = get(parts[at - 1] + parts[at], never)
    return [ranks[part] for part in parts]


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token."""
    if (whole := ranks.get(token)) is not None:
        return [whole]
    n = len(token)
    if n <= SHORT:
        return _merge_short(token, ranks)
    end = list(range(1, n + 1))  # where the part that starts here ends
    before = list(range(-1, n))
    pair = [-1] * n  # rank of this part and the next together; -1 if they never merge
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    top = 0

    get = ranks.get
    for i in range(n - 1):
        if (rank := get(token[i:i + 2])) is not None:
            pair[i] = rank
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
    for word in words:
        top |= 1 << word
    while top:
        word = (top & -top).bit_length() - 1
        bits = words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        if len(bucket) > 1:
            at = heappop(bucket)
        else:
            at = bucket[0]
            del buckets[rank]
            words[word] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
        if pair[at] != rank:  # stale
            continue
        middle = end[at]
        last = end[at] = end[middle]
        pair[middle] = pair[at] = -1
        if last < n:
            before[last] = at
        for i, stop in ((at, end[last] if last < n else 0), (before[at], last)):
            if i < 0 or not stop:
                continue
            rank = get(token[i:stop])
            if rank is None:
                pair[i] = -1
            elif rank != pair[i]:
                pair[i] = rank
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    word = rank >> 8
                    words[word] = words.get(word, 0) | 1 << (rank & 255)
                    top |= 1 << word
    ids, at = [], 0
    while at < n:
        ids.append(ranks[token[at:end[at]]])
        at = end[at]
    return ids


class Encoder(dict):
    """Encodes texts; as a dictionary, it holds the ids of pre-tokens seen before, four bytes each."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        self.ranks, self.cut = ranks, regex.compile(pattern).findall

    def __missing__(self, part: str) -> bytes:
        ids = np.array(merge_bytes(part.encode(), self.ranks), np.int32).tobytes()
        if len(part) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.cut(text))), np.int32)


_encoders: dict[int, Encoder] = {}


def _read_ranks(path: str) -> str:
    with open(path, encoding="ascii") as lines:
        return lines.read()


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Columns id and tokens (array of ids) for every row.

    Special tokens in a text are ordinary text. Null and empty texts have no tokens; repeated rows are each
    encoded; other columns are left out.
    """
    lines = docs.sparkSession.sparkContext.broadcast(_read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((lines.value, pattern))
        if key not in _encoders:  # workers serve many tasks
            _encoders.clear()
            _encoders[key] = Encoder(parse_ranks(lines.value), pattern)
        encode = _encoders[key].encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], names=["id", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, tokens array<int>")
    return out.withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """Columns id, tokens and decoded (the bytes that the ids stand for); null tokens give no bytes.

    An id outside the vocabulary fails the job.
    """
    lines = encoded.sparkSession.sparkContext.broadcast(_read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parse_ranks(lines.value)
        by_id = np.full(max(ranks.values(), default=0) + 1, None, object)
        by_id[list(ranks.values())] = list(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [b"".join(by_id[ids.values.to_numpy()].tolist()) if ids.is_valid else b"" for ids in part.column(1)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.binary())], names=["id", "tokens", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    out = encoded.select(F.col(id_col).alias("id"), F.col(tokens).alias("tokens")).mapInArrow(run, f"id {kind}, tokens array<int>, decoded binary")
    return out.withColumnsRenamed({"id": id_col, "tokens": tokens})
