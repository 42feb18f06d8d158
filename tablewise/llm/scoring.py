"""Score texts by a language model that learns from the same collection.

A text is its words, A-Z lower-cased, and an end. The model is a causal self-attention network over subword
ids. A plain word-frequency score stands beside it as a yardstick. Both learn from one part of the texts, so
the rest shows how well they do on texts they have not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.attention import BATCH, STEPS, WINDOW, Attention, frequent, group_ids, train, untrained
from tablewise.llm.byte_pairs import PATTERN, parse_ranks
from tablewise.llm.textbytes import column_bytes, word_hashes
from tablewise.session import materialize, temporary_tables

#: Words as frequent as one in this many are looked up on the spot. There can be no more of them than this.
FREQUENT = 200_000
#: Words whose ids a worker remembers; about 150 bytes each.
REMEMBERED = 300_000
#: Texts are dealt to training runs in parts of this many ids.
PART = 4000
#: Ids that one training run reads once. A collection with fewer is read more than once.
RUN = STEPS * BATCH * WINDOW


class Subwords(dict):
    """Ids of words by a rank file, each word with the space before it; the end of a text has the next free id."""

    def __init__(self, lines: str):
        super().__init__()
        ranks = parse_ranks(lines)
        self.end = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(" " + word.decode()), np.int32).tobytes()
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        return np.frombuffer(b"".join(map(self.__getitem__, words)) + np.int32(self.end).tobytes(), np.int32)


_subwords: dict[int, Subwords] = {}


def _known(lines: str) -> Subwords:
    if hash(lines) not in _subwords:  # workers serve many tasks
        _subwords.clear()
        _subwords[hash(lines)] = Subwords(lines)
    return _subwords[hash(lines)]


def _pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _together(texts: Iterable[np.ndarray], size: int = 100_000) -> Iterator[list[np.ndarray]]:
    """Texts in groups that end as soon as they have ``size`` ids, so that short texts share their overhead and long ones their memory with few."""
    some, total = [], 0
    for ids in texts:
        some.append(ids)
        total += len(ids)
        if total >= size:
            yield some
            some, total = [], 0
    if some:
        yield some


def corpus_counts(docs: DataFrame, lines: Broadcast) -> DataFrame:
    """Counts over all texts: (subword, key, n). Keys are word hashes, or pairs of subword ids: the first times their number, plus the second."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _known(lines.value)
        for part in _pieces(batches, 1000):
            hashes, _ = word_hashes(*column_bytes(part.column(1)))
            keys, n = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch([pa.array(np.zeros(len(keys), bool)), pa.array(keys), pa.array(n)], names=["subword", "key", "n"])
            end = np.array([subwords.end], np.int32)
            ids = np.concatenate([end, *map(subwords.of, part.column(1).to_pylist())])  # each text follows an end
            keys, n = np.unique(ids[:-1].astype(np.int64) * (subwords.end + 1) + ids[1:], return_counts=True)
            yield pa.record_batch([pa.array(np.ones(len(keys), bool)), pa.array(keys), pa.array(n)], names=["subword", "key", "n"])

    return docs.mapInArrow(run, "subword boolean, key long, n long").groupBy("subword", "key").agg(F.sum("n").alias("n"))


def training_parts(docs: DataFrame, lines: Broadcast, classes: np.ndarray, runs: int) -> DataFrame:
    """All parts of all texts, dealt to runs by hash: (run, key, opens, closes, classes), a byte for the class of each id."""
    shared = docs.sparkSession.sparkContext.broadcast(classes.astype(np.uint8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _known(lines.value)
        for batch in _pieces(batches):
            rows = []
            for id_, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = shared.value[subwords.of(text)]
                for at in range(0, len(line), PART):
                    key = int.from_bytes(blake2b(f"{id_} {at}".encode(), digest_size=7).digest())
                    rows.append((key % runs, key, at == 0, at + PART >= len(line), line[at:at + PART].tobytes()))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()))],
                                  names=["run", "key", "opens", "closes", "classes"])

    return docs.mapInArrow(run, "run int, key long, opens boolean, closes boolean, classes binary")


def _line(parts: list[tuple[int, bool, bool, bytes]], end: int) -> np.ndarray:
    """Parts (key, opens, closes, classes) in a row, with the class of an end before each text."""
    closed, line = False, []
    for _, opens, closes, classes in sorted(parts):
        line += [bytes([end]), classes] if opens and not closed else [classes]
        closed = closes
    return np.frombuffer(b"".join(line), np.uint8)


def fit_together(model: Attention, parts: DataFrame, runs: int, end: int) -> Attention:
    """Train on all parts: one run first, then as many at a time as are done, each from the mean of the last ones.

    Weights are added up as whole numbers, so that the order of the runs does not change the mean.
    """
    names, done = sorted(model.weights), 0
    while done < runs:
        now = min(max(done, 1), runs - done)
        start, rate = parts.sparkSession.sparkContext.broadcast(model), 0.003 if done else 0.01

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))]
            if rows:
                fitted = train(start.value, _line(rows, int(start.value.classes[end])), rate)
                flat = np.concatenate([fitted.weights[n].ravel() for n in names]).astype(float)
                yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(np.rint(flat * 2**24).astype(np.int64))], names=["at", "weight"])

        some = parts.where(F.col("run").between(done, done + now - 1)).repartitionById(now, F.col("run") - done)
        fitted = some.select("key", "opens", "closes", "classes").mapInArrow(run, "at long, weight long").groupBy("at").agg((F.sum("weight") / F.count("*")).alias("weight"))
        fitted = fitted.orderBy("at").toArrow()["weight"].to_numpy() / 2**24
        if len(fitted):
            cuts = np.cumsum([model.weights[n].size for n in names])[:-1]
            model = Attention(model.classes, {n: x.reshape(model.weights[n].shape).astype(np.float32) for n, x in zip(names, np.split(fitted, cuts))})
        done += now
    return model


def learn(docs: DataFrame, pairs: DataFrame, lines: Broadcast, end: int, keep: Callable[[DataFrame], DataFrame]) -> Attention:
    """The model of texts (id, text) whose subword pairs (before, after, n) are counted."""
    size = end + 1
    columns = lambda df: [c.to_numpy() for c in df.toArrow().columns]
    ids, n = columns(pairs.groupBy("after").agg(F.sum("n").alias("n")))
    times = np.bincount(ids, n, minlength=size)
    _, cues = frequent(times)
    classes = group_ids(times, *columns(pairs.where(F.col("before").isin(cues.tolist())).select("before", "after", "n")))
    runs = max(1, round(times.sum() / RUN))
    model = fit_together(untrained(classes, times), keep(training_parts(docs, lines, classes, runs)), runs, end)

    named = docs.sparkSession.createDataFrame(pa.table({"before": np.arange(size, dtype=np.int32), "class": classes}))
    within = pairs.join(F.broadcast(named), "before").groupBy("class", "after").agg(F.sum("n").alias("n"))
    model.count_within(*columns(within))  # at most one row for each class and id
    return model


def score_texts(docs: DataFrame, ranks_path: str, held_out: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Scores are log10 probabilities. ``base_score`` takes each word by its frequency among the texts that are not
    ``held_out``, plus a half; ``n_known`` counts words found there. ``score`` is the model's. Its network, its classes
    and the frequencies within them all come from the whole of those texts.
    Null and empty texts are an end alone. Ids must be integers without repeats or nulls.
    """
    spark = docs.sparkSession
    with open(ranks_path, encoding="ascii") as ranks:
        lines = spark.sparkContext.broadcast(ranks.read())
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    with temporary_tables(spark, "scoring") as keep:
        learned = plain.where("not held_out").select("id", "text")
        counts = keep(corpus_counts(learned, lines))
        words = counts.where("not subword").select("key", "n")
        texts = learned.count()
        total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        total, distinct = total + texts, distinct + (texts > 0)
        frequent = np.array(words.where(F.col("n") * FREQUENT >= total).orderBy("key").collect(), np.int64).reshape(-1, 2)

        end_id = Subwords(lines.value).end
        pairs = counts.where("subword").select(
            F.expr(f"int(key div {end_id + 1})").alias("before"), (F.col("key") % (end_id + 1)).cast("int").alias("after"), "n")
        model = learn(learned, pairs, lines, end_id, keep)
        shared = spark.sparkContext.broadcast((model, frequent))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            subwords, (model, frequent) = _known(lines.value), shared.value
            for part in _pieces(batches):
                scores = [model.score(some, subwords.end) for some in _together(map(subwords.of, part.column(1).to_pylist()))]
                hashes, first = word_hashes(*column_bytes(part.column(1)))
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(frequent[:, 0], hashes), max(len(frequent) - 1, 0))
                found = frequent[at, 0] == hashes if len(frequent) else np.zeros(len(hashes), bool)
                logs = np.concatenate([[0], np.cumsum(np.where(found, np.log10(frequent[at, 1] + 0.5) if len(frequent) else 0, 0))])
                seen, rare = np.concatenate([[0], np.cumsum(found)]), hashes[~found]
                ends = (first - seen[first]).astype(np.int32)
                yield pa.record_batch(
                    [part.column(0), part.column(2), pa.array(np.diff(first) + 1), pa.array(np.diff(seen[first])), pa.array(np.diff(logs[first])),
                     pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(pa.array(ends), pa.array(rare))],
                    names=["id", "held_out", "n_tokens", "known", "logs", "score", "rare"])

        scored = keep(plain.select("id", "text", "held_out").mapInArrow(
            run, "id long, held_out boolean, n_tokens long, known long, logs double, score double, rare array<long>"))
        # Words that are frequent in what was learned are not among these, so each place is joined as it is.
        rest = scored.select("id", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("id").agg(
            F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
        end = float(np.log10(texts + 0.5))
        base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))
        out = scored.join(rest, "id", "left").select(
            F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
        return materialize(out, "scoring")
