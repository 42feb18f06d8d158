"""Count the tokens of a unigram vocabulary without building them.

The best segmentation of a word is the one whose pieces have the highest total score. An Aho-Corasick
automaton names all pieces that end at each character; dynamic programming carries the best score and the
number of pieces that gave it. Ties go to the longer last piece. A character that no piece covers costs ten
more than the worst piece and counts as its bytes. No piece has a space after another character, so each word
counts on its own, together with all spaces before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_PENALTY = 10.0
#: Counted words that a worker remembers; about 150 bytes each.
REMEMBERED = 1_000_000


def read_pieces(model_path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class WordCounts(dict):
    """Number of tokens by word, worked out when a word is first asked for; one space before it is understood."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        text = "\u2581" + word.replace(" ", "\u2581")
        n = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for last, piece in self.automaton.iter(text):
            ending[last].append(piece)
        best, count = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            top = None
            single = False
            for size, score in sorted(ending[end - 1], reverse=True):
                single |= size == 1
                total = best[end - size] + score
                if top is None or total > top:
                    top, pieces = total, count[end - size] + 1
            if not single:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, pieces = total, count[end - 1] + len(text[end - 1].encode())
            best[end], count[end] = top, pieces
        if n < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count[n]
        return count[n]

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.removeprefix(" ")
        if "  " not in text and text[-1:] not in ("", " ") and text[:1] != " ":
            return sum(map(self.__getitem__, text.split(" ")))
        return sum(self[part[1:]] for part in re.findall(" +[^ ]*", " " + text))


_counters: dict[int, WordCounts] = {}


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns id, n_tokens and n_chars for every row; null and empty texts have 0 tokens, repeated rows repeat.

    Other columns are left out. Special tokens written in a text are ordinary text.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(pieces.value))
        if key not in _counters:  # workers serve many tasks
            _counters.clear()
            _counters[key] = WordCounts(pieces.value)
        count = _counters[key].of
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                yield pa.record_batch([part.column(0), pa.array([count(t) for t in texts], pa.int64()),
                                       pa.array([len(t or "") for t in texts], pa.int64())], names=["id", "n_tokens", "n_chars"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, n_tokens long, n_chars long")
    return out.withColumnRenamed("id", id_col)
