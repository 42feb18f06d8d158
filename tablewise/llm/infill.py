"""Turn texts into fill-in-the-middle training examples, and back.

A text is cut after two of its lines into prefix, middle and suffix, which are written in another order so that
a model learns to fill the middle. A Fenwick tree over blocks of bytes counts the lines that end and the
characters that begin in each block. Descending it by binary lifting finds the block of a cut and the characters
before it, and only that block is searched for the boundary itself, so long texts cost one pass whatever the
number of cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.textbytes import column_bytes

BLOCK = 4096
#: Written before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


class LineTree:
    """Finds where a number of lines end in the UTF-8 bytes of a text; a last line may lack its line end."""

    def __init__(self, data: np.ndarray, block: int = BLOCK):
        self.data, self.block = data, block
        starts = np.arange(0, len(data), block)
        counts = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            counts[1:, 0] = np.add.reduceat(data == 10, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)
        sums = counts.cumsum(axis=0)
        at = np.arange(len(sums))
        self.tree = (sums - sums[at - (at & -at)]).tolist()
        ended, self.chars = sums[-1].tolist()
        self.lines = ended + bool(len(data) and data[-1] != 10)

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if lines >= self.lines:
            return len(self.data), self.chars
        if lines <= 0:
            return 0, 0
        at = chars = 0
        step = 1 << (len(self.tree) - 1).bit_length() - 1
        while step:
            if at + step < len(self.tree) and self.tree[at + step][0] < lines:
                at += step
                lines -= self.tree[at][0]
                chars += self.tree[at][1]
            step >>= 1
        start = at * self.block
        size = int(np.flatnonzero(self.data[start:start + self.block] == 10)[lines - 1]) + 1
        return start + size, chars + int(np.count_nonzero((self.data[start:start + size] & 0xC0) != 0x80))


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]


def _rearrange(rate: int, suffix_first: int, marks: tuple[str, str, str]):
    p, s, m = (x.encode() for x in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                data, offsets = column_bytes(part.column(1))
                rows = []
                for a, b, h1, h2, h3, h4 in zip(offsets[:-1], offsets[1:], *(c.to_pylist() for c in part.columns[2:])):
                    text = data[a:b]
                    tree, raw = LineTree(text), text.tobytes()
                    n = tree.lines
                    if not raw or h3 % 100 >= rate or p in raw or s in raw or m in raw:
                        rows.append((n, "plain", None, None, raw))
                        continue
                    (cut, before), (end, upto) = (tree.after(k) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                    prefix, middle, suffix = raw[:cut], raw[cut:end], raw[end:]
                    if h4 % 100 < suffix_first:
                        rows.append((n, "spm", before, upto - before, b"".join((s, suffix, p, prefix, m, middle))))
                    else:
                        rows.append((n, "psm", before, upto - before, b"".join((p, prefix, s, suffix, m, middle))))
                n, form, before, inside, output = zip(*rows)
                yield pa.record_batch([part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()), pa.array(inside, pa.int64()),
                                       pa.array(output, pa.binary()).cast(pa.string())], names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def infill_examples(docs: DataFrame, id_col: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100, suffix_first: int = 50,
                    marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per text: id, n (lines), form, prefix_chars, middle_chars and output.

    ``rate`` per cent of the texts are cut; of these, ``suffix_first`` per cent start with the suffix (form ``spm``),
    the others with the prefix (``psm``). What happens to a text depends on its id and the seed alone, so repeated
    ids are cut at like places. Texts that are not cut, are empty or contain a mark stay as they are (``plain``, and
    no counts of characters). A null text is empty, a null id counts as an empty one. Other columns are left out.
    """
    if len(set(marks)) < 3 or any(x[:1] in y[1:] or not x for x in marks for y in marks):
        raise ValueError("marks must differ, and none may contain the first character of a mark further on")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), *_draws(id_col, seed))
    out = rows.mapInArrow(_rearrange(rate, suffix_first, marks), f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return out.withColumnRenamed("id", id_col)


def restored_text(form: Column | str = "form", output: Column | str = "output", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from, rebuilt from its form and output."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    p, s, m = marks
    between = lambda a, b: F.substring_index(F.substring_index(output, b, 1), a, -1)
    middle = F.substring_index(output, m, -1)
    return (F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
            .when(form == "spm", F.concat(between(p, m), middle, between(s, p))).otherwise(output))
