"""Deal rows into shards of bounded size by extendible hashing.

Rows go by the leading bits of a hash. A bucket that holds too many bytes splits on one more bit, and only
that bucket; all others keep their rows. The directory maps every prefix to its shard.

Bits are looked at ``STEP`` at a time: one pass sums bytes by prefix, at most 2**STEP sums for each bucket
that is still too large, and the split depth of each follows from those sums. Further passes read only rows
of buckets that are too large even then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.session import materialize

STEP = 12
BITS = 60


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits)


def assign_shards(rows: DataFrame, id_col: str = "doc_id", text: str = "text", limit: int = 32 << 20) -> DataFrame:
    """Columns id, shard (its hash prefix as bits), n_bytes, shard_bytes and fits, for every row.

    Every shard holds at most ``limit`` bytes of text, unless it cannot be split: a single larger text, or
    rows that are equal in id and text, which share all bits. Those have ``fits`` false. Null texts have 0
    bytes; null ids are hashed like any other; an empty table has no shards.
    """
    sized = materialize(rows.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("hash"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")), "shard_rows")
    placed, left, bits = None, sized, 0
    while True:
        bits += STEP
        cells = left.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        at = F.explode(F.sequence(F.lit(0 if bits == STEP else 1), F.lit(STEP))).alias("more")
        sums = cells.select("cell", "bytes", "rows", at).withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {STEP} - more)"))
        whole = sums.groupBy("more", "bucket").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
        final = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | F.lit(bits >= BITS) & (F.col("more") == STEP)
        found = sums.join(whole, ["more", "bucket"]).where(final).groupBy("cell").agg(F.min_by(F.struct("more", "bucket", "shard_bytes"), "more").alias("s"))
        depth = F.col("s.more") + (bits - STEP)
        name = F.when(depth > 0, F.right(F.lpad(F.bin("s.bucket"), 64, "0"), depth)).otherwise("")
        directory = materialize(found.select("cell", name.alias("shard"), F.col("s.shard_bytes").alias("shard_bytes")), "shard_directory")
        keyed = left.withColumn("cell", _prefix(bits))
        here = keyed.join(directory, "cell").select("id", "shard", "n_bytes", "shard_bytes")
        placed = here if placed is None else placed.union(here)
        left = keyed.join(directory, "cell", "left_anti").select("id", "hash", "n_bytes")
        if bits >= BITS or left.isEmpty():
            return placed.select(F.col("id").alias(id_col), "shard", "n_bytes", "shard_bytes", (F.col("shard_bytes") <= limit).alias("fits"))
