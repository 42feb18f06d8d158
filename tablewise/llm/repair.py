"""Find faults in logged conversations and repair their structure at the least cost.

Turns are put in order once, by a range partitioning that may cut a conversation anywhere, so a conversation of
any length is spread over tasks. Each piece of a conversation becomes a row of small symbols (see ``turn_edits``).
The costs of pieces are matrices; multiplying them tells each piece what the pieces after it will cost, and from
that follow its own edits. Texts are only read again to write the repaired turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm import turn_edits
from tablewise.session import materialize, temporary_tables

SPACES = " \t\n\v\f\r"
#: Most turns of a conversation that are handled together.
PIECE = 4096
#: Room for the edits of a piece; before each turn and after the last, at most three are inserted.
STEPS = 4 * PIECE + 4

Keep = Callable[[DataFrame], DataFrame]


def _stripped(text: str) -> Column:
    return F.rtrim(F.col(text), F.lit(SPACES))


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with ``at``, which rises by 1 from turn to turn of a conversation but where a partition ends."""
    start = F.substring("text", 1, 64)  # keeps the bounds of the ranges small
    return (turns.repartitionByRange("conv_id", "turn", "role", start).sortWithinPartitions("conv_id", "turn", "role", "text")
            .withColumn("at", F.monotonically_increasing_id()))


def _symbols(rows: DataFrame, keep: Keep) -> DataFrame:
    """conv_id, at, turn, role (class of its first letter) and fault of every turn."""
    rows = rows.select("conv_id", "at", "turn", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("content"),
                       F.coalesce(*[F.when(F.substring("role", 1, 1) == r, k) for k, r in enumerate(turn_edits.ROLES)], F.lit(len(turn_edits.ROLES))).alias("class"),
                       (_stripped("text") == "").alias("blank"), (~F.substring(_stripped("text"), -1, 1).isin(*".!?")).alias("cut_off"))
    rows = keep(rows)
    # Joined on the place, which is unique, so a text that fills a conversation makes no large group.
    first = rows.groupBy("conv_id", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(F.col("blank"), turn_edits.BLANK).when(F.col("first").isNull(), turn_edits.DUPLICATE)
             .when(F.col("cut_off"), turn_edits.TRUNCATED).otherwise(turn_edits.SOUND))
    return rows.join(first, "at", "left").select("conv_id", "at", "turn", "class", fault.alias("fault"))


def _piece_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (conv, piece, symbols), the least cost from each state to each."""
    for batch in batches:
        found = [sum(turn_edits.costs(s), []) for s in batch.column(2).to_pylist()]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], names=["conv", "piece", "costs"])


def _costs_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From a conversation's pieces (conv, [(piece, costs)]), what follows each piece costs from each state."""
    for batch in batches:
        for conv, pieces in zip(*(c.to_pylist() for c in batch.columns)):
            after, out = turn_edits.CLOSING, []
            for p in reversed(pieces):
                out.append(after)
                after = tuple(min(p["costs"][4 * state + end] + after[end] for end in range(4)) for state in range(4))
            out.reverse()
            yield pa.record_batch([pa.array([conv] * len(out), batch.schema[0].type), pa.array([p["piece"] for p in pieces], pa.int64()),
                                   pa.array(out, pa.list_(pa.int64()))], names=["conv", "piece", "after"])


def _ways_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (conv, piece, symbols, after), the state after the piece for each state before it."""
    for batch in batches:
        ends = [[turn_edits.cheapest_edits(s, state, tuple(after), last=False)[1] for state in range(4)]
                for s, after in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.record_batch([batch.column(0), batch.column(1), batch.column(3), pa.array(ends, pa.list_(pa.int64()))], names=["conv", "piece", "after", "ends"])


def _states_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From a conversation's pieces (conv, [(piece, ends, after)]), the state before each and whether it is the last."""
    for batch in batches:
        for conv, pieces in zip(*(c.to_pylist() for c in batch.columns)):
            state, states = 0, []
            for p in pieces:
                states.append(state)
                state = p["ends"][state]
            last = [k == len(pieces) - 1 for k in range(len(pieces))]
            yield pa.record_batch([pa.array([conv] * len(pieces), batch.schema[0].type), pa.array([p["piece"] for p in pieces], pa.int64()), pa.array(states, pa.int64()),
                                   pa.array([p["after"] for p in pieces], pa.list_(pa.int64())), pa.array(last)], names=["conv", "piece", "state", "after", "last"])


EDITS = "piece long, audit string, cost long, illegal long, first_symbol int, last_symbol int, steps array<struct<edit:string,at:long,role:string>>"


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (conv, piece, first, symbols, state, after, last), the columns of EDITS; a step has the place of its turn."""
    step = pa.struct([("edit", pa.string()), ("at", pa.int64()), ("role", pa.string())])
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(step)]
    for batch in batches:
        rows = []
        for first, symbols, state, after, last in zip(*(c.to_pylist() for c in batch.columns[2:])):
            audit, _ = turn_edits.cheapest_edits(symbols, state, tuple(after), last)
            steps = [{"edit": e, "at": None if k is None else first + k, "role": r} for e, k, r in turn_edits.edited_turns(symbols, audit, state)]
            illegal = sum(not turn_edits.may_follow(a, b) for a, b in zip(symbols, symbols[1:]))
            rows.append((audit, turn_edits.cost_of(symbols, audit), illegal, symbols[0], symbols[-1], steps))
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                              names=["conv", "piece", "audit", "cost", "illegal", "first_symbol", "last_symbol", "steps"])


def _plan(symbols: DataFrame, keep: Keep, size: int) -> DataFrame:
    """conv and the columns of EDITS: the cheapest edits of every piece of a conversation."""
    kind = symbols.schema["conv_id"].dataType.simpleString()
    pieces = keep(symbols.groupBy(F.col("conv_id").alias("conv"), F.floor(F.col("at") / size).alias("piece")).agg(
        F.min("at").alias("first"), F.transform(F.sort_array(F.collect_list(F.struct("at", (4 * F.col("class") + F.col("fault")).alias("symbol")))), lambda s: s["symbol"]).alias("symbols")))
    # Few conversations lie in several pieces; the others start and end in their only one.
    several = pieces.groupBy("conv").agg(F.count("*").alias("n")).where("n > 1").select("conv")
    on = [F.col("conv").eqNullSafe(F.col("__conv"))]
    parts = keep(pieces.select("conv", "piece", "symbols").join(several.withColumnRenamed("conv", "__conv"), on, "left_semi"))
    gathered = lambda df, *columns: df.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("piece", *columns))).alias("pieces"))
    matrices = parts.mapInArrow(_piece_costs, f"conv {kind}, piece long, costs array<long>")
    ahead = gathered(matrices, "costs").mapInArrow(_costs_ahead, f"conv {kind}, piece long, after array<long>")
    same = [F.col("conv").eqNullSafe(F.col("__conv")), F.col("piece") == F.col("__piece")]
    named = lambda df: df.withColumnsRenamed({"conv": "__conv", "piece": "__piece"})
    through = parts.join(named(ahead), same).select("conv", "piece", "symbols", "after").mapInArrow(_ways_through, f"conv {kind}, piece long, after array<long>, ends array<long>")
    states = gathered(through, "ends", "after").mapInArrow(_states_before, f"conv {kind}, piece long, state long, after array<long>, last boolean")
    ready = pieces.join(named(keep(states)), same, "left").select(
        "conv", "piece", "first", "symbols", F.coalesce("state", F.lit(0)).alias("state"),
        F.coalesce("after", F.array(*[F.lit(c).cast("long") for c in turn_edits.CLOSING])).alias("after"), F.coalesce("last", F.lit(True)).alias("last"))
    return keep(ready.mapInArrow(_edits, f"conv {kind}, {EDITS}"))


def _whole(plan: DataFrame) -> DataFrame:
    """conv, illegal, cost and audit of every conversation, from those of its pieces."""
    ends = F.struct("piece", "first_symbol", "last_symbol", "audit")
    whole = plan.groupBy("conv").agg(F.sum("illegal").alias("inside"), F.sum("cost").alias("cost"), F.sort_array(F.collect_list(ends)).alias("pieces"))
    legal = [turn_edits.ROLES.index(a) * 4 + turn_edits.ROLES.index(b) for a, b in ("su", "ua", "au")]
    pair = lambda a, b: F.floor(a["last_symbol"] / 4) * 4 + F.floor(b["first_symbol"] / 4)
    across = F.size(F.filter("pieces", lambda p, k: (k > 0) & ~pair(F.get("pieces", k - 1), p).isin(legal)))
    return whole.select("conv", (F.col("inside") + across).alias("illegal"), "cost", F.array_join(F.transform("pieces", lambda p: p["audit"]), "").alias("audit"))


def repair_conversations(turns: DataFrame, piece: int = PIECE) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of conversations, from turns (conv_id, turn, role, text).

    The first DataFrame has a row per conversation: conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (turns by their first fault), illegal (neighbours whose roles may not
    follow each other), cost and audit (letters of the edits). A blank turn has no visible character, a duplicate
    has role and text of an earlier one, a truncated one ends in none of ``.!?``. The second has a row per repaired
    turn: conv_id, place (rises in a conversation), edit, role and text.

    Turns are ordered by number, nulls first, then role and text. Blank and duplicate turns are deleted (cost 3);
    others are kept (0), made into a user or assistant turn (2) or deleted; keeping a truncated one costs 1 more;
    an empty turn can be inserted anywhere (2). Of equally cheap edits the alphabetically first are taken. Null roles
    and texts count as empty ones; rows without a conv_id form one conversation; other columns are left out.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    with temporary_tables(turns.sparkSession, "repair") as keep:
        rows = keep(_in_order(turns))
        symbols = keep(_symbols(rows, keep))
        plan = _plan(symbols, keep, piece)

        numbers = symbols.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(name) for f, name in enumerate(("sound", "blank", "duplicate", "truncated"))])
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
        faults = numbers.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
        steps = plan.select("conv", "piece", F.posexplode("steps").alias("step", "s")).select(
            F.col("conv").alias("conv_id"), (F.col("piece") * STEPS + F.col("step")).alias("place"), "s.edit", "s.at", F.col("s.role").alias("given")).where("edit <> 'D'")
        texts = rows.select("at", "role", "text")
        inserted = steps.where("edit = 'I'").select("conv_id", "place", "edit", F.col("given").alias("role"), F.lit("").alias("text"))
        others = steps.where("edit <> 'I'").join(texts, "at").select("conv_id", "place", "edit", F.coalesce("given", "role").alias("role"), "text")
        repaired = materialize(others.union(inserted), "repaired_turns")

        faults = faults.join(_whole(plan), F.col("conv_id").eqNullSafe(F.col("conv")))
        faults = materialize(faults.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), "conversation_faults")
    return faults, repaired


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's turns, written ``role:text`` and joined by line ends.

    A digest has to see a conversation from start to end, so one task reads it as a stream and keeps none of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one, digest, done = None, None, []
        for batch in batches:
            for conv, line in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv != open_one:
                    if digest is not None:
                        done.append((open_one, digest.hexdigest()))
                    open_one, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), (batch.schema[0].type, pa.string()))], names=["conv_id", "sha256"])
                done = []
        if digest is not None:
            yield pa.record_batch([pa.array([open_one], batch.schema[0].type), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", F.concat_ws(":", "role", "text"))
    return lines.mapInArrow(run, f"conv_id {kind}, sha256 string")
