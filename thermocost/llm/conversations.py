"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The cheapest edits towards that are found by a
shortest path over the turns. A path's weight is one integer: its high digits
hold the cost, its low digits spell the edits, one fixed-width digit each from
the left and zeros after the last. The smaller integer is the cheaper path, or
at equal cost the one whose edits come first in ASCII order, so an ordinary
integer minimum decides everything.

Turns reach their conversation's task sorted and are read as a stream. The
first pass keeps a few bytes of each turn; the second reads the texts again
behind the edits found for them, and keeps none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4  # digits in the ASCII order of their letters
LETTERS = " DIKR"
BITS = 3  # of a digit
DELETE_COST, INSERT_COST, REROLE_COST, CUT_OFF_COST = 2, 5, 1, 5

START, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn was
ALTERNATION = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the letters of the best edits; two characters a turn: its role's initial and its fault.

    Faults: ``x`` must be deleted, ``t`` is cut off, ``-`` has none. Time grows
    with the square of the number of turns: half a second for 4,000 of them.
    """
    n = len(turns) // 2
    # No best path inserts more than deleting all turns would cost, and a pair to end on.
    low = BITS * (n + (2 * n + 2 * INSERT_COST) // INSERT_COST + 2)
    mask = (1 << low) - 1

    def step(edit: int, cost: int, rest: int) -> int:
        digits = rest & mask
        return rest - digits + (cost << low) + (edit << low - BITS) + (digits >> BITS)

    def with_inserts(weight: list[int]) -> list[int]:
        for state in (USER, START, SYSTEM, ASSISTANT):
            weight[state] = min(weight[state], step(INSERT, INSERT_COST, weight[ALTERNATION[state]]))
        return weight

    never = 1 << low + 3 * n.bit_length() + 64
    after = with_inserts([0, never, never, 0])
    for i in range(2 * n - 2, -1, -2):
        initial, fault = turns[i], turns[i + 1]
        weight = [step(DELETE, DELETE_COST, rest) for rest in after]
        if fault != "x":
            extra = CUT_OFF_COST if fault == "t" else 0
            for state in range(4):
                weight[state] = min(weight[state], step(REROLE, REROLE_COST + extra, after[ALTERNATION[state]]))
                if (initial, state) in FOLLOWS:
                    weight[state] = min(weight[state], step(KEEP, extra, after[FOLLOWS[initial, state]]))
        after = with_inserts(weight)
    best, letters = after[START], []
    for place in range(low - BITS, -1, -BITS):
        if not (digit := best >> place & (1 << BITS) - 1):
            break
        letters.append(LETTERS[digit])
    return best >> low, "".join(letters)


_edits_of_short = lru_cache(1 << 16)(cheapest_edits)


class _Findings:
    """What one conversation's turns show, read in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.seen = conv_id, [], set()
        self.first = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, initial: str, end: str, content: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        fault = "-"
        if not end:
            self.blank, fault = self.blank + 1, "x"
        elif content in self.seen:
            self.duplicate, fault = self.duplicate + 1, "x"
        elif end not in ".!?":
            self.truncated, fault = self.truncated + 1, "t"
        self.seen.add(content)
        initial = initial if initial in ("s", "u", "a") else "?"
        if self.turns and self.turns[-1][0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.turns.append(initial + fault)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        cost, audit = (_edits_of_short if len(self.turns) <= 64 else cheapest_edits)("".join(self.turns))
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` characters."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += 64 + sum(len(v) for v in row if isinstance(v, str))
        if length >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        for start in range(0, len(b), 256):
            yield from zip(*(c.slice(start, 256).to_pylist() for c in b.columns))


def _turns(turns: DataFrame) -> DataFrame:
    blank = F.lit(" ")
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), blank).alias("role"), F.coalesce(F.col("text").cast("string"), blank).alias("text"))


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults and the cheapest edits that repair it.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Turns count in the order of ``turn`` (nulls first), role and text. Null roles
    and texts count as one space, a null conv_id is a conversation of its own,
    and a role that does not begin with s, u or a (or is empty) fits nowhere.
    Returns conv_id, gaps (turn numbers missing between the first and the last),
    the numbers of blank, duplicate and truncated turns (the first that holds)
    and of illegal neighbours, and the edits' cost and letters: Keep, Rerole,
    Delete, Insert. Conversations of ``conversations (conv_id)`` without a turn
    get a row of zeros. An empty table gives an empty one.
    """
    content = F.unhex(F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 32))
    end = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    rows = _turns(turns).select(F.lit(True).alias("is_turn"), "conv_id", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), end.alias("end"), content.alias("content"))
    if conversations is not None:
        # One row in front of each conversation, so that those without turns are seen too.
        rows = rows.unionByName(conversations.select(F.lit(False).alias("is_turn"), F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "text")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[tuple]:
            now = None
            for is_turn, conv_id, turn, initial, last, key in _rows(batches):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        yield now.row()
                    now = _Findings(conv_id)
                if is_turn:
                    now.add(turn, initial, last, key)
            if now is not None:
                yield now.row()

        kinds = [("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]
        return _batches(plans(), pa.schema(kinds))

    return ordered.select("is_turn", "conv_id", "turn", "initial", "end", "content").mapInArrow(plan, PLAN)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), turn, role, text, edit.

    ``plans`` are those of the same ``turns``. An inserted turn has an empty text
    and no number. A conversation's turns come together and in order.
    """
    edits = plans.select(F.lit(False).alias("is_turn"), "conv_id", F.col("audit").alias("text"))
    both = _turns(turns).withColumn("is_turn", F.lit(True)).unionByName(edits, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            audit, at, place, state, conv = "", 0, 0, START, None

            def inserted() -> Iterator[tuple]:
                nonlocal at, place, state
                while audit[at : at + 1] == "I":
                    state = ALTERNATION[state]
                    yield conv, place, None, NAMES[state], "", "I"
                    at, place = at + 1, place + 1

            for is_turn, conv_id, turn, role, text in _rows(batches):
                if not is_turn:
                    audit, at, place, state, conv = text, 0, 0, START, conv_id
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        state = FOLLOWS[role[0], state] if edit == "K" else ALTERNATION[state]
                        yield conv_id, place, turn, role if edit == "K" else NAMES[state], text, edit
                        place += 1
                yield from inserted()

        kinds = [("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]
        return _batches(repaired(), pa.schema(kinds))

    return ordered.select("is_turn", "conv_id", "turn", "role", "text").mapInArrow(repair, "conv_id long, place long, turn long, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from turns as ``repaired_turns`` returns them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            now, conv = None, None
            for conv_id, place, role, text in _rows(batches):
                if place == 0:
                    if now is not None:
                        yield conv, now.hexdigest()
                    now, conv = hashlib.sha256(), conv_id
                else:
                    now.update(b"\n")
                now.update(f"{role}:{text}".encode())
            if now is not None:
                yield conv, now.hexdigest()

        return _batches(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The columns of ``repair_plans`` with the digest of each repaired conversation (none left: of an empty string)."""
    spark, path = turns.sparkSession, scratch_path(turns.sparkSession, "repair-plans")
    repair_plans(turns, conversations).write.parquet(path)
    plans = spark.read.parquet(path)
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
