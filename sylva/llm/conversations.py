"""Repairing conversations whose turns are missing, repeated, empty, cut off or in the wrong role.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in
alternation, the assistant last. The cheapest edits that make a conversation sound are found by
depth-first branch-and-bound over its turns. Only one byte per turn takes part in the search.

A conversation is read in order by one task, a batch at a time, as its turns depend on each other.
Rows without a conversation id form one conversation. Turns without a number come first; turns with
the same number are ordered by role and text. A missing role or text counts as one space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sylva.session import write_back

SPACE = r"\x20\x09-\x0D"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
INITIALS = "sua"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}

# What the repaired conversation ends with so far: nothing, the system turn, a user or an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINISHED = 4
# The role that may come next, and what the conversation ends with then.
NEXT = {START: (USER, AFTER_USER), AFTER_SYSTEM: (USER, AFTER_USER), AFTER_USER: (ASSISTANT, AFTER_ASSISTANT),
        AFTER_ASSISTANT: (USER, AFTER_USER)}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
SEGMENT = 512


def _after(state: int, role: int) -> int | None:
    """The state after a turn of `role` is kept, or None if it may not stand there."""
    if role == SYSTEM:
        return AFTER_SYSTEM if state == START else None
    return NEXT[state][1] if NEXT[state][0] == role else None


def _turn_edits(state: int, code: int) -> Iterator[tuple[int, str, int]]:
    """Cost, edit and next state of everything that can be done with a turn, in the order of the letters."""
    fault, role = divmod(code, 4)
    yield COST[DELETE], DELETE, state
    if fault < BLANK:
        kept = _after(state, role)
        if kept is not None:
            yield COST[KEEP] + fault, KEEP, kept
        yield COST[REROLE] + fault, REROLE, NEXT[state][1]


def _suffix_bounds(codes: bytes, end: int) -> list[list[int]]:
    """For each turn and state, what the rest costs at least: its cheapest edits, whatever their letters."""
    if end == FINISHED:
        after = [0, 2 * COST[INSERT], COST[INSERT], 0]
    else:
        after = [0 if s == end else NEVER for s in STATES]
    bounds = [after]
    for code in reversed(codes):
        here = [min(cost + after[to] for cost, _, to in _turn_edits(s, code)) for s in STATES]
        user, assistant = here[AFTER_USER], here[AFTER_ASSISTANT]
        here[AFTER_USER] = min(user, assistant + COST[INSERT])
        here[AFTER_ASSISTANT] = min(assistant, user + COST[INSERT])
        for s in (START, AFTER_SYSTEM):
            here[s] = min(here[s], here[AFTER_USER] + COST[INSERT])
        bounds.append(here)
        after = here
    return bounds[::-1]


@lru_cache(maxsize=1 << 16)
def _search(codes: bytes, start: int, end: int) -> tuple[int, str] | None:
    """The cheapest edits of a run of turns from one state to another, of equal ones those least in ASCII order.

    Depth-first: a prefix is dropped if its cost and the bound of the rest can't beat the best edits
    found, or if the same turn and state was reached by a better prefix.
    """
    bounds = _suffix_bounds(codes, end)
    if bounds[0][start] >= NEVER:
        return None
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, turn, state = stack.pop()
        least = cost + bounds[turn][state]
        if least >= NEVER or (best and (least > best[0] or (least == best[0] and audit > best[1]))):
            continue
        if (turn, state) in reached and reached[turn, state] <= (cost, audit):
            continue
        reached[turn, state] = cost, audit
        if turn == len(codes) and (state == end or (end == FINISHED and state in (START, AFTER_ASSISTANT))):
            best = min(best, (cost, audit)) if best else (cost, audit)
            continue
        steps = []
        if turn < len(codes):
            steps = [(cost + c, audit + edit, turn + 1, to) for c, edit, to in _turn_edits(state, codes[turn])]
        if turn < len(codes) or end == FINISHED:
            steps.append((cost + COST[INSERT], audit + INSERT, turn, NEXT[state][1]))
        # the most promising step is looked at first, which soon gives a good limit
        stack += sorted(steps, key=lambda s: (s[0] + bounds[s[2]][s[3]], s[1]), reverse=True)
    return best


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; long ones are searched in segments.

    For each state at the end of a segment only the best edits up to there go on.
    """
    prefixes = {START: (0, "")}
    for a in range(0, len(codes), SEGMENT):
        part, last = codes[a:a + SEGMENT], a + SEGMENT >= len(codes)
        found = [(end, (cost + more[0], audit + more[1])) for end in ([FINISHED] if last else STATES)
                 for state, (cost, audit) in prefixes.items() if (more := _search(part, state, end))]
        prefixes = {end: min(edits for e, edits in found if e == end) for end, _ in found}
    return prefixes[FINISHED] if codes else (0, "")


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations per partition, in the order of their turns."""
    return turns.sortWithinPartitions("conv", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _plain(turns: DataFrame) -> DataFrame:
    def filled(name: str) -> Column:
        return F.coalesce(turns[name].cast("string"), F.lit(" ")).alias(name)
    return turns.select(turns["conv_id"].alias("conv"), turns["turn"].cast("long").alias("turn"), filled("role"),
                        filled("text"))


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "position long, role string, text string, edit string"
LEGAL_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


class _Turns:
    """What is known of a conversation while its turns arrive: one byte of each, and the range of their numbers."""

    def __init__(self, conv):
        self.conv, self.codes = conv, bytearray()
        self.first = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def plan(self) -> tuple:
        faults, roles = [c >> 2 for c in self.codes], [c & 3 for c in self.codes]
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        illegal = sum(pair not in LEGAL_PAIRS for pair in zip(roles, roles[1:]))
        return (self.conv, gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal,
                *cheapest_edits(bytes(self.codes)))


def _with_id(turns: DataFrame, fields: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(fields)])


def _batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most 1,000 rows."""
    arrow = to_arrow_schema(schema)
    while part := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of `turns` (`conv_id`, `turn`, `role`, `text`) and how to mend it.

    A turn counts for its first fault: `blank` (no visible character), `duplicate` (same role and text
    as an earlier turn) or `truncated` (doesn't end in `.`, `!` or `?`). `gaps` counts missing turn
    numbers, `illegal` neighbouring turns whose roles may not follow each other. `audit` has a letter
    for each edit in order: Keep, Rerole, Delete, Insert; `cost` is their sum. No rows give no rows.
    """
    rows = _plain(turns).repartition("conv")
    earlier = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK)
             .when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    coded = _in_order(rows.withColumn("code", fault * 4 + role)).select("conv", "turn", "code")
    schema = _with_id(turns, PLAN)

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, group in groupby(_rows(batches), key=lambda row: row[0]):
            found = _Turns(conv)
            for _, turn, code in group:
                found.add(turn, code)
            yield found.plan()

    return coded.mapInArrow(lambda batches: _batches(plans(batches), schema), schema)


def _edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[int, str, str, str]]:
    """Apply the edits of a conversation to its turns, which come in order."""
    state, position = START, 0
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = _after(state, INITIALS.index(role[0]))
        else:
            number, state = NEXT[state]
            role = ROLE_NAMES[number]
        yield position, role, text, edit
        position += 1


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended conversations: `conv_id`, `position` from 0, `role`, `text` and the `edit` that gave the turn.

    `plans` comes from `plan_repairs` over the same turns. The turns of a conversation follow each
    other in order within a partition.
    """
    audits = plans.select(F.col("conv_id").alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    rows = _in_order(_plain(turns).withColumn("is_turn", F.lit(True)).unionByName(audits).repartition("conv"), "is_turn")
    schema = _with_id(turns, REPAIRED)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # the audit of a conversation comes before its turns
        for conv, group in groupby(_rows(batches), key=lambda row: row[0]):
            audit = next(group)[2]
            for turn in _edited(((role, text) for _, role, text in group), audit):
                yield conv, *turn

    return rows.select("conv", "role", "text").mapInArrow(lambda batches: _batches(repaired(batches), schema), schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of each conversation with `repaired_sha256`, the digest of its mended turns.

    The digest covers `role:text` of each turn in order, joined by newlines.
    """
    plans = write_back(plan_repairs(turns), "conversation-plans")
    schema = _with_id(turns, "repaired_sha256 string")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, group in groupby(_rows(batches), key=lambda row: row[0]):
            digest, mark = hashlib.sha256(), ""
            for _, role, text in group:
                digest.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
            yield conv, digest.hexdigest()

    found = (repair_conversations(turns, plans).select("conv_id", "role", "text")
             .mapInArrow(lambda batches: _batches(digests(batches), schema), schema).withColumnRenamed("conv_id", "found"))
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return plans.join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left").select(*plans.columns, digest)
