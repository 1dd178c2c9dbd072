"""Least-cost repair of conversations whose turns are missing, repeated, empty or out of order.

A well-formed conversation may open with one system turn and then alternates
between user and assistant, the assistant having the last word; it may also be
empty.  Every turn is one byte of a string, over which a dynamic programme
finds the cheapest edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import write_version

#: What a conversation has come to: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The only next state of an inserted turn or one given a new role; both are user or assistant.
NEXT = (USER, USER, ASSISTANT, USER)
#: Which initial may be kept in which state.
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}
#: Costs to the end, from each state, when no turn is left.
AT_END = (0, 4, 2, 0)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

WHITE = " \t\n\x0b\x0c\r"
#: A turn's byte: its initial's place here (any other initial is the last) times three, plus its fault.
INITIALS = "sua?"
SOUND, MUST_GO, CUT_SHORT = range(3)
LEGAL = {"su", "ua", "au"}

AUDIT = "conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def choices(turn: int, after: tuple[int, ...], state: int) -> list[tuple[str, int, int]]:
    """Edits that use up ``turn`` in ``state``: (initial, cost to the end, next state)."""
    initial, fault = INITIALS[turn // 3], turn % 3
    out = [("D", DELETE + after[state], state)]
    if fault != MUST_GO:
        extra = TRUNCATED * (fault == CUT_SHORT)
        if (kept := KEPT.get((initial, state))) is not None:
            out.append(("K", KEEP + extra + after[kept], kept))
        out.append(("R", REROLE + extra + after[NEXT[state]], NEXT[state]))
    return out


@lru_cache(maxsize=None)
def before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state before ``turn``, given those after it."""
    costs = [min(cost for _, cost, _ in choices(turn, after, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def edits(turn: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The ASCII-least cheapest edits up to and with ``turn``, and the state they lead to."""
    costs, out = before(turn, after), ""
    while True:
        ways = [(letter, to) for letter, cost, to in choices(turn, after, state) if cost == costs[state]]
        if INSERT + costs[NEXT[state]] == costs[state]:
            ways.append(("I", NEXT[state]))
        letter, state = min(ways)
        out += letter
        if letter != "I":
            return out, state


def relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less the smallest: few different ones occur, so that each step is remembered."""
    least = min(costs)
    return tuple(cost - least for cost in costs)


def cheapest_edits(turns: bytes) -> str:
    """The cheapest edits of a whole conversation, the ASCII-least of several.

    Going backward, only the costs at every square-rootth turn are stored; going
    forward, each block's costs are computed again from the checkpoint at its end.
    """
    block = isqrt(len(turns)) + 1
    starts = range(0, len(turns), block)
    checkpoints, costs = [], AT_END
    for start in reversed(starts):
        checkpoints.append(costs)
        for turn in reversed(turns[start : start + block]):
            costs = relative(before(turn, costs))
    out, state = [], START
    for start in starts:
        part, after = turns[start : start + block], [checkpoints.pop()]
        for turn in reversed(part[1:]):
            after.append(relative(before(turn, after[-1])))
        for turn in part:
            letters, state = edits(turn, after.pop(), state)
            out.append(letters)
    return "".join(out) + "I" * (AT_END[state] // INSERT)


def edit_cost(turns: bytes, audit: str) -> int:
    """Total cost of edits, with one for each turn cut short that stays."""
    used = [letter for letter in audit if letter != "I"]
    kept_short = sum(turn % 3 == CUT_SHORT and letter != "D" for turn, letter in zip(turns, used))
    return audit.count("I") * INSERT + audit.count("R") * REROLE + audit.count("D") * DELETE + kept_short * TRUNCATED


def audit_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of ``AUDIT`` per conversation of rows that come sorted by conversation and turn."""
    current, codes, numbers, faults, pairs = None, bytearray(), [], [0, 0, 0, 0], [""]

    def finished() -> list:
        audit = cheapest_edits(bytes(codes))
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return [current[0], gaps, *faults, edit_cost(codes, audit), audit]

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = None
    for batch in batches:
        out, kind = [], batch["conv_id"].type
        for conv_id, turn, present, role, fault in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "present", "initial", "fault"))):
            if current != (conv_id,):
                if current:
                    out.append(finished())
                current, codes, numbers, faults, pairs = (conv_id,), bytearray(), [], [0, 0, 0, 0], [""]
            if not present:
                continue
            if codes:
                faults[3] += pairs[0] + role not in LEGAL
            pairs[0] = role
            if fault:
                faults[fault - 1] += 1
            if turn is not None:
                numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
            place = INITIALS.find(role) if role in ("s", "u", "a") else 3
            codes.append(3 * place + (SOUND, MUST_GO, MUST_GO, CUT_SHORT)[fault])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind if i == 0 else None) for i, column in enumerate(zip(*out))], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind if i == 0 else None) for i, value in enumerate(finished())], names)


def hash_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, repaired_sha256) of sorted rows; a conversation's first row holds its edits."""
    kind, current, digest, audit, at, state, first = None, None, None, "", 0, START, True

    def add(role: str, text: str) -> None:
        nonlocal first
        digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
        first = False

    def insert() -> None:
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            state, at = NEXT[state], at + 1
            add("user" if state == USER else "assistant", "")

    for batch in batches:
        out, kind = [], batch["conv_id"].type
        for conv_id, edits_, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "audit", "role", "text"))):
            if edits_ is not None:
                if current:
                    insert()
                    out.append((current[0], digest.hexdigest()))
                current, digest, audit, at, state, first = (conv_id,), hashlib.sha256(), edits_, 0, START, True
                continue
            insert()
            letter, at = audit[at], at + 1
            if letter == "K":
                state = KEPT[role[:1], state]
                add(role, text)
            elif letter == "R":
                state = NEXT[state]
                add("user" if state == USER else "assistant", text)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], kind), pa.array([h for _, h in out])], ["conv_id", "repaired_sha256"])
    if current:
        insert()
        yield pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    One row per conversation, and per further conv_id in ``conversations``:

    - ``gaps``: turn numbers missing between the first and the last one
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no text,
      role and text of an earlier turn, no sentence end
    - ``illegal``: neighbours that may not follow each other
    - ``cost``, ``audit``: the edits' total cost and their initials in order
      (Keep, Rerole, Delete, Insert), the ASCII-least of the cheapest
    - ``repaired_sha256``: digest of the repaired turns, ``role:text`` by line

    Blank and duplicate turns are always deleted.  A missing role or text counts as
    one space; missing turn numbers come first and leave no gap.  Turns of one
    number come by role, then by their text's digest.  A conversation without turns
    has zeros and no edits.  Other columns are not used.

    Rows are streamed through a task in order: of the conversation at hand it
    keeps one byte a turn, however long the texts are.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    bare = F.rtrim("text", F.lit(WHITE))
    marks = rows.select("conv_id", "turn", "role", digest, (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("short"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("blank"), 1).when(earlier, 2).when(F.col("short"), 3).otherwise(0)
    marked = marks.select("conv_id", F.lit(True).alias("present"), "turn", "role", "digest", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    if conversations is not None:
        marked = marked.unionByName(conversations.select("conv_id").distinct().withColumn("present", F.lit(False)), allowMissingColumns=True)
    in_order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    # A repeated turn follows the one it repeats, so the unrepeated one sorts first.
    audited = marked.repartition("conv_id").sortWithinPartitions(*in_order, F.col("fault") == 2).mapInArrow(
        audit_conversations, AUDIT.format(id=turns.schema["conv_id"].dataType.simpleString()))
    audited = write_version(audited, "conversation_audits")

    both = audited.select("conv_id", "audit").unionByName(rows.withColumn("digest", digest), allowMissingColumns=True)
    hashed = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *in_order[1:]).select("conv_id", "audit", "role", "text").mapInArrow(
        hash_repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    return audited.join(hashed.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
