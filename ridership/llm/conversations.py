"""Repair of the turn structure of conversations.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn. The cheapest edits that make a conversation sound depend only on its
signature: one letter per turn for its role and fault. Signatures are taken once each and
sorted from their ends, so those that end alike follow one another and share the nodes of one
automaton. A node holds, for each state of the grammar, the next edit of the cheapest repair of
everything after it; it is worked out once, however many conversations pass through it.

The edits, written as their initials:

    Keep      0
    Rerole    1  to user or assistant
    Delete    2  the only edit for blank and duplicate turns
    Insert    5  an empty user or assistant turn
    and 5 more for a truncated turn that isn't deleted
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.llm.batches import stored

BLANKS = " \t\n\x0b\x0c\r"
#: Letter of a turn that has to go; other letters are the role's initial, upper-case if truncated.
FAULTY = "x"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Grammar states are what came last: nothing, the system, the user or the assistant. Per state:
#: the role that may follow, and the state after it.
FOLLOWS, THEN = "uuau", (2, 2, 3, 2)
_NEVER = 1 << 30


class Node(NamedTuple):
    """Per grammar state: the cost of repairing the rest, less the cheapest state's, and the
    initial of the first edit."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]


def _with_inserts(first: list[tuple[int, str]]) -> Node:
    """Lets an insertion come first where that is cheaper."""
    best = list(first)
    for state in (2, 3, 0, 1):
        before = first if state > 1 else best
        best[state] = min(best[state], (INSERT + before[THEN[state]][0], "I"))
    least = min(cost for cost, _ in best)
    return Node(tuple(cost - least for cost, _ in best), tuple(edit for _, edit in best))


#: After the last turn.
END = _with_inserts([(0, ""), (_NEVER, ""), (_NEVER, ""), (0, "")])


def after_keeping(state: int, role: str) -> int | None:
    """The grammar state after a turn of the given role, None if it may not follow."""
    if role == "s":
        return 1 if state == 0 else None
    return THEN[state] if role == FOLLOWS[state] else None


@lru_cache(maxsize=None)  # cost differences are small, so there are few nodes
def node(letter: str, costs: tuple[int, ...]) -> Node:
    """The node before a turn, from the costs of the node after it. Of equally cheap edits the
    one with the lower initial is taken."""
    first = []
    for state in range(4):
        options = [(DELETE + costs[state], "D")]
        if letter != FAULTY:
            extra = TRUNCATED if letter.isupper() else 0
            options.append((REROLE + extra + costs[THEN[state]], "R"))
            kept = after_keeping(state, letter.lower())
            if kept is not None:
                options.append((extra + costs[kept], "K"))
        first.append(min(options))
    return _with_inserts(first)


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """(cost, edits) of each signature. Signatures sorted from their ends share their nodes."""
    path, previous = [END], ""
    for signature in signatures:
        backwards = signature[::-1]
        shared = len(commonprefix([previous, backwards]))
        del path[shared + 1 :]
        for letter in backwards[shared:]:
            path.append(node(letter, path[-1].costs))
        previous = backwards
        cost, state, left, edits = 0, 0, len(signature), []
        while edit := path[left].edits[state]:
            edits.append(edit)
            if edit == "I":
                cost, state = cost + INSERT, THEN[state]
                continue
            letter, left = signature[-left], left - 1
            if edit == "D":
                cost += DELETE
                continue
            cost += (edit == "R") * REROLE + letter.isupper() * TRUNCATED
            state = THEN[state] if edit == "R" else after_keeping(state, letter.lower())
        yield cost, "".join(edits)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with a conversation; a null role or text is a blank."""
    blank = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", *blank)


#: Order of a conversation's turns; those with the same number go by role, then text.
ORDER = (F.asc_nulls_first, "turn"), (F.asc, "role"), (F.asc, "text")


def structure_of(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns by their first fault (blank, duplicate of an
    earlier turn, truncated), neighbouring turns whose roles may not follow each other
    (``illegal``), and the ``signature``."""
    in_order = Window.partitionBy("conv_id").orderBy(*(by(c) for by, c in ORDER))
    role = F.substring("role", 1, 1)
    rows = _ordered(turns).select(
        "*",
        F.row_number().over(in_order).alias("place"),
        F.coalesce(~F.concat(F.lag(role).over(in_order), role).isin("su", "ua", "au"), F.lit(False)).alias("breaks"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"),
    )
    repeats = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(repeats, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    known = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), FAULTY).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    letters = F.sort_array(F.collect_list(F.struct("place", letter.alias("letter"))))
    return rows.withColumn("fault", fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        F.count_if("breaks").alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("signature"),
    )


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = batch.column(0).to_pylist()
        cost, audit = zip(*cheapest_edits(iter(signatures)), strict=True) if signatures else ((), ())
        yield pa.record_batch([batch.column(0), pa.array(cost, pa.int64()), pa.array(audit, pa.string())], names=["signature", "cost", "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """:func:`structure_of` with the ``cost`` of the cheapest repair and its edits (``audit``)."""
    found = structure_of(turns)
    every = found.select("signature").distinct().withColumn("backwards", F.reverse("signature"))
    every = every.repartitionByRange("backwards").sortWithinPartitions("backwards").select("signature")
    return found.join(every.mapInArrow(_solve, "signature string, cost long, audit string"), "signature")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns after the edits of ``plans`` (conv_id, audit).

    A conversation passes through one task turn by turn, after its edits, so memory holds one
    batch of turns and one letter per edit. Its rows are in order, in one partition.
    """
    kind = turns.schema["conv_id"].dataType
    heads = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = heads.unionByName(_ordered(turns).withColumn("part", F.lit(1)))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", *(by(c) for by, c in ORDER))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, place, last = None, "", 0, 0, ""
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                nonlocal at, place, last
                while edits[at : at + 1] == "I":
                    add("assistant" if last == "u" else "user", "")
                    at += 1

            def add(role: str, text: str) -> None:
                nonlocal place, last
                place, last = place + 1, role[:1]
                out.append((conversation, place, role, text))

            for conv_id, part, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "role", "text")), strict=True):
                if part == 0:
                    conversation, edits, at, place, last = conv_id, text, 0, 0, ""
                else:
                    if edits[at] != "D":
                        add(role if edits[at] == "K" else "assistant" if last == "u" else "user", text)
                    at += 1
                insert()
            columns = zip(*out, strict=True) if out else ([], [], [], [])
            kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["conv_id", "place", "role", "text"])

    return rows.mapInArrow(edit, f"conv_id {kind.simpleString()}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation of :func:`repaired_turns`, written as lines
    ``role:text``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, so_far = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if so_far is None or conv_id != conversation:
                    if so_far is not None:
                        done.append((conversation, so_far.hexdigest()))
                    conversation, so_far = conv_id, hashlib.sha256()
                else:
                    so_far.update(b"\n")
                so_far.update(f"{role}:{text}".encode())
            yield _digests(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if so_far is not None:
            yield _digests([(conversation, so_far.hexdigest())], kind)

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per id of ``conversations`` (conv_id): the faults of its ``turns`` (conv_id, turn,
    role, text), the cheapest repair and a digest of the repaired conversation.

    Rows without a conv_id are left out; a null role or text is one blank; a role that is not
    system, user or assistant has to be changed or deleted. Further columns are ignored. A
    conversation without turns has zeros, no edits and the digest of an empty text.
    """
    plans = stored(plan_repairs(turns), "conversation-repairs")
    digests = conversation_digests(repaired_turns(turns, plans))
    every = conversations.select("conv_id").filter(F.col("conv_id").isNotNull()).distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return every.join(plans, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
