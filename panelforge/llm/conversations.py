"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import pinned
from panelforge.operators.ordering import global_positions

#: Role initials follow (s?(ua)+)?. By state (start, after s, after u, after a): where each initial leads.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an edit can put in each state, and whether a conversation may end there.
WANTED, MAY_END = "uuau", (True, False, False, True)
LEGAL_PAIRS = {"su", "ua", "au"}
DELETE, INSERT, REROLE, LEAVE_TRUNCATED, NEVER = 2, 5, 1, 5, 1_000_000
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Turns whose symbols are joined at a time.
BLOCK = 4096
#: Edits that a task holds before it hands them on.
HELD = 50_000

Node = tuple[tuple[int, str, str], ...]


@cache
def _node(symbol: str, rest: Node | None) -> Node:
    """For every state before a turn: cost to go (from the cheapest state), edit and new role.

    ``symbol`` is the turn's role initial (``x`` for other roles), as capital
    letter if the turn is truncated, or ``-`` if it has to go. ``rest`` is the
    node of the turns after it; the last node has neither. Ends of
    conversations that cost the same from every state are one node, so there
    are few nodes, however many conversations use them.
    """
    best = []
    for state, steps in enumerate(STEPS):
        if rest is None:
            best.append((0 if MAY_END[state] else NEVER, "", ""))
            continue
        options = [(DELETE + rest[state][0], "D", "")]
        if symbol != "-":
            left = LEAVE_TRUNCATED if symbol.isupper() else 0
            if symbol.lower() in steps:
                options.append((left + rest[steps[symbol.lower()]][0], "K", ""))
            options.append((left + REROLE + rest[steps[WANTED[state]]][0], "R", WANTED[state]))
        best.append(min(options))
    for state in (2, 3, 0, 1):
        to = STEPS[state][WANTED[state]]
        best[state] = min(best[state], (INSERT + best[to][0], "I", WANTED[state]))
    least = min(cost for cost, _, _ in best)
    return tuple((cost - least, edit, role) for cost, edit, role in best)


def repair(signature: str) -> list[tuple[str, str, int | None]]:
    """Cheapest edits of a conversation, given one symbol per turn: (edit, new role initial, turn index).

    Edits are K(eep), R(erole), D(elete) and I(nsert, which has no turn); of
    equally cheap ones the first in ASCII order is taken.
    """
    nodes = [_node("", None)]
    for symbol in reversed(signature):
        nodes.append(_node(symbol, nodes[-1]))
    edits, state, turn = [], 0, 0
    while (step := nodes[len(signature) - turn][state])[1]:
        _, edit, role = step
        edits.append((edit, role, None if edit == "I" else turn))
        if edit != "D":
            state = STEPS[state][role or signature[turn].lower()]
        turn += edit != "I"
    return edits


def _cost(signature: str, edits: list[tuple[str, str, int | None]]) -> int:
    plain = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    cut_off = sum(edit in "KR" and signature[turn].isupper() for edit, _, turn in edits if turn is not None)
    return sum(plain[edit] for edit, _, _ in edits) + LEAVE_TRUNCATED * cut_off


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, edits_held = [], 0
    for batch in batches:
        for first, roles, signature in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            edits = repair(signature)
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in pairwise(roles))
            steps = [{"edit": edit, "role": role, "turn": turn} for edit, role, turn in edits]
            rows.append({"first": first, "illegal": illegal, "cost": _cost(signature, edits), "edits": steps})
            edits_held += len(edits)
            if edits_held >= HELD:
                yield pa.RecordBatch.from_pylist(rows, schema=_REPAIRED)
                rows, edits_held = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema=_REPAIRED)


_EDIT = pa.struct([("edit", pa.string()), ("role", pa.string()), ("turn", pa.int64())])
_REPAIRED = pa.schema([("first", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("edits", pa.list_(_EDIT))])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each run of lines with the same number; a run may go on over many batches."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        ended: dict[str, list] = {"first": [], "sha256": []}
        for first, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if first == current:
                digest.update(b"\n")
            else:
                if current is not None:
                    ended["first"].append(current)
                    ended["sha256"].append(digest.hexdigest())
                current, digest = first, hashlib.sha256()
            digest.update(line.encode())
        yield pa.RecordBatch.from_pydict(ended, schema=_DIGEST)
    if current is not None:
        yield pa.RecordBatch.from_pydict({"first": [current], "sha256": [digest.hexdigest()]}, schema=_DIGEST)


_DIGEST = pa.schema([("first", pa.int64()), ("sha256", pa.string())])


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in order over all conversations, each with its place and first fault."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = pinned(global_positions(rows, order, "place"))
    seen_first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.col("new").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    return placed.join(seen_first, "place", "left").withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation with the fewest weighted edits: (conversations, their turns after repair).

    ``turns`` has conv_id, turn, role and text. A conversation's rows are
    taken by turn (nulls first), rows of one turn by role and text. Roles of
    a sound conversation start with s, u or a and follow ``s?(ua)+``, and no
    turn is blank, repeats an earlier one or ends without ``.``, ``!`` or
    ``?``. Costs: another role 1, deletion 2 (forced for blank and repeated
    turns), a new empty turn 5, leaving a truncated turn 5.

    Conversations: conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated (turns by first fault), illegal (neighbouring roles that may
    not meet), cost, audit (one letter per edit, see :func:`repair`) and
    repaired_sha256 (of the repaired ``role:text`` lines). Turns: conv_id,
    place (order in the repaired conversation), edit, turn (null if new),
    role and text.

    A null role or text counts as empty, and null conversation ids are one
    conversation. An empty table gives two empty ones; other columns are
    ignored. A sort over all rows spreads a huge conversation over many
    tasks; only its digest needs its lines one after the other, and reads
    them as a stream.
    """
    marked = pinned(_marked(turns))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)

    def joined(column: str) -> Column:
        in_order = F.array_sort(F.collect_list(F.struct("place", column)))
        return F.array_join(F.transform(in_order, lambda part: part[column]), "").alias(column)

    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    symbols = marked.select("conv_id", "place", "fault", initial.alias("roles"), symbol.alias("signature"))
    blocks = symbols.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.min("place").alias("first"), joined("roles"), joined("signature"), *counts
    )
    whole = blocks.withColumn("place", F.col("block")).groupBy("conv_id").agg(
        F.min("first").alias("first"), joined("roles"), joined("signature"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated"))
    )
    whole = pinned(whole)
    repaired = pinned(
        whole.select("first", "roles", "signature").mapInArrow(
            _repaired, "first long, illegal long, cost long, edits array<struct<edit string, role string, turn long>>"
        )
    )
    numbers = marked.groupBy("conv_id", "turn").agg(F.min("place").alias("first")).groupBy("conv_id").agg(
        F.min("first").alias("first"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    after = _turns_after(marked, whole.select("conv_id", "first"), repaired)
    lines = after.where("edit <> 'D'").select("first", F.concat_ws(":", "role", "text").alias("line"), "place")
    digests = (
        lines.repartition("first").sortWithinPartitions("first", "place").select("first", "line").mapInArrow(_digests, "first long, sha256 string")
    )
    conversations = (
        whole.join(repaired, "first")
        .join(numbers.drop("conv_id"), "first")
        .join(digests, "first", "left")
        .select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
            F.array_join(F.col("edits.edit"), "").alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
    return conversations, after.where("edit <> 'D'").drop("first")


def _turns_after(marked: DataFrame, conversations: DataFrame, repaired: DataFrame) -> DataFrame:
    """One row per edit: first (of the conversation), conv_id, place, edit, turn, role and text."""
    steps = repaired.select("first", F.posexplode("edits").alias("place", "step")).join(conversations, "first")
    steps = steps.select("first", "conv_id", "place", "step.edit", F.col("step.role").alias("new"), (F.col("first") + F.col("step.turn")).alias("at"))
    old = marked.select(F.col("place").alias("at"), "turn", "role", "text")
    role = F.when(F.col("new") == "u", "user").when(F.col("new") == "a", "assistant").otherwise(F.col("role"))
    return steps.join(old, "at", "left").select(
        "first", "conv_id", "place", "edit", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
