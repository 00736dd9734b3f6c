"""Cheapest repairs of broken conversations, with one audit letter per edit.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Rows that repeat an earlier one or have no visible text must go. The cheapest
edits come from dynamic programming over the rows and four states of the dialogue. Several
repairs can cost the same; then the one whose letters sort first is taken: the steps of all
cheapest repairs are ranked by their next 1, 2, 4, 8... letters, each time by joining the rank
of a step with that of the step its pointer leads to, and doubling the pointers.

Planning reads a few bytes per row. Texts move once, sorted, and are repaired as they pass, so no
task holds the texts of a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import SLICE_ROWS

WHITE = " \t\n\x0b\x0c\r"
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, REROLE, CUT = 4, 3, 3, 3

# States of a dialogue: nothing yet, after system, after user, after assistant; NEVER is no state.
BEGIN, SYSTEM, USER, ASSISTANT, NEVER = range(5)
NEXT = np.array([USER, USER, ASSISTANT, USER])
# State after keeping a row, by its role (system, user, assistant, any other) and the state before.
KEPT = np.array([[SYSTEM, NEVER, NEVER, NEVER], [USER, USER, NEVER, USER], [NEVER, NEVER, ASSISTANT, NEVER], [NEVER] * 4])
LEGAL = np.array([[False, True, False, False], [False, False, True, False], [False, True, False, False], [False] * 4])
AT_END = np.array([0, 2 * INSERT, INSERT, 0])
IMPOSSIBLE = 1 << 60

TURNS = ["conversation", "place", "role", "text"]
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _costs(layers: np.ndarray, lengths: np.ndarray, role: np.ndarray, doomed: np.ndarray, cut: np.ndarray,
           first: np.ndarray) -> np.ndarray:
    """Least cost from every state before every row to the end; all conversations advance together."""
    costs = np.full((len(role) + len(lengths), 5), IMPOSSIBLE)
    costs[layers + lengths, :4] = AT_END
    longest_first = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[longest_first], -np.arange(1, lengths.max() + 1), "right")
    for back, count in enumerate(active, 1):
        one = longest_first[:count]
        row, layer = first[one] + lengths[one] - back, layers[one] + lengths[one] - back
        after, extra = costs[layer + 1], CUT * cut[row, None]
        stay = np.minimum(np.take_along_axis(after, KEPT[role[row]], 1), after[:, NEXT] + REROLE) + extra
        best = np.minimum(after[:, :4] + DELETE, np.where(doomed[row, None], IMPOSSIBLE, stay))
        costs[layer, :4] = np.minimum(best, np.minimum(best[:, NEXT] + INSERT, best[:, NEXT[NEXT]] + 2 * INSERT))
    return costs


def _steps(costs: np.ndarray, at: np.ndarray, role: np.ndarray, doomed: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Where each edit leads on a cheapest repair: node by (node, letter), -1 if it is on none.

    A node is a layer (the place before a row or the end) and a state. From a node, each letter
    leads to one other node at most.
    """
    leads = np.full((len(costs), 4, 4), -1)
    layer, extra = np.arange(len(costs))[:, None], CUT * cut[:, None]
    here, after = costs[at, :4], costs[at + 1]

    def mark(rows, letter, cheapest, target):
        leads[rows, :, letter] = np.where(cheapest, target, -1)

    mark(at, 0, here == after[:, :4] + DELETE, 4 * (at[:, None] + 1) + np.arange(4))
    mark(layer[:, 0], 1, costs[:, :4] == costs[:, NEXT] + INSERT, 4 * layer + NEXT)
    free, kept = ~doomed[:, None], KEPT[role]
    mark(at, 2, free & (here == np.take_along_axis(after, kept, 1) + extra), 4 * (at[:, None] + 1) + kept)
    mark(at, 3, free & (here == after[:, NEXT] + REROLE + extra), 4 * (at[:, None] + 1) + NEXT)
    return leads.reshape(-1, 4)


def _least_audits(leads: np.ndarray, starts: np.ndarray) -> list[str]:
    """The letters of the first path in alphabetical order from each start, by prefix doubling."""
    node, letter = np.nonzero(leads >= 0)
    end = len(node)  # an added step without a letter, at which every path ends
    step_at = np.full(leads.shape, end)
    step_at[node, letter] = np.arange(end)

    def least(nodes, rank):
        """The step of least rank at each node."""
        steps = step_at[nodes]
        order = np.where(steps == end, IMPOSSIBLE, rank[steps])
        return np.take_along_axis(steps, order.argmin(axis=1)[:, None], 1)[:, 0]

    rank = np.append(letter + 1, 0)
    pointer = np.append(least(leads[node, letter], rank), end)
    length, jumps = np.append(np.ones(end, np.int64), 0), []
    while (pointer != end).any():
        jumps.append(pointer)
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        length, pointer = length + length[pointer], pointer[pointer]
    chosen = least(starts, rank)
    sizes = length[chosen]
    ends = np.cumsum(sizes)
    step, offset = np.repeat(chosen, sizes), np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
    for level, jump in enumerate(jumps):
        step = np.where(offset >> level & 1, jump[step], step)
    letters = LETTERS[letter[step]].tobytes().decode() if len(step) else ""
    return [letters[e - n:e] for e, n in zip(ends.tolist(), sizes.tolist())]


def plan_repairs(first: np.ndarray, lengths: np.ndarray, role: np.ndarray, doomed: np.ndarray,
                 cut: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of the cheapest repair of each conversation.

    Rows lie one after another: conversation c has ``lengths[c]`` of them from ``first[c]`` on.
    ``role`` is 0 system, 1 user, 2 assistant or 3, ``doomed`` rows must go, ``cut`` ones cost more
    if they stay.
    """
    layers = first + np.arange(len(first))
    at = np.arange(len(role)) + np.repeat(np.arange(len(first)), lengths)
    costs = _costs(layers, lengths, role, doomed, cut, first)
    return costs[layers, BEGIN], _least_audits(_steps(costs, at, role, doomed, cut), 4 * layers + BEGIN)


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that none ends inside a conversation (column 0), with the starts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column(0).dictionary_encode("encode").indices.to_numpy()
        cut = int(np.flatnonzero(np.r_[True, last[1:] != last[:-1]])[-1])
        if held and cut == 0 and held[0].column(0)[0].as_py() == batch.column(0)[0].as_py():
            held.append(batch)
            continue
        if held or cut:
            yield _with_starts([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield _with_starts(held)


def _with_starts(pieces: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(pieces).combine_chunks()
    codes = table.column(0).combine_chunks().dictionary_encode("encode").indices.to_numpy()
    return table, np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and audit of each conversation from its sorted, short rows."""
    for table, first in _whole_conversations(batches):
        lengths = np.diff(np.r_[first, table.num_rows])
        owner = np.repeat(np.arange(len(first)), lengths)
        role, blank, cut = (table.column(i).to_numpy() for i in (2, 4, 5))
        repeated = pd.DataFrame({"owner": owner, "digest": table.column(3).to_pandas()}).duplicated().to_numpy() & ~blank
        cut = cut & ~repeated & ~blank
        illegal = np.r_[False, (owner[1:] == owner[:-1]) & ~LEGAL[role[:-1], role[1:]]]
        timed = table.column(1).is_valid().to_numpy()
        turns = pd.Series(table.column(1).fill_null(0).to_numpy()[timed]).groupby(owner[timed])
        gaps = (turns.max() - turns.min() + 1 - turns.nunique()).reindex(range(len(first)), fill_value=0)
        cost, audits = plan_repairs(first, lengths, role, blank | repeated, cut)
        counts = [np.bincount(owner, weights=fault, minlength=len(first)).astype(np.int64) for fault in (blank, repeated, cut, illegal)]
        yield pa.RecordBatch.from_arrays(
            [table.column(0).combine_chunks().take(pa.array(first)), *map(pa.array, (gaps.to_numpy(), *counts, cost, audits))],
            ["conversation", *(part.split()[0] for part in PLAN.split(", "))])


def _rows(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The four columns under fixed names, with a digest of role and text that also orders equal turns."""
    given = rows.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    return given.withColumn("digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def _role_code(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)


def find_repairs(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation: one row each.

    Rows count by turn, NULL turns first; equal turns are ordered by role, then by a digest. A NULL
    role or text is one space; a NULL conversation is a conversation like any other. ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours whose roles do not follow each other. Each row has one
    fault at most: ``blank`` (no visible text), ``duplicate`` (role and text occurred before) or
    ``truncated`` (no full stop, exclamation or question mark at its end).

    ``audit`` lists the edits: K keeps a row, R gives it the role that is due, D deletes it, I inserts a
    turn without text. K costs 0, D 4, R and I 3; a truncated row that stays adds 3.
    """
    solid = F.rtrim(F.col("text"), F.lit(WHITE))
    short = _rows(rows, conversation, turn, role, text).select(
        "conversation", "turn", _role_code(F.col("role")).alias("code"), "digest", (solid == "").alias("blank"),
        (~F.substring(solid, -1, 1).isin(".", "!", "?")).alias("cut"), "role")
    kind = short.schema["conversation"].dataType.simpleString()
    ordered = short.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "digest").drop("role")
    return ordered.mapInArrow(_examine, f"conversation {kind}, {PLAN}").withColumnRenamed("conversation", conversation)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each audit to the sorted rows that follow it."""
    due = {"": "user", "s": "user", "a": "user", "u": "assistant"}
    current, edits, last, place = None, iter(""), "", 0
    out: list[tuple] = []

    def emit(role, text):
        nonlocal last, place
        out.append((current, place, role, text))
        last, place = role[:1], place + 1

    def next_edit():
        """The edit of the next row, after the insertions before it; None at the end."""
        for letter in edits:
            if letter != "I":
                return letter
            emit(due[last], "")
        return None

    for batch in batches:
        kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        for start in range(0, batch.num_rows, SLICE_ROWS):
            for conversation, audit, role, text in zip(*(c.slice(start, SLICE_ROWS).to_pylist() for c in batch.columns)):
                if audit is not None:
                    next_edit()
                    current, edits, last, place = conversation, iter(audit), "", 0
                elif (edit := next_edit()) != "D":
                    emit(role if edit == "K" else due[last], text)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], TURNS)
            out.clear()
    next_edit()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], TURNS)


def repaired_turns(rows: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """Every turn of the repaired conversations, with its place from 0 on.

    ``repairs`` are those of ``find_repairs`` over the same rows. Turns of one conversation follow
    each other in one partition.
    """
    audits = repairs.select(F.col(conversation).alias("conversation"), "audit")
    texts = _rows(rows, conversation, turn, role, text)
    both = texts.unionByName(audits, allowMissingColumns=True)
    kind = both.schema["conversation"].dataType.simpleString()
    ordered = both.repartition("conversation").sortWithinPartitions("conversation", F.col("audit").desc_nulls_last(), "turn", "role", "digest")
    turns = ordered.select("conversation", "audit", "role", "text").mapInArrow(
        _repair, f"conversation {kind}, place long, role string, text string")
    return turns.withColumnRenamed("conversation", conversation)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 over the ``role:text`` lines of each conversation of ``repaired_turns``.

    Texts are hashed as they pass. A conversation without turns has no row.
    """
    conversation = turns.columns[0]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        for batch in batches:
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = key, sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield from written(done, batch)
            done = []
        if running:
            yield from written([(current, running.hexdigest())], batch)

    def written(rows, batch):
        if rows:
            keys, digests = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(digests)], ["conversation", "sha256"])

    kind = turns.schema[0].dataType.simpleString()
    flat = turns.toDF("conversation", "place", "role", "text")
    return flat.mapInArrow(digest, f"conversation {kind}, sha256 string").withColumnRenamed("conversation", conversation)
