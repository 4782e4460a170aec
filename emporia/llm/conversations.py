"""Repair of conversations whose turns are missing, repeated, blank or out of turn.

A whole conversation may begin with a system turn and then alternates between
user and assistant, who has the last word. Each turn is kept, given another
role or deleted, and missing turns are inserted, at the least cost. Of the
cheapest repairs the one whose audit, the initials of its edits, comes first
is chosen by prefix doubling: the optimal edits are ranked by their next 1, 2,
4, ... initials while their pointers double, and the ranks and pointers then
give the least path.

Turns are sorted over all tasks, so a very long conversation is shared among
many. What a task must know of the turns before and after its own are a state
and a row of costs out of a small fixed set.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import saved

ROLES = ("", "system", "user", "assistant")
#: States between turns: nothing yet, or the role that spoke last. Where a new or renamed turn leads from each.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
#: Where a turn that stays leads from each state, by its role.
KEPT = ((None,) * 4, (SYSTEM, None, None, None), (USER, USER, None, USER), (None, None, ASSISTANT, None))

#: Edits in the order of their initials; the first marks the end of an audit.
STOP, DELETE, INSERT, KEEP, REROLE = range(5)
INITIALS = np.array(["", "D", "I", "K", "R"])
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

#: Kinds of rows: the role (from 0) of a whole turn, 4 more if truncated; a turn that must go; the end of a conversation, or of a task's part of it.
TRUNCATED, MUST_GO, END, CONTINUED = 4, 8, 9, 10

SPACES = " \t\n\v\f\r"


def possible(kind: int, state: int) -> dict[int, tuple[int, int]]:
    """The edits of a row in a state: their cost and the state after them."""
    if kind in (END, CONTINUED):
        return {INSERT: (COSTS[INSERT], NEXT[state])} if kind == END and state in (SYSTEM, USER) else {STOP: (0, state)}
    edits = {DELETE: (COSTS[DELETE], state), INSERT: (COSTS[INSERT], NEXT[state])}
    if kind != MUST_GO:
        more = TRUNCATED_COST * (kind >= TRUNCATED)
        edits[REROLE] = COSTS[REROLE] + more, NEXT[state]
        if (to := KEPT[kind % TRUNCATED][state]) is not None:
            edits[KEEP] = COSTS[KEEP] + more, to
    return edits


def solved(kind: int, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], list[list[int]]]:
    """Least costs to the end from each state before a row, above the lowest of them, and the edits that reach them.

    ``ahead`` has those after the row.
    """
    edits = [possible(kind, q) for q in range(4)]
    cost = [min([c + ahead[to] for e, (c, to) in edits[q].items() if e != INSERT], default=1 << 20) for q in range(4)]
    for _ in range(3):
        cost = [min([cost[q], *(c + cost[to] for e, (c, to) in edits[q].items() if e == INSERT)]) for q in range(4)]
    best = [[e for e, (c, to) in sorted(edits[q].items()) if c + (cost if e == INSERT else ahead)[to] == cost[q]] for q in range(4)]
    return tuple(c - min(cost) for c in cost), best


@dataclass
class Tables:
    """Everything the search needs, by kind of row and number of the costs ahead of it."""

    costs: np.ndarray     # costs by number and state; number 0 holds at the end of a conversation
    before: np.ndarray    # number of the costs before a row
    optimal: np.ndarray   # whether an edit is on a cheapest path, by state
    to: np.ndarray        # state after an edit, by kind, state and edit
    through: np.ndarray   # state after the row along the least path, by state


@cache
def tables() -> Tables:
    end, _ = solved(END, (0,) * 4)
    numbers, todo, found = {end: 0}, deque([end]), {}
    while todo:
        ahead = todo.popleft()
        for kind in range(CONTINUED + 1):
            cost, best = (end, solved(END, (0,) * 4)[1]) if kind == END else (ahead, [[STOP]] * 4) if kind == CONTINUED else solved(kind, ahead)
            if cost not in numbers:
                numbers[cost] = len(numbers)
                todo.append(cost)
            found[kind, numbers[ahead]] = numbers[cost], best
    shape = CONTINUED + 1, len(numbers)
    t = Tables(np.array(list(numbers)), np.zeros(shape, np.int64), np.zeros((*shape, 4, 5), bool), np.zeros((CONTINUED + 1, 4, 5), np.int64), np.zeros((*shape, 4), np.int64))
    for (kind, ahead), (cost, best) in found.items():
        t.before[kind, ahead] = cost
        for q in range(4):
            t.optimal[kind, ahead, q, best[q]] = True
            for e, (_, to) in possible(kind, q).items():
                t.to[kind, q, e] = to
            state = q
            while best[state][0] == INSERT:
                state = NEXT[state]
            t.through[kind, ahead, q] = t.to[kind, state, best[state][0]]
    return t


def least_audits(kinds: np.ndarray, ahead: int, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest repair with the least audit of whole conversations: row, edit and state after it, in order.

    ``kinds`` has an ``END`` after each conversation; ``CONTINUED`` may end the
    last, with the costs numbered ``ahead`` after it. The first conversation
    begins in state ``first``.
    """
    t = tables()
    after = np.empty(len(kinds), np.int64)
    before = t.before.tolist()
    for i, kind in zip(range(len(kinds) - 1, -1, -1), kinds[::-1].tolist(), strict=True):
        after[i] = ahead
        ahead = before[kind][ahead]
    # Every optimal edit is a node of its own; those that leave the same row and state stand together.
    row, state, edit = np.nonzero(t.optimal[kinds, after])
    place = row * 4 + state
    to = t.to[kinds[row], state, edit]
    target = (row + (edit != STOP) * (edit != INSERT)) * 4 + to

    def least(rank: np.ndarray) -> np.ndarray:
        """The lowest-ranked edit of each row and state."""
        order = np.lexsort((rank, place))[::-1]
        out = np.zeros(len(kinds) * 4, np.int64)
        out[place[order]] = order
        return out

    rank = edit
    jumps = [least(rank)[target]]
    while (jumps[-1][jumps[-1]] != jumps[-1]).any():
        jump = jumps[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jumps.append(jump[jump])
    ends = np.flatnonzero(kinds >= END)
    begins = np.concatenate(([0], ends[:-1] + 1)) * 4
    begins[0] += first
    on = np.zeros(len(row), bool)
    on[least(rank)[begins]] = True
    for jump in reversed(jumps):
        on[jump[np.flatnonzero(on)]] = True
    path = np.flatnonzero(on & (edit != STOP))
    # Each edit at a row that costs something lowers what is left, so inserts come in order before the row's own edit.
    left = t.costs[t.before[kinds[row[path]], after[row[path]]], state[path]]
    path = path[np.lexsort((-left, row[path]))]
    return row[path], edit[path], to[path]


def prepared(turns: DataFrame) -> DataFrame:
    """Turns in order, with their fault and kind; equal rows count as one with ``copies``."""
    rows = saved(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                 .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
                 .withColumn("same", F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role").cast("string"), "role", "text")))
                 .withColumn("at", F.coalesce("turn", F.lit(-1 << 63))))
    # Few texts repeat in later turns. Written to a table, they let Spark split a very frequent one over tasks when joining.
    firsts = saved(rows.groupBy("same").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    words = F.rtrim("text", F.lit(SPACES))
    again = F.coalesce(F.col("at") > F.col("first"), F.lit(False))
    # The first of equal rows may be new to the conversation, the others aren't.
    first, others = F.struct(F.lit(1).cast("long").alias("copies"), again.alias("again")), F.struct((F.col("copies") - 1).alias("copies"), F.lit(True).alias("again"))
    parts = F.when(words == "", F.array(F.struct("copies", F.lit(False).alias("again")))).otherwise(F.array(first, others))
    fault = F.when(words == "", "blank").when(F.col("part.again"), "duplicate").when(~F.substring(words, -1, 1).isin(".", "!", "?"), "truncated")
    role = F.coalesce(*(F.when(F.col("role").startswith(name[0]), k) for k, name in enumerate(ROLES) if name), F.lit(0))
    rows = rows.join(firsts, "same", "left").withColumn("part", F.explode(F.filter(parts, lambda p: p["copies"] > 0))).withColumn("fault", fault)
    order = ["conv_id", "at", "head", "same", "again"]
    return rows.select(
        "conv_id", F.xxhash64("conv_id").alias("conv_hash"), "turn", "role", "text", "fault", "part.copies", "part.again", "at", "same", role.alias("own_role"),
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(role + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)).alias("kind"),
        F.substring(F.concat_ws(":", "role", "text"), 1, 100).alias("head")).repartitionByRange(*order).sortWithinPartitions(*order).drop("at", "head", "same", "again")


def runs(conv: np.ndarray) -> np.ndarray:
    """Where each conversation begins in a column of them."""
    return np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))


def part_summary(kinds: np.ndarray) -> tuple[list[int], list[int]]:
    """What a part of a conversation does to the costs after it, and to each state before it under each of those costs."""
    t = tables()
    ahead, out = np.arange(len(t.costs)), np.tile(np.arange(4), (len(t.costs), 1))
    for kind in kinds[::-1].tolist():
        out = np.take_along_axis(out, t.through[kind, ahead], 1)
        ahead = t.before[kind, ahead]
    return ahead.tolist(), out.ravel().tolist()


def parts_at_edges(ordered: DataFrame) -> dict[int, tuple[int, int | None]]:
    """By task, the state in which its first conversation begins and the number of the costs after its last one, if that goes on in the next task.

    Each task sends at most two short rows to the driver, whatever it holds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: list[tuple[int, list[np.ndarray]]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, kinds = batch["conv_hash"].to_numpy(), batch["kind"].to_numpy().astype(np.int8)
            cuts = [*runs(conv).tolist(), len(conv)]
            for a, b in sorted({(cuts[0], cuts[1]), (cuts[-2], cuts[-1])}):
                if a == 0 and edges and edges[-1][0] == conv[0]:
                    edges[-1][1].append(kinds[a:b])
                else:
                    edges[1:] = [(int(conv[a]), [kinds[a:b]])] if edges else []
                    edges = edges or [(int(conv[a]), [kinds[a:b]])]
        rows = [(TaskContext.get().partitionId(), k, conv, *part_summary(np.concatenate(parts))) for k, (conv, parts) in enumerate(edges)]
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(("task", "k", "conv", "before", "out"), r, strict=True)) for r in rows], EDGE)

    known: dict[int, tuple[int, int | None]] = {}
    rows = sorted(ordered.select("conv_hash", "kind").mapInArrow(run, "task int, k int, conv long, before array<int>, out array<int>").collect())
    for _, same in groupby(rows, key=lambda r: r.conv):
        parts = list(same)
        ahead: list[int] = [0]
        for p in reversed(parts[1:]):
            ahead.insert(0, p.before[ahead[0]])
        state = BEGIN
        for p, a in zip(parts, ahead, strict=True):
            begin, _ = known.get(p.task, (BEGIN, None))
            known[p.task] = (state if p.k == 0 else begin, a if p is not parts[-1] else None)
            state = p.out[a * 4 + state]
    return {task: edge for task, edge in known.items() if edge != (BEGIN, None)}


EDGE = pa.schema([("task", pa.int32()), ("k", pa.int32()), ("conv", pa.int64()), ("before", pa.list_(pa.int32())), ("out", pa.list_(pa.int32()))])
OWN = ("turn", "fault", "own_role")


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row per edit.

    Returns ``conv_id``, ``task`` and ``place``, which order a conversation's
    edits, ``edit`` (D delete, I insert, K keep, R give another role), ``role``
    and ``text`` after it, and of the turn as it was ``turn``, ``fault`` (blank,
    duplicate, truncated or null) and ``own_role``, a place in ``ROLES`` by its
    initial. ``copies`` deletions of equal rows stand in one row.

    Turns are taken in ascending order, those without a number first, equal
    numbers by role and text. A null role or text counts as empty. Rows with a
    null ``conv_id`` are one conversation. An empty table has no edits.
    """
    ordered = saved(prepared(turns))
    edges = parts_at_edges(ordered)

    def edited(part: pa.Table, first: int, ahead: int | None) -> pa.Table:
        starts = runs(part["conv_hash"].to_numpy())
        ends = np.append(starts[1:], part.num_rows)
        kinds = np.insert(part["kind"].to_numpy().astype(np.int64), ends, END)
        real = np.insert(np.arange(part.num_rows), ends, ends - 1)
        if ahead is not None:
            kinds[-1] = CONTINUED
        row, edit, state = least_audits(kinds, ahead or 0, first)
        new = edit == INSERT
        own = pa.array(real[row], mask=new)
        role = pa.chunked_array([pa.array(np.where(new | (edit == REROLE), np.array(ROLES, object)[state], None), pa.string())])
        return pa.table({
            "conv_id": part["conv_id"].take(pa.array(real[row])), "edit": pa.array(INITIALS[edit]), "role": pc.coalesce(role, part["role"].take(pa.array(real[row]))),
            "text": part["text"].take(own).fill_null(""), "copies": part["copies"].take(own).fill_null(1), **{c: part[c].take(own) for c in OWN}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        first, last = edges.get(task, (BEGIN, None))
        waiting: list[pa.RecordBatch] = []
        place = 0

        def finished(rows: list[pa.RecordBatch], ahead: int | None) -> Iterator[pa.RecordBatch]:
            nonlocal place, first
            table = edited(pa.Table.from_batches(rows), first, ahead)
            first = BEGIN
            table = table.append_column("task", pa.array(np.full(len(table), task, np.int32))).append_column("place", pa.array(np.arange(place, place + len(table))))
            place += len(table)
            yield from table.select([f.split(" ")[0] for f in edits.split(", ")]).combine_chunks().to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch["conv_hash"].to_numpy()
            start = int(runs(conv)[-1])
            if waiting and (start or waiting[-1]["conv_hash"][-1].as_py() != conv[0]):
                yield from finished([*waiting, batch.slice(0, start)], None)
                waiting = []
            elif start:
                yield from finished([batch.slice(0, start)], None)
            waiting.append(batch.slice(start))
        if waiting:
            yield from finished(waiting, last)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    edits = f"conv_id {id_type}, task int, place long, edit string, role string, text string, copies long, turn long, fault string, own_role int"
    return ordered.mapInArrow(run, edits)


#: Roles, by their place in ROLES, that may follow one another.
IN_TURN = frozenset([(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)])
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Report:
    """Figures and digest of one conversation, gathered from its edits in order."""

    def __init__(self) -> None:
        self.turns: list[int] = []
        self.distinct = 0
        self.n = dict.fromkeys(REPORT, 0)
        self.last: int | None = None
        self.audit: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, edit: str, role: str, text: str, copies: int, turn: int | None, fault: str | None, own_role: int | None) -> None:
        self.audit.append(edit * copies)
        self.n["cost"] += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] * copies + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{'\n' * self.begun}{role}:{text}".encode())
            self.begun = True
        if own_role is None:
            return
        if fault:
            self.n[fault] += copies
        self.n["illegal"] += (copies - 1) + (self.last is not None and (self.last, own_role) not in IN_TURN)
        self.last = own_role
        if turn is not None and (not self.turns or turn != self.turns[-1]):
            self.turns[1:] = [turn]
            self.distinct += 1

    def row(self) -> list[int | str]:
        self.n["gaps"] = self.turns[-1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return [*self.n.values(), "".join(self.audit), self.digest.hexdigest()]


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``edits``, as ``repair`` returns them.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), turns that were ``blank``, ``duplicate`` or ``truncated``,
    ``illegal`` (neighbours out of turn), ``cost``, the ``audit`` of all edits
    and ``repaired_sha256``, a digest of the repaired ``role:text`` lines. The
    digest needs a conversation's text in order, so one task reads it as a
    stream and keeps only the figures and the audit in memory.
    """
    id_type = edits.schema["conv_id"].dataType.simpleString()
    order = ["conv_hash", "task", "place"]
    columns = ["edit", "role", "text", "copies", "turn", "fault", "own_role"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, report = None, Report()
        for batch in batches:
            done, hashes = [], batch["conv_hash"].to_pylist()
            ids = batch["conv_id"].to_pylist()
            for h, i, *row in zip(hashes, ids, *(batch[c].to_pylist() for c in columns), strict=True):
                if conv is None or conv[0] != h:
                    if conv is not None:
                        done.append([conv[1], *report.row()])
                    conv, report = (h, i), Report()
                report.add(*row)
            if done:
                yield reported(done)
        if conv is not None:
            yield reported([[conv[1], *report.row()]])

    names = ["conv_id", *REPORT, "audit", "repaired_sha256"]

    def reported(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) if n in names[7:] or n == "conv_id" else pa.array(c, pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

    return edits.withColumn("conv_hash", F.xxhash64("conv_id")).repartition("conv_hash").sortWithinPartitions(*order).mapInArrow(
        run, f"conv_id {id_type}, {', '.join(f'{c} long' for c in REPORT)}, audit string, repaired_sha256 string")
