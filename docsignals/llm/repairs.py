"""Repair the structure of conversations with the fewest costly edits.

A sound conversation is an optional system message, then user and assistant in turn. Rows are
kept, given another role or deleted, and missing messages are inserted empty. Of the cheapest
ways the one whose edits come first in ASCII order is taken.

For each role that a repair so far may end in, the best list of edits is kept as a chain of
nodes that share their beginnings. Each node knows its ancestors 1, 2, 4, ... steps back and
a rolling hash of the whole chain, so two lists of equal cost are compared by searching for the
end of their common beginning; that beginning is then checked node by node, as hashes may
collide. Once all chains agree on a beginning, its rows leave the task: memory holds only the
rows since then, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}  # delete, insert, keep, give another role
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
# What may follow: nothing yet, a system message, a user's message, an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
SOUND_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
_PRIME = (1 << 61) - 1
_BASE = 0x1F3D5B79
SETTLE = 1024  # rows between two looks for a common beginning


class Edit:
    """The last edit of a list, linked to the edits before it."""

    __slots__ = ("kind", "role", "row", "depth", "hash", "back")

    def __init__(self, before: Edit | None, kind: str, role: str | None = None, row: tuple | None = None) -> None:
        self.kind, self.role, self.row = kind, role, row
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(kind)) % _PRIME if before else 0
        self.back = []
        while before:  # the ancestor 2**k steps back
            self.back.append(before)
            k = len(self.back) - 1
            before = before.back[k] if k < len(before.back) else None


def _ancestor(edit: Edit, depth: int) -> Edit:
    while edit.depth > depth:
        edit = edit.back[(edit.depth - depth).bit_length() - 1]
    return edit


def _chain(edit: Edit, after: Edit | None = None) -> list[Edit]:
    """The edits of a list in order, all or those after one of them."""
    out = []
    while edit.back and edit is not after:
        out.append(edit)
        edit = edit.back[0]
    return out[::-1]


def comes_first(one: Edit, other: Edit) -> bool:
    """Whether the kinds of one list of edits sort before those of another."""
    depth = min(one.depth, other.depth)
    a, b = _ancestor(one, depth), _ancestor(other, depth)
    if a.hash == b.hash:
        same, order = (a, b), one.depth < other.depth
    else:
        for k in range(min(len(a.back), len(b.back)) - 1, -1, -1):
            if k < len(a.back) and k < len(b.back) and a.back[k].hash != b.back[k].hash:
                a, b = a.back[k], b.back[k]
        same, order = (a.back[0], b.back[0]), a.kind < b.kind
    a, b = same
    while a is not b:
        if a.kind != b.kind:  # equal hashes of different lists
            return [e.kind for e in _chain(one)] < [e.kind for e in _chain(other)]
        a, b = a.back[0], b.back[0]
    return order


class Repairs:
    """The best repairs of the rows so far, by the role that they end in."""

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, Edit]] = {START: (0, Edit(None, ""))}
        self._insert()

    def _offer(self, state: int, cost: int, before: Edit, kind: str, role: str | None = None, row: tuple | None = None) -> None:
        known = self.best.get(state)
        if known is None or cost <= known[0]:
            edit = Edit(before, kind, role, row)
            if known is None or cost < known[0] or comes_first(edit, known[1]):
                self.best[state] = cost, edit

    def _insert(self) -> None:
        """Let messages be inserted here, and drop repairs that cannot win any more."""
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in self.best:
                cost, before = self.best[state]
                initial = "a" if state == USER else "u"
                self._offer(NEXT[state][initial], cost + COSTS["I"], before, "I", ROLES[initial])
        # what follows a complete exchange costs at most one deleted system message more
        complete = self.best[ASSISTANT][0]
        for state, more in ((START, COSTS["D"]), (SYSTEM, 0)):
            if state in self.best and self.best[state][0] > complete + more:
                del self.best[state]

    def add(self, row: tuple) -> None:
        """Take the next row: turn, role, text and fault."""
        _, role, _, fault = row
        before, self.best = self.best, {}
        for state, (cost, edit) in before.items():
            self._offer(state, cost + COSTS["D"], edit, "D", None, row)
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + (TRUNCATED_COST if fault else 0)
            if (role or "")[:1] in NEXT[state]:
                self._offer(NEXT[state][role[:1]], kept + COSTS["K"], edit, "K", role, row)
            for initial, name in ROLES.items():
                if initial in NEXT[state]:
                    self._offer(NEXT[state][initial], kept + COSTS["R"], edit, "R", name, row)
        self._insert()

    def settled(self) -> list[Edit]:
        """Take out the edits on which all repairs agree."""
        depth = min(edit.depth for _, edit in self.best.values())
        common = {_ancestor(edit, depth) for _, edit in self.best.values()}
        while len(common) > 1:
            common = {edit.back[0] for edit in common}
        (last,) = common
        copies = {last: Edit(None, "")}
        for state, (cost, end) in self.best.items():
            for edit in _chain(end, last):
                if edit not in copies:
                    copies[edit] = Edit(copies[edit.back[0]], edit.kind, edit.role, edit.row)
            self.best[state] = cost, copies[end]
        return _chain(last)

    def finish(self) -> list[Edit]:
        """The edits left once no row follows."""
        ends = [self.best[state] for state in (START, ASSISTANT) if state in self.best]
        least = min(cost for cost, _ in ends)
        first, *others = [edit for cost, edit in ends if cost == least]
        return _chain(others[0] if others and comes_first(others[0], first) else first)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that give each conversation a sound structure.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows count in the order of turn
    (nulls first), role and text. A row is at fault if its text is null or blank, if the
    conversation had its role and text before (``duplicate``), or if it does not end in ``.``,
    ``!`` or ``?`` (``truncated``). The first two are always deleted.

    Returns one row for each edit: ``conv_id``, ``edit`` (D, I, K or R), the repaired ``role`` and
    ``text`` (null if deleted), and ``turn``, ``given_role`` and ``fault`` of the row (null if
    inserted). The edits of a conversation come together and in order. Rows without a ``conv_id``
    form one conversation. A conversation passes through one task, row by row.
    """
    turns = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ending = F.rtrim("text", F.lit(BLANKS))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.coalesce(ending, F.lit("")) == "", "blank").when(F.col("copy") > 1, "duplicate")
    fault = fault.when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated")
    rows = turns.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy").drop("copy")
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    schema = (
        f"conv_id {kinds['conv_id']}, edit string, role string, text string, "
        f"turn {kinds['turn']}, given_role string, fault string"
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairs, current, waiting, types = None, None, 0, None
        for batch in batches:
            out, types = [], (batch["conv_id"].type, batch["turn"].type)
            columns = [batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]
            for conv_id, *row in zip(*columns):
                if repairs is None or conv_id != current:
                    out += [(current, edit) for edit in (repairs.finish() if repairs else ())]
                    repairs, current, waiting = Repairs(), conv_id, 0
                repairs.add(tuple(row))
                waiting += 1
                if waiting % SETTLE == 0:
                    out += [(current, edit) for edit in repairs.settled()]
            yield _edits(out, *types)
        if repairs:
            yield _edits([(current, edit) for edit in repairs.finish()], *types)

    return rows.mapInArrow(repair, schema)


def _edits(edits: list[tuple], id_type: pa.DataType, turn_type: pa.DataType) -> pa.RecordBatch:
    rows = []
    for conv_id, edit in edits:
        turn, given, text, fault = edit.row or (None, None, "", None)
        rows.append((conv_id, edit.kind, edit.role, None if edit.kind == "D" else text, turn, given, fault))
    names = ("conv_id", "edit", "role", "text", "turn", "given_role", "fault")
    types = (id_type, pa.string(), pa.string(), pa.string(), turn_type, pa.string(), pa.string())
    return pa.record_batch({n: pa.array([row[i] for row in rows], t) for i, (n, t) in enumerate(zip(names, types))})


class _Report:
    """Figures of one conversation, from its edits in order."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.audit, self.digest = conv_id, [], hashlib.sha256()
        self.counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        self.turn = self.initial = None
        self.started = False

    def add(self, edit: str, role: str | None, text: str | None, turn: int | None, given: str | None, fault: str | None) -> None:
        counts = self.counts
        self.audit.append(edit)
        counts["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(("\n" * self.started + f"{role}:{text}").encode())
            self.started = True
        if edit == "I":
            return
        if fault:
            counts[fault] += 1
        initial = (given or "")[:1]
        counts["illegal"] += self.initial is not None and (self.initial, initial) not in SOUND_PAIRS
        self.initial = initial
        if turn is not None and turn != self.turn:
            counts["gaps"] += 0 if self.turn is None else turn - self.turn - 1
            self.turn = turn


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation, from edits as ``repair_conversations`` returns them.

    ``gaps`` (turns missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` (rows by fault), ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` (the edits' letters) and ``repaired_sha256`` (digest of the
    repaired ``role:text`` lines).
    """
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    id_type = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, id_type = None, None

        def table(done: list[_Report]) -> pa.RecordBatch:
            columns = {"conv_id": pa.array([r.conv_id for r in done], id_type)}
            columns |= {n: pa.array([r.counts[n] for r in done], pa.int64()) for n in names}
            columns["audit"] = pa.array(["".join(r.audit) for r in done], pa.string())
            columns["repaired_sha256"] = pa.array([r.digest.hexdigest() for r in done], pa.string())
            return pa.record_batch(columns)

        for batch in batches:
            done, id_type = [], batch["conv_id"].type
            columns = [batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text", "turn", "given_role", "fault")]
            for conv_id, *edit in zip(*columns):
                if current is None or conv_id != current.conv_id:
                    done += [current] if current else []
                    current = _Report(conv_id)
                current.add(*edit)
            yield table(done)
        if current:
            yield table([current])

    return edits.select("conv_id", "edit", "role", "text", "turn", "given_role", "fault").mapInArrow(report, schema)
