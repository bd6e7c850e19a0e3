"""Repairs conversations whose turns are missing, repeated, blank or in the wrong order.

A conversation is sound when its roles are an optional system turn and then
pairs of user and assistant.  Of all ways to keep, re-role, delete and insert
turns that lead there, the cheapest is found by a Viterbi search over the
roles: for every role that could come last, one surviving list of edits.

Survivors share a tree of back pointers that count their uses.  Once all of
them have the same ancestor, the edits up to it are certain and are passed on,
so only undecided turns are held, however long a conversation is.  Equally
cheap survivors are compared over everything that they do not share.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.session import ship_with_tasks

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# Which initial may follow the last kept one; a conversation may end at "" and at "a".
FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
ROLES = {"u": "user", "a": "assistant"}

BLANKS = " \t\n\x0b\x0c\r"
LAWFUL_PAIRS = ("su", "ua", "au")
BATCH_ROWS = 2_000


class Edit:
    """One edit, the edits before it, and how many later edits and survivors build on it."""

    __slots__ = ("before", "kind", "role", "turn", "uses")

    def __init__(self, before, kind, role=None, turn=None):
        self.before, self.kind, self.role, self.turn, self.uses = before, kind, role, turn, 0
        if before is not None:
            before.uses += 1


def _release(edit: Edit) -> None:
    """Takes an unused edit out of the tree, and those that only it used."""
    while edit.uses == 0 and edit.before is not None:
        edit.before.uses -= 1
        edit = edit.before


def _path(edit: Edit, root: Edit) -> str:
    """Kinds of the edits after ``root``, in order."""
    kinds = []
    while edit is not root:
        kinds.append(edit.kind)
        edit = edit.before
    return "".join(reversed(kinds))


class Search:
    """The Viterbi search over one conversation; turns go in, certain edits come out."""

    def __init__(self):
        self.root = Edit(None, "")
        self.root.uses = 1
        self.best = {"": (0, self.root)}
        self._insert()

    def _better(self, a: tuple, b: tuple | None) -> bool:
        """Whether candidate ``a`` beats ``b``: cheaper, or as cheap with the smaller list of edits."""
        if b is None or a[0] != b[0]:
            return b is None or a[0] < b[0]
        return _path(a[1], self.root) + a[2] < _path(b[1], self.root) + b[2]

    def _replace(self, found: dict[str, tuple], turn) -> None:
        """Makes candidates ``(cost, edit before, kind, role)`` the survivors of their last roles."""
        old, new = self.best, {}
        for last, (cost, before, kind, role) in found.items():
            new[last] = (cost, Edit(before, kind, role, turn) if kind else before)
        for _, edit in new.values():
            edit.uses += 1
        for _, edit in old.values():
            edit.uses -= 1
            _release(edit)
        self.best = new

    def _insert(self) -> None:
        """Adds the survivors that inserted turns lead to, and drops those that can no longer win."""
        for last in ("u", "a"):
            found = {k: (c, e, "", None) for k, (c, e) in self.best.items()}
            for before, (cost, edit) in self.best.items():
                candidate = (cost + COST[INSERT], edit, INSERT, ROLES[last])
                if last in FOLLOWS[before] and self._better(candidate, found.get(last)):
                    found[last] = candidate
            self._replace(found, None)
        # From "a" on everything is possible but a later system turn, which can be deleted instead.
        cost, edit = self.best["a"]
        for last, allowance in (("", COST[DELETE]), ("s", 0)):
            if last in self.best and self._better((cost + allowance, edit, ""), (*self.best[last], "")):
                self.best[last][1].uses -= 1
                _release(self.best.pop(last)[1])

    def add(self, turn: dict) -> Iterator[Edit]:
        """Takes the next turn and yields the edits that have become certain."""
        extra = TRUNCATED_COST if turn["fault"] == "truncated" else 0
        found = {}

        def offer(last, candidate):
            if self._better(candidate, found.get(last)):
                found[last] = candidate

        for before, (cost, edit) in self.best.items():
            offer(before, (cost + COST[DELETE], edit, DELETE, None))
            if turn["fault"] in ("blank", "duplicate"):
                continue
            for last in FOLLOWS[before]:
                if turn["role"][:1] == last:
                    offer(last, (cost + COST[KEEP] + extra, edit, KEEP, turn["role"]))
                elif last in ROLES:
                    offer(last, (cost + COST[REROLE] + extra, edit, REROLE, ROLES[last]))
        self._replace(found, turn)
        self._insert()
        yield from self._certain()

    def _certain(self) -> Iterator[Edit]:
        path, edit = [], next(iter(self.best.values()))[1]
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.before = None
            yield self.root

    def finish(self) -> Iterator[Edit]:
        """Settles on the cheapest sound end and yields the remaining edits."""
        ends = [(*self.best[last], "") for last in ("", "a") if last in self.best]
        chosen = ends[-1] if len(ends) == 1 or self._better(ends[1], ends[0]) else ends[0]
        path, edit = [], chosen[1]
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        yield from reversed(path)


def _find_fault(text: str, seen: bool) -> str | None:
    said = text.rstrip(BLANKS)
    if not said:
        return "blank"
    if seen:
        return "duplicate"
    return None if said[-1] in ".!?" else "truncated"


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Rows of batches sorted by conversation, each with whether it opens a new one."""
    current = object()
    for batch in batches:
        for row in batch.to_pylist():
            yield row["id"] != current, row
            current = row["id"]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search, owner, out = None, None, []

    def write(edits):
        for e in edits:
            turn = e.turn or {"turn": None, "role": None, "fault": None, "text": ""}
            out.append({"id": owner, "turn": turn["turn"], "found_role": turn["role"], "fault": turn["fault"],
                        "edit": e.kind, "role": e.role, "text": turn["text"]})

    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field("id"), ("turn", pa.int64()), *[
        (c, pa.string()) for c in ("found_role", "fault", "edit", "role", "text")]])
    for opens, row in _conversations(chain([first], batches)):
        if opens:
            if search:
                write(search.finish())
            search, owner = Search(), row["id"]
        row["fault"] = _find_fault(row["text"], row["seen"])
        write(search.add(row))
        if len(out) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out.clear()
    if search:
        write(search.finish())
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit, in order.

    ``turns`` has ``id_col, turn, role, text``; turns are taken in ascending
    order, those without a number first, ties by role and text.  Null roles and
    texts count as empty, rows without an id form one conversation, and other
    columns are ignored.  Columns: ``id, turn, found_role, fault, edit, role,
    text``; an inserted turn has neither number nor found role, a deleted one no
    role.  ``fault`` is ``blank``, ``duplicate`` (said before in the same role),
    ``truncated`` (no closing mark) or null.

    The turns of a conversation depend on each other, so they pass through one
    task, as a sorted stream that can spill to disk.  Read the edits of a
    conversation in this order only from this frame itself, not after a shuffle.
    """
    rows = turns.select(F.col(f"`{id_col}`").alias("id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ordered = (rows.repartition("id").withColumn("seen", F.row_number().over(said) > 1)
               .sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text", "seen"))
    kind = rows.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(_repair, f"id {kind}, turn bigint, found_role string, fault string, edit string, "
                                       "role string, text string")


class Summary:
    """Counts and digests of one conversation, gathered edit by edit."""

    def __init__(self, owner):
        self.owner, self.numbers, self.cost, self.illegal = owner, [], 0, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit, self.digest, self.kept, self.last_role = [], hashlib.sha256(), 0, None

    def add(self, e: dict) -> None:
        self.audit.append(e["edit"])
        self.cost += COST[e["edit"]]
        if e["edit"] != INSERT:
            self._count_found(e)
        if e["edit"] != DELETE:
            self.cost += TRUNCATED_COST if e["fault"] == "truncated" else 0
            self.digest.update(f"{chr(10) if self.kept else ''}{e['role']}:{e['text']}".encode())
            self.kept += 1

    def _count_found(self, e: dict) -> None:
        if e["fault"]:
            self.faults[e["fault"]] += 1
        if self.last_role is not None and self.last_role[:1] + e["found_role"][:1] not in LAWFUL_PAIRS:
            self.illegal += 1
        self.last_role = e["found_role"]
        if e["turn"] is not None:
            if not self.numbers:
                self.numbers = [e["turn"], e["turn"], 1]
            elif e["turn"] != self.numbers[1]:
                self.numbers = [self.numbers[0], e["turn"], self.numbers[2] + 1]

    def row(self) -> dict:
        first, last, distinct = self.numbers or (0, -1, 0)
        return {"id": self.owner, "gaps": last - first + 1 - distinct, **self.faults, "illegal": self.illegal,
                "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary, out, first = None, [], next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field("id"), *[(c, pa.int64()) for c in COUNTS],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    for opens, edit in _conversations(chain([first], batches)):
        if opens:
            if summary:
                out.append(summary.row())
            summary = Summary(edit["id"])
        summary.add(edit)
        if len(out) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out = []
    if summary:
        yield pa.RecordBatch.from_pylist([*out, summary.row()], schema=schema)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults found, costs and what was done.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles may not follow each other, ``audit`` lists the edits' letters, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    kind = edits.schema["id"].dataType.simpleString()
    return edits.mapInArrow(_summarize, f"id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, "
                                        "audit string, repaired_sha256 string")


ship_with_tasks(sys.modules[__name__])
