"""Repair of damaged conversations with the fewest edits, by a Viterbi search over streamed turns.

A sound conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Each turn is kept, given another role or deleted, and empty turns may
be inserted; blank and repeated turns must go. The cheapest edits win, and among equally
cheap ones those whose initials come first in ASCII order.

The search keeps one survivor for each role that may have come last. Survivors are leaves
of a tree of backpointers whose nodes count their references. As soon as all survivors
share an ancestor, the edits up to it are final: they leave the tree and are emitted.
Memory thus follows the undecided turns, never the conversation. Ties are decided by the
whole undecided edits of both candidates. The edits of one turn never begin with those of
another choice for it, so the order of two survivors settles that of all that follows them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vecloom.llm.workers import map_arrow

SOLID = r"[^\x20\x09-\x0D]"
#: What may have come last: nothing, a system, a user or an assistant turn; and the roles allowed next.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: With two inserted turns and one deleted, the edits after any survivor fit each other one too,
#: so one that costs more than this above the cheapest can't win or tie.
BRIDGE = 2 * INSERT + DELETE

EDITS = "conv_id {id}, turn bigint, edit string, role string, text string, fault string, was string, cost bigint"


class Edit:
    """A node of the backpointer tree: the edits of one turn, its parent and how often it is referred to."""

    __slots__ = ("parent", "children", "edits", "state", "row", "alive")

    def __init__(self, parent: Edit | None, edits: str, state: int, row: tuple | None):
        self.parent, self.edits, self.state, self.row = parent, edits, state, row
        self.children: list[Edit] = []
        self.alive = False


def _choices(initial: str, fault: str | None) -> list[tuple[int, int, str, int]]:
    """(state before, state after, edits, cost) of every way to treat a turn; at most one turn is inserted before it."""
    extra, out = TRUNCATED * (fault == "truncated"), []
    for start in NEXT:
        befores = [(start, "", 0)] + [(to, "I", INSERT) for to in NEXT[start].values() if to in ROLE]
        for state, inserted, cost in befores:
            out.append((start, state, inserted + "D", cost + DELETE))
            if fault in ("blank", "duplicate"):
                continue
            if initial in NEXT[state]:
                out.append((start, NEXT[state][initial], inserted + "K", cost + extra))
            out += [(start, to, inserted + "R", cost + REROLE + extra) for to in NEXT[state].values() if to in ROLE]
    return out


class Repair:
    """The search over one conversation; ``add`` and ``finish`` return the edits that have become final."""

    known: dict[tuple[str, str | None], list[tuple[int, int, str, int]]] = {}

    def __init__(self):
        self.root = Edit(None, "", NOTHING, None)
        # state -> (cost, order among survivors by their edits, leaf)
        self.survivors = {NOTHING: (0, 0, self.root)}

    def add(self, row: tuple) -> Iterator[tuple]:
        """Take the next turn: (turn, role, text, fault)."""
        key = ((row[1] or " ")[0], row[3])
        if key not in self.known:
            if len(self.known) > 10_000:  # odd first letters of roles must not pile up
                self.known.clear()
            self.known[key] = _choices(*key)
        best: dict[int, tuple] = {}
        for start, end, edits, cost in self.known[key]:
            if start in self.survivors:
                before, order, _ = self.survivors[start]
                found = (before + cost, order, edits, start)
                if end not in best or found < best[end]:
                    best[end] = found
        leaves = [s[2] for s in self.survivors.values()]
        most = min(b[0] for b in best.values()) + BRIDGE
        ranked = sorted((s for s in best if best[s][0] <= most), key=lambda s: best[s][1:3])
        after = {}
        for rank, end in enumerate(ranked):
            cost, _, edits, start = best[end]
            parent = self.survivors[start][2]
            leaf = Edit(parent, edits, end, row)
            leaf.alive = True
            parent.children.append(leaf)
            after[end] = (cost, rank, leaf)
        self.survivors = after
        for leaf in leaves:
            leaf.alive = False
            self._free(leaf)
        return self._settled()

    def _free(self, node: Edit) -> None:
        """Drop a node nothing refers to, and its ancestors that this leaves without reference."""
        while node is not self.root and not node.alive and not node.children:
            node.parent.children.remove(node)
            node = node.parent

    def _settled(self) -> Iterator[tuple]:
        while not self.root.alive and len(self.root.children) == 1:
            before, self.root = self.root.state, self.root.children[0]
            self.root.parent = None
            yield from _spelled(before, self.root)

    def finish(self) -> Iterator[tuple]:
        """End the conversation: complete it with inserted turns where that is cheapest."""
        ends = {NOTHING: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
        cost, _, state = min((cost + INSERT * len(ends[s]), order, s) for s, (cost, order, _) in self.survivors.items())
        for s, (_, _, leaf) in self.survivors.items():
            leaf.alive = s == state
            self._free(leaf)
        yield from self._settled()
        for _ in ends[state]:
            state = next(to for to in NEXT[state].values() if to in ROLE)
            yield None, "I", ROLE[state], "", None, None, INSERT


def _spelled(before: int, node: Edit) -> Iterator[tuple]:
    """The edits of one turn as (turn, edit, role, text, fault, role before, cost)."""
    turn, role, text, fault = node.row
    for edit in node.edits:
        if edit == "I":
            before = next(to for to in NEXT[before].values() if to in ROLE)
            yield None, "I", ROLE[before], "", None, None, INSERT
        else:
            cost = DELETE if edit == "D" else REROLE * (edit == "R") + TRUNCATED * (fault == "truncated")
            yield turn, edit, ROLE[node.state] if edit == "R" else role, text, fault, role, cost


def _streams(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[object, bool, Iterator[tuple]]]:
    """Runs of rows with one conv_id: (conv_id, whether it differs from the run before, rows)."""
    before, first = None, True
    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in names]
        ids = batch.column("conv_id").to_pylist()
        at = 0
        while at < len(ids):
            to = at + 1
            while to < len(ids) and ids[to] == ids[at]:
                to += 1
            yield ids[at], first or ids[at] != before, zip(*(c[at:to] for c in columns))
            before, first, at = ids[at], False, to


def _faults(turns: DataFrame) -> DataFrame:
    """The turns of each conversation side by side and in order, each with its first fault."""
    told = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.regexp_extract("text", rf"(?s)({SOLID})[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("_told") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # One shuffle serves both orders: all rows of a conversation are in one partition throughout.
    return (rows.repartition("conv_id").withColumn("_told", F.row_number().over(told)).withColumn("fault", fault).drop("_told")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (conv_id, turn, role, text) sound.

    Rows are edits in order: edit K (kept), R (other role), D (deleted) or I (inserted), the
    role and text it leaves, the turn's fault (blank, duplicate, truncated or null), the role it
    had, and its cost. The result of a conversation are its rows other than D. Conversations
    lie side by side in their partition, in the order of their edits.

    Turns are taken by ``turn``, nulls first, equal ones by role and text. A null role or
    text counts as one space; rows with a null conv_id are one conversation. Repeated rows are
    duplicates. Other columns are ignored. An empty table has no edits.
    """
    kind = dict(turns.dtypes)["conv_id"]

    def run(batches):
        state, out = None, []

        def full(rows, conv):
            out.extend((conv, *r) for r in rows)

        conv = None
        for conv_id, new, rows in _streams(batches, ["turn", "role", "text", "fault"]):
            if new:
                if state:
                    full(state.finish(), conv)
                state, conv = Repair(), conv_id
            for row in rows:
                full(state.add(row), conv)
                if len(out) >= 2000:
                    yield _batch(out, schema)
                    out.clear()
        if state:
            full(state.finish(), conv)
        if out:
            yield _batch(out, schema)

    schema = EDITS.format(id=kind)
    return map_arrow(_faults(turns), run, schema)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], [n for n, _ in fields])


def summary(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result, read as a stream in its order.

    gaps counts missing turn numbers, illegal the neighbours among the given turns whose roles
    may not follow each other; repaired_sha256 is the hash of the result as lines ``role:text``.
    """
    schema = (f"conv_id {dict(edits.dtypes)['conv_id']}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
              "illegal bigint, cost bigint, audit string, repaired_sha256 string")

    def run(batches):
        out, seen = [], None
        for conv_id, new, rows in _streams(batches, ["turn", "edit", "role", "text", "fault", "was", "cost"]):
            if new:
                if seen:
                    out.append(seen.row())
                seen = _Summary(conv_id)
            for row in rows:
                seen.add(*row)
            if len(out) >= 2000:
                yield _batch(out, schema)
                out = []
        if seen:
            yield _batch(out + [seen.row()], schema)

    return map_arrow(edits, run, schema)


class _Summary:
    """Running counts and the hash of one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id, self.audit, self.hash, self.lines = conv_id, [], hashlib.sha256(), 0
        self.first = self.last = self.was = None
        self.distinct = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def add(self, turn, edit, role, text, fault, was, cost):
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.distinct, self.last = self.distinct + 1, turn
                self.first = turn if self.first is None else self.first
            self.illegal += self.was is not None and self.was[:1] + was[:1] not in ("su", "ua", "au")
            self.was = was
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.hash.update((("\n" if self.lines else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()
