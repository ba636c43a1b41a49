"""Cheapest repair of damaged conversations, by a Viterbi search that settles edits early.

A sound conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. Each turn is kept, given another role
or deleted, and empty turns may be inserted. The search reads a conversation turn
by turn and holds, for each state of this grammar, the cheapest edits that
lead there (its survivor). The survivors' edits form a tree of back pointers, in which
each edit counts the edits and survivors that rest on it. As soon as all
survivors descend from one edit, everything up to it is settled and leaves
memory. Equally cheap edits are compared by their whole unsettled strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

#: States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_EMPTY, "s"): _SYSTEM, (_EMPTY, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_WANTED = {_EMPTY: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}

_SPACES = " \t\n\x0b\x0c\r"
_EDITS = "conv_id bigint, step bigint, edit string, turn bigint, old_role string, fault string, role string, text string, cost bigint"


class _Edit:
    """An edit, the edit before it, and how many edits and survivors rest on it."""

    __slots__ = ("before", "cost", "kind", "role", "row", "uses")

    def __init__(self, before: _Edit | None, kind: str, role: str | None, row: dict | None, cost: int) -> None:
        self.before, self.kind, self.role, self.row, self.cost, self.uses = before, kind, role, row, cost, 0
        if before:
            before.uses += 1

    def release(self) -> None:
        """Give up one use; edits that nothing rests on any more go, back to the first that is still in use."""
        edit = self
        edit.uses -= 1
        while not edit.uses and edit.before:
            edit = edit.before
            edit.uses -= 1


class _Search:
    """The survivors of one conversation; ``settled`` edits can be taken at any time."""

    def __init__(self) -> None:
        self.root = _Edit(None, "", None, None, 0)
        self.survivors = {_EMPTY: (0, self.root)}
        self.root.uses = 1
        self.unsettled, self.look_at = 0, 16
        self._insert()

    def _unsettled(self, last: _Edit) -> list[_Edit]:
        found = []
        while last is not self.root:
            found.append(last)
            last = last.before
        return found[::-1]

    def _audit(self, last: _Edit, kind: str = "") -> str:
        return "".join(edit.kind for edit in self._unsettled(last)) + kind

    def _better(self, option: tuple, other: tuple | None) -> bool:
        """Whether (cost, edit before, kind, ...) is cheaper than the other, or as cheap with the smaller edit string."""
        if other is None or option[0] != other[0]:
            return other is None or option[0] < other[0]
        return self._audit(option[1], option[2]) < self._audit(other[1], other[2])

    def _insert(self) -> None:
        """Reach states by inserted turns, in an order that visits every state they lead to."""
        for state in (_EMPTY, _SYSTEM, _ASSISTANT, _USER):
            if state not in self.survivors:
                continue
            cost, last = self.survivors[state]
            role = _WANTED[state]
            to = _NEXT[state, role[0]]
            old = self.survivors.get(to)
            option = (cost + COSTS[INSERT], last, INSERT)
            if self._better(option, old and (*old, "")):
                edit = _Edit(last, INSERT, role, None, COSTS[INSERT])
                edit.uses = 1
                self.survivors[to] = (option[0], edit)
                if old:
                    old[1].release()

    def read(self, row: dict) -> None:
        """Go on by one turn of the conversation."""
        best: dict[int, tuple] = {}

        def offer(state: int, option: tuple) -> None:
            if self._better(option, best.get(state)):
                best[state] = option

        for state, (cost, last) in self.survivors.items():
            offer(state, (cost + COSTS[DELETE], last, DELETE, None, COSTS[DELETE]))
            if row["fault"] in ("blank", "duplicate"):
                continue
            extra = TRUNCATED_COST if row["fault"] == "truncated" else 0
            kept = _NEXT.get((state, (row["role"] or " ")[0]))
            if kept is not None:
                offer(kept, (cost + extra, last, KEEP, row["role"], extra))
            role = _WANTED[state]
            offer(_NEXT[state, role[0]], (cost + extra + COSTS[REROLE], last, REROLE, role, extra + COSTS[REROLE]))
        before = self.survivors
        self.survivors = {}
        for state, (cost, last, kind, role, own) in best.items():
            edit = _Edit(last, kind, role, row, own)
            edit.uses = 1
            self.survivors[state] = (cost, edit)
        for _, last in before.values():
            last.release()
        self._insert()
        self._drop_hopeless()
        self.unsettled += 1

    def _drop_hopeless(self) -> None:
        """Whatever follows the first two states can follow an assistant's turn too, at the price of a deleted system turn."""
        cost = self.survivors[_ASSISTANT][0]
        for state, more in ((_EMPTY, COSTS[DELETE]), (_SYSTEM, 0)):
            if state in self.survivors and self.survivors[state][0] > cost + more:
                self.survivors.pop(state)[1].release()

    def settled(self) -> list[_Edit]:
        """The edits that all survivors share; looked for whenever the unsettled turns have doubled."""
        if self.unsettled < self.look_at:
            return []
        shared = []
        for edit in self._unsettled(next(iter(self.survivors.values()))[1]):
            if self.root.uses > 1:
                break
            shared.append(edit)
            self.root, edit.before = edit, None
        self.unsettled -= sum(edit.row is not None for edit in shared)
        self.look_at = 2 * self.unsettled + 16
        return shared

    def finish(self) -> list[_Edit]:
        """The remaining edits of the cheapest sound conversation."""
        ends = [(*self.survivors[state], "") for state in (_EMPTY, _ASSISTANT) if state in self.survivors]
        best = ends[0]
        for end in ends[1:]:
            best = end if self._better(end, best) else best
        return self._unsettled(best[1])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each conversation of rows that arrive in order, and pass edits on as they settle."""
    schema = pa.schema(
        [(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in (x.split() for x in _EDITS.split(", "))]
    )
    rows = (row for batch in batches for part in range(0, batch.num_rows, 1024) for row in batch.slice(part, 1024).to_pylist())
    out: list[dict] = []
    size = 0
    for conv_id, turns in groupby(rows, key=lambda row: row["conv_id"]):
        search, step = _Search(), 0

        def found(edits: list[_Edit]) -> None:
            nonlocal step, size
            for edit in edits:
                step += 1
                row = edit.row or {}
                text = None if edit.kind == DELETE else row.get("text", "")
                size += len(text or "") + 100
                out.append(
                    {"conv_id": conv_id, "step": step, "edit": edit.kind, "turn": row.get("turn"), "old_role": row.get("role"),
                     "fault": row.get("fault"), "role": edit.role, "text": text, "cost": edit.cost}
                )

        for row in turns:
            search.read(row)
            found(search.settled())
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out, size = [], 0
        found(search.finish())
    yield pa.RecordBatch.from_pylist(out, schema=schema)


def _fault(text: Column, again: Column) -> Column:
    end = F.rtrim(text, F.lit(_SPACES))
    return (
        F.when(F.coalesce(end, F.lit("")) == "", "blank")
        .when(again, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that turn each conversation into a sound one, in order.

    ``turns`` has conv_id, turn, role and text. A conversation's rows are taken by turn, null turns
    first; rows with the same turn by role and text. A row's fault is the first that holds:
    ``blank`` (no text but white space), ``duplicate`` (role and text stood
    earlier in the conversation), ``truncated`` (does not end in one of ``.!?``).

    Blank and duplicate rows must be deleted. Deleting costs 4, giving a row the role user or assistant 3,
    inserting an empty turn 3, and each truncated row that stays 3. Of equally cheap edits, those with the
    least string of edit letters hold. Only a role's first letter matters; other
    roles than s..., u... and a... cannot stay, nor can a null role.

    Returns one row per edit: conv_id, step (from 1), edit (K keep, R change role, D delete, I insert), the row's
    turn, old_role and fault, the repaired role and text (null if deleted), and the cost.
    Rows with a null conv_id are one conversation. An empty table gives no
    rows; other columns are ignored.

    One task reads a conversation as a stream and holds only its unsettled turns.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = turns.select("conv_id", "turn", "role", "text").withColumn("_again", F.row_number().over(same) > 1)
    return (
        marked.withColumn("fault", _fault(F.col("text"), F.col("_again")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "_again")
        .drop("_again")
        .mapInArrow(_edits, _EDITS)
    )


def repair_summary(turns: DataFrame) -> DataFrame:
    """What ``repair_conversations`` found and did, one row per conversation.

    gaps counts missing turn numbers between the first and the last; blank, duplicate and truncated count the rows with that fault;
    illegal counts neighbours whose roles may not follow each other; cost is that of all edits, audit their letters in order.
    repaired_sha256 is the hash of the repaired turns as ``role:text`` lines.
    """
    step = F.struct("step", "edit", "old_role", "role", "text")
    n = {fault: F.count_if(F.col("fault") == fault) for fault in ("blank", "duplicate", "truncated")}
    by_conversation = repair_conversations(turns).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[count.alias(fault) for fault, count in n.items()],
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(step)).alias("_steps"),
    )
    old = F.transform(F.filter("_steps", lambda x: x.edit != INSERT), lambda x: F.left(F.coalesce(x.old_role, F.lit(" ")), F.lit(1)))
    pairs = F.zip_with(
        F.slice("_old", 1, F.greatest(F.size("_old") - 1, F.lit(0))), F.slice("_old", 2, F.size("_old")), lambda a, b: F.concat(a, b)
    )
    kept = F.filter("_steps", lambda x: x.edit != DELETE)
    lines = F.transform(kept, lambda x: F.concat(F.coalesce(x.role, F.lit("")), F.lit(":"), F.coalesce(x.text, F.lit(""))))
    return by_conversation.withColumn("_old", old).select(
        "conv_id",
        "gaps",
        *n,
        F.size(F.filter(pairs, lambda x: ~x.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
        "cost",
        F.array_join(F.transform("_steps", lambda x: x.edit), "").alias("audit"),
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
