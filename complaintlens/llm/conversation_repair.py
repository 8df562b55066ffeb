"""Mend the turn structure of conversations with the cheapest edits.

A sound conversation starts with a system turn or none, and then alternates between user and
assistant, ending with the assistant. Turns can be kept, deleted or given another role, and empty
turns can be put in; what these cost is in ``COSTS``. Among the cheapest repairs, the one whose
initials come first in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from complaintlens.sources.tables import materialize

SPACES = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: Keeping a turn that breaks off costs so much more.
BROKEN_OFF = 1
FOUND = ("place", "fault", "new_turn", "misplaced")

# What the last turn so far is.
START, SYSTEM, USER, ASSISTANT = range(4)
ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


class Edit:
    """The latest edit of a repair, linked to those before it, which other repairs share.

    ``above[k]`` is the edit 2**k steps earlier and ``code`` a rolling hash of all initials so far.
    """

    __slots__ = ("kind", "place", "role", "length", "code", "above")

    def __init__(self, kind: str, place: int | None, role: str | None, before: Edit | None):
        self.kind, self.place, self.role = kind, place, role
        self.length, self.code, self.above = 0, 0, []
        if before is not None:
            self.length = before.length + 1
            self.code = (before.code * 1_000_003 + ord(kind)) % ((1 << 61) - 1)
            self.above.append(before)
            while len(self.above[-1].above) >= len(self.above):
                self.above.append(self.above[-1].above[len(self.above) - 1])

    def upto(self, length: int) -> Edit:
        """The edit that ends the first ``length`` edits."""
        edit = self
        while edit.length > length:
            edit = edit.above[(edit.length - length).bit_length() - 1]
        return edit

    def initials(self) -> str:
        found, edit = [], self
        while edit.length:
            found.append(edit.kind)
            edit = edit.above[0]
        return "".join(reversed(found))


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the initials of ``a`` come before those of ``b``.

    The place where they part is found by jumps over stretches of equal hashes. Repairs of the same
    cost for the same turns that agree up to there share the edit before it; if they don't, hashes
    collided and the initials themselves are compared.
    """
    shorter = min(a.length, b.length)
    x, y = a.upto(shorter), b.upto(shorter)
    if x.code != y.code:
        for k in reversed(range(len(x.above))):
            if k < len(x.above) and x.above[k].code != y.above[k].code:
                x, y = x.above[k], y.above[k]
        if x.above[0] is y.above[0]:
            return x.kind < y.kind
    return a.initials() < b.initials()


class Repair:
    """The cheapest repair of the turns seen so far, for each role that the last one may have."""

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, Edit]] = {START: (0, Edit("", None, None, None))}
        self._insert()

    @staticmethod
    def _offer(best: dict, state: int, cost: int, kind: str, place: int | None, role: str | None, before: Edit) -> bool:
        if state in best and best[state][0] < cost:
            return False
        edit = Edit(kind, place, role, before)
        if state in best and best[state][0] == cost and not comes_first(edit, best[state][1]):
            return False
        best[state] = (cost, edit)
        return True

    def _insert(self) -> None:
        changed = list(self.best)
        while changed:
            state = changed.pop()
            cost, before = self.best[state]
            if self._offer(self.best, ANSWER[state], cost + COSTS["I"], "I", None, ROLES[ANSWER[state]], before):
                changed.append(ANSWER[state])

    def add(self, place: int, initial: str, fault: str | None) -> None:
        new: dict[int, tuple[int, Edit]] = {}
        extra = BROKEN_OFF if fault == "truncated" else 0
        for state, (cost, before) in self.best.items():
            self._offer(new, state, cost + COSTS["D"], "D", place, None, before)
            if fault in ("blank", "duplicate"):
                continue
            self._offer(new, ANSWER[state], cost + COSTS["R"] + extra, "R", place, ROLES[ANSWER[state]], before)
            kept = INITIALS.get(initial)
            if kept == ANSWER[state] or (kept == SYSTEM and state == START):
                self._offer(new, kept, cost + extra, "K", place, None, before)
        self.best = new
        self._insert()

    def edits(self) -> list[Edit]:
        cost, last = self.best[START] if START in self.best else self.best[ASSISTANT]
        other, answered = self.best[ASSISTANT]
        if other < cost or (other == cost and answered is not last and comes_first(answered, last)):
            last = answered
        found = []
        while last.length:
            found.append(last)
            last = last.above[0]
        return found[::-1]


def label_faults(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text, ...)`` with what is wrong with each turn.

    A null role or text counts as one space. Turns are taken by ``turn``, nulls first, then role
    and text; ``place`` counts them from 1. ``fault`` is the first that holds of ``blank`` (white
    space only), ``duplicate`` (role and text seen earlier in the conversation) and ``truncated``
    (not ending in a full stop, exclamation or question mark), else null. ``new_turn`` marks the
    first row of each turn number, ``misplaced`` roles that can't follow the one before. Input
    columns of these names are replaced. A null ``conv_id`` is a conversation like any other.
    """
    kept = [c for c in turns.columns if c not in FOUND]
    filled = turns.select(*[F.coalesce(c, F.lit(" ")).alias(c) if c in ("role", "text") else F.col(f"`{c}`") for c in kept])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1))
    placed = filled.select(
        "*",
        F.row_number().over(order).cast("long").alias("place"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("misplaced"),
    )
    said = F.rtrim("text", F.lit(SPACES))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = F.when(said == "", "blank").when(again, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    return placed.withColumn("fault", fault).select(*[f"`{c}`" for c in kept], *FOUND)


def cheapest_edits(labelled: DataFrame) -> DataFrame:
    """``conv_id, step, edit, place, role``: one row for each edit, in order by ``step``.

    ``edit`` is K, R, D or I; ``place`` is that of the turn it is about (null: a new turn) and
    ``role`` the one given to it. Texts stay where they are: a task sees three short columns.
    """
    schema = StructType(
        [labelled.schema["conv_id"], StructField("step", LongType()), StructField("edit", StringType()), StructField("place", LongType()), StructField("role", StringType())]
    )
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, current, kind = None, None, None
        rows: list[tuple] = []

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [kind, *kinds])], names=schema.names)

        def close() -> None:
            rows.extend((current, i, e.kind, e.place, e.role) for i, e in enumerate(repair.edits()))

        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, place, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "initial", "fault"))):
                if place == 1:
                    if repair is not None:
                        close()
                    repair, current = Repair(), conv
                repair.add(place, initial, fault)
                if len(rows) > 20_000:
                    yield out()
                    rows.clear()
        if repair is not None:
            close()
        if rows:
            yield out()

    narrow = labelled.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), "fault")
    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit beside the turn it is about; without those whose ``edit`` is D, the mended conversations.

    Returns the columns of ``turns`` with ``step``, ``edit`` and what ``label_faults`` adds. A new turn
    has the empty text and null in all other columns but ``conv_id`` and ``role``.
    """
    labelled = materialize(label_faults(turns), "labelled-turns")
    same = F.col("t.conv_id").eqNullSafe(F.col("e.conv_id")) & (F.col("t.place") == F.col("e.place"))
    given = {"conv_id": F.col("e.conv_id"), "role": F.coalesce("e.role", "t.role"), "text": F.coalesce("t.text", F.lit(""))}
    kept = [c for c in labelled.columns if c not in ("step", "edit")]
    both = cheapest_edits(labelled).alias("e").join(labelled.alias("t"), same, "left")
    return both.select(*[given.get(c, F.col(f"t.`{c}`")).alias(c) for c in kept], "e.step", "e.edit")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``turns``, and what mended it.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last), the numbers
    of ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (misplaced) turns, the ``cost`` of the
    repair, its initials as ``audit`` and the SHA-256 of the mended ``role:text`` lines.
    """
    steps = F.array_sort(F.collect_list(F.struct("step", "edit", F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text")).alias("line"))))
    price = F.element_at(F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair]), F.col("edit"))
    broken = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), BROKEN_OFF).otherwise(0)
    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    found = repair_conversations(turns).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        fault("blank"),
        fault("duplicate"),
        fault("truncated"),
        F.count_if("misplaced").alias("illegal"),
        F.sum(price + broken).cast("long").alias("cost"),
        steps.alias("steps"),
    )
    return found.select(
        *[c for c in found.columns if c != "steps"],
        F.array_join("steps.edit", "").alias("audit"),
        F.sha2(F.encode(F.array_join("steps.line", "\n"), "UTF-8"), 256).alias("repaired_sha256"),
    )
