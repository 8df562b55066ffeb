"""Shared beginnings of conversations, and what storing each of them once would save.

Conversations are put in order of their turns and cut into ranges. Each range becomes a ternary
search tree over the numbers of its turns. A beginning that lies in several ranges is a node in each
of them. Every range knows the conversations just outside it, so it can tell which of these nodes it
is the first to hold and which have further turns elsewhere; then its figures add up with the others'.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.sources.tables import materialize

#: Conversation ids are listed in blocks that span so many ids.
ID_BLOCK = 4096
NODES = "node binary, parent binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, parent_conv_id long"
NO_IDS = hashlib.sha256(b"").hexdigest()


class TernaryTree:
    """A ternary search tree of sequences of numbers.

    Entry i is one number of a sequence: ``less`` and ``more`` lead to other numbers at the same
    depth, ``then`` to the numbers that follow it. 0 is no entry.
    """

    def __init__(self) -> None:
        self.number, self.less, self.more, self.then, self.depth = [-1], [0], [0], [0], [0]

    def insert(self, sequence: list[int]) -> list[int]:
        """Add a sequence; returns its entries, one for each number."""
        found: list[int] = []
        for depth, number in enumerate(sequence, 1):
            links, at = self.then, found[-1] if found else 0
            while entry := links[at]:
                if self.number[entry] == number:
                    break
                links, at = (self.less if number < self.number[entry] else self.more), entry
            if not entry:
                entry = links[at] = len(self.number)
                for column, value in ((self.number, number), (self.less, 0), (self.more, 0), (self.then, 0), (self.depth, depth)):
                    column.append(value)
            found.append(entry)
        return found

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """Every entry with the one it follows (0: none), which comes first."""
        waiting = [(self.then[0], 0)]
        while waiting:
            entry, parent = waiting.pop()
            if entry:
                yield entry, parent
                waiting += [(self.less[entry], parent), (self.more[entry], parent), (self.then[entry], entry)]


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before the rest of it, so that a tree stays balanced."""
    waiting = [(0, n)]
    while waiting:
        first, end = waiting.pop()
        if first < end:
            middle = (first + end) // 2
            yield middle
            waiting += [(first, middle), (middle + 1, end)]


def _range_nodes(part: pa.Table) -> pa.Table:
    """The nodes of one range of distinct conversations, with figures that add up over ranges.

    A node that may lie in other ranges too has ``node``, a digest of its turns, and a node below
    such a one has its ``parent``. All others are final.
    """
    rows = sorted(part.to_pylist(), key=lambda r: r["path"])
    inside = [r for r in rows if not r["outside"]]
    before = [r["path"] for r in rows if r["outside"] == -1]
    after = [r["path"] for r in rows if r["outside"] == 1]
    known = {turn: i for i, turn in enumerate(sorted({turn for r in inside for turn in r["path"]}))}

    tree = TernaryTree()
    entries: list[list[int]] = [[] for _ in inside]
    for i in middle_first(len(inside)):
        entries[i] = tree.insert([known[turn] for turn in inside[i]["path"]])

    n = len(tree.number)
    convs, least, size, ends = [0] * n, [None] * n, [0] * n, [NO_IDS] * n
    for row, path in zip(inside, entries):
        for entry, tokens in zip([0, *path], [0, *row["sizes"]]):
            convs[entry] += row["n_convs"]
            least[entry] = row["conv_id"] if least[entry] is None else min(least[entry], row["conv_id"])
            size[entry] = tokens
        ends[[0, *path][-1]] = row["ids_sha256"]

    # Entries that conversations outside share: those held before are counted there.
    shared = lambda path, others: max((len(commonprefix([path, x])) for x in others), default=-1)
    edge: dict[int, bytes] = {}
    old, continued = set(), set()
    for row, path, others, found in ((inside[0], entries[0], before, old), (inside[-1], entries[-1], after, continued)):
        digest = hashlib.sha256()
        for depth, entry in enumerate([0, *path][: shared(row["path"], others) + 1]):
            if depth:
                digest.update(row["path"][depth - 1])
            edge[entry] = digest.digest()
            found.add(entry)

    order = [(0, 0), *tree]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for entry, parent in order[1:]:
        children[parent] += entry not in old
    has_more = {parent for _, parent in order[1:]}
    for entry, parent in reversed(order):
        # Where a conversation outside goes on from here, this is no leaf.
        leaves[entry] += entry not in has_more and entry not in continued
        saved[entry] += (convs[entry] - (entry not in old)) * size[entry]
        if entry:
            leaves[parent] += leaves[entry]
            saved[parent] += saved[entry]
    columns = [
        [edge.get(e) for e, _ in order],
        [edge.get(p) if e else None for e, p in order],
        *([column[e] for e, _ in order] for column in (least, tree.depth, convs, children, leaves, saved, ends)),
        [least[p] if e and p not in edge else None for e, p in order],
    ]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in NODES.split(", ")])


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """``path, sizes, conv_id, n_convs, ids_sha256``: conversations with the same turns as one row.

    ``path`` holds a digest of each turn and ``sizes`` the bytes of its text. The digest of the ids
    is made from blocks of ids, so a sequence that very many conversations share is no hot group.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turn = lambda t: F.unhex(F.sha2(F.encode(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), "UTF-8"), 256))
    size = lambda t: F.coalesce(F.octet_length(t.text), F.lit(0)).cast("long")
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where("conv_id IS NOT NULL").select("conv_id", F.transform(turns, turn).alias("path"), F.transform(turns, size).alias("sizes"))
    block = (F.col("conv_id") - F.pmod("conv_id", F.lit(ID_BLOCK))).alias("block")
    ids = F.array_sort(F.collect_set("conv_id"))
    blocks = rows.groupBy("path", "sizes", block).agg(ids.alias("ids")).select("path", "sizes", "block", F.size("ids").alias("n"), F.element_at("ids", 1).alias("least"), F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))
    listed = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "ids"))), lambda b: b.ids), ",")
    return blocks.groupBy("path", "sizes").agg(F.min("least").alias("conv_id"), F.sum("n").alias("n_convs"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"))


def shared_beginnings(conversations: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row for each distinct beginning of ``conversations(conv_id, turns)``, the empty one included.

    ``turns`` is an array of ``role, text``; a null array is empty, and so is a null role or text.
    Rows with a null ``conv_id`` are left out and repeated rows count once; other columns are
    ignored. A beginning of ``depth`` turns is told by ``conv_id``, the smallest of the ``n_convs``
    conversations that start with it. ``n_children`` beginnings are one turn longer and ``n_leaves``
    of those that start with it, itself included, are not continued by any conversation.
    ``saved_tokens`` is what its subtree saves when each turn is stored once: for every beginning in
    it, the bytes of its last text times the other conversations that hold it. ``ends_sha256`` is the
    digest of the ids of conversations that end there, in rising order with commas between them.

    ``ranges`` is the number of tasks that build trees (default: the session's shuffle partitions).
    """
    spark = conversations.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sequences = materialize(distinct_sequences(conversations), "turn-sequences")
    dealt = materialize(sequences.repartitionByRange(ranges, "path").withColumn("part", F.spark_partition_id()), "turn-ranges")

    ends = dealt.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by = Window.orderBy("part")
    ends = ends.select("part", F.lag("last").over(by).alias("before"), F.lead("first").over(by).alias("after"))
    beside = ends.select("part", F.explode(F.array(F.struct(F.col("before").alias("path"), F.lit(-1).alias("outside")), F.struct(F.col("after").alias("path"), F.lit(1).alias("outside")))).alias("x"))
    rows = dealt.withColumn("outside", F.lit(0)).unionByName(beside.select("part", "x.*").where("path IS NOT NULL"), allowMissingColumns=True)
    nodes = materialize(rows.groupBy("part").applyInArrow(_range_nodes, NODES), "range-nodes")

    added = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    split = nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in added],
        F.coalesce(F.min(F.when(F.col("ends_sha256") != NO_IDS, F.col("ends_sha256"))), F.lit(NO_IDS)).alias("ends_sha256"),
        F.min("parent").alias("parent"),
        F.min("parent_conv_id").alias("parent_conv_id"),
    )
    split = materialize(split, "split-nodes")
    whole = nodes.where("node IS NULL").unionByName(split)
    above = split.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return whole.join(above, "parent", "left").select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *added, "ends_sha256")
