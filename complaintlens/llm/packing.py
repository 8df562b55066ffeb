"""Pack tokenized documents into fixed-length training sequences with minimum bin slack."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.tokens import text_encoder
from complaintlens.sources.tables import materialize

SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


def fullest_combination(counts: Counter, capacity: int) -> list[int]:
    """Lengths, at most as often as ``counts`` has them, whose sum is the largest within ``capacity``.

    The largest length that fits is always taken. For the room beside it, bit s of a bitset says
    that some of the lengths looked at so far sum to s; a length seen m times shifts the bitset
    up to m times. The search ends early when the room can be filled to the last place.
    """
    # Lengths that already fall, as those of fill_sequences do, are sorted in one pass.
    falling = sorted(counts, reverse=True)
    within = lambda most: falling[bisect_left(falling, -most, key=lambda n: -n) :]
    first = next(iter(within(capacity)), 0)
    if not first:
        return []
    room = capacity - first
    mask = (1 << (room + 1)) - 1
    steps = [(0, 1)]
    for n in within(room):
        for _ in range(min(counts[n] - (n == first), room // n)):
            reached = steps[-1][1] | (steps[-1][1] << n & mask)
            if reached == steps[-1][1]:
                break
            steps.append((n, reached))
        if steps[-1][1] >> room:
            break
    total = steps[-1][1].bit_length() - 1
    chosen = [first]
    for (n, _), (_, before) in zip(reversed(steps), reversed(steps[:-1])):
        if not before >> total & 1:
            chosen.append(n)
            total -= n
    return chosen


def fill_sequences(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Groups of positions in ``lengths``, each the fullest sequence that those left over allow."""
    at: dict[int, list[int]] = defaultdict(list)
    for i in reversed(range(len(lengths))):
        at[lengths[i]].append(i)
    counts = Counter(sorted(lengths, reverse=True))
    while counts:
        group = []
        for n in fullest_combination(counts, capacity):
            group.append(at[n].pop())
            counts[n] -= 1
            if not counts[n]:
                del counts[n]
        yield group


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), 1000):
        columns = list(zip(*rows[i : i + 1000]))
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in SCHEMA.split(", ")])


class _Packer:
    """Fills sequences with pieces as they come, and holds those that don't fill one for later ones.

    About a quarter of ``window`` ids wait, those of the emptiest sequences. The others leave: without
    a sequence if later tasks can fill them up (``passes_on``), else in sequences with room.
    """

    def __init__(self, capacity: int, window: int, first: int, passes_on: bool):
        self.capacity, self.window, self.passes_on = capacity, window, passes_on
        self.sequence = first + (TaskContext.get().partitionId() << 33)
        self.waiting: list[tuple[int, int, bytes]] = []
        self.held = 0

    def add(self, doc: int, piece: int, ids: bytes) -> Iterator[pa.RecordBatch]:
        self.waiting.append((doc, piece, ids))
        self.held += len(ids) // 4
        if self.held >= self.window:
            yield from self.emit(last=False)

    def emit(self, last: bool) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        back: list[tuple[int, int, bytes]] = []
        kept = 0
        groups = fill_sequences([len(ids) // 4 for _, _, ids in self.waiting], self.capacity)
        # The emptiest sequences wait for the next window.
        for used, group in sorted((sum(len(self.waiting[i][2]) // 4 for i in group), group) for group in groups):
            if used < self.capacity and not last and kept < self.window // 4:
                back += [self.waiting[i] for i in group]
                kept += used
                continue
            alone = used < self.capacity and self.passes_on
            offset = 0
            for i in group:
                doc, piece, ids = self.waiting[i]
                rows.append((doc, piece, piece * self.capacity, len(ids) // 4, None if alone else self.sequence, None if alone else offset, ids))
                offset += len(ids) // 4
            self.sequence += not alone
        self.waiting, self.held = back, kept
        yield from _batches(rows)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, window_tokens: int = 3_000_000) -> DataFrame:
    """One row for each piece of a document, with its ids and its place in a training sequence.

    A document is the ids of its whole ``text`` (null: none) and ``end_id``. Only documents of
    more than ``capacity`` ids are cut, into pieces of ``capacity`` and a rest. Returns ``doc_id,
    piece, start`` (ids of the document before the piece), ``length, sequence_id, offset`` (gapless
    from 0 in each sequence) and ``ids`` (little-endian unsigned 32-bit).

    Each task first fills sequences to the last place with its own documents, about
    ``window_tokens`` at a time. Pieces left over from all tasks are then mixed by a hash and packed
    together, so that lengths that lie in different parts of the table meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        packer = _Packer(capacity, window_tokens, 0, passes_on=True)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    yield from packer.add(doc, piece, ids[start : start + capacity].tobytes())
        yield from packer.emit(last=True)

    def rerun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, window_tokens, 1 << 62, passes_on=False)
        for batch in batches:
            for doc, piece, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "piece", "ids"))):
                yield from packer.add(doc, piece, ids)
        yield from packer.emit(last=True)

    first = materialize(docs.select("doc_id", "text").mapInArrow(run, SCHEMA), "packed-pieces")
    open_ = first.where("sequence_id IS NULL")
    left = open_.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    chance = F.xxhash64("doc_id", "piece", "length")
    mixed = open_.repartition(1 + left // (4 * window_tokens), chance).sortWithinPartitions(chance)
    return first.where("sequence_id IS NOT NULL").union(mixed.mapInArrow(rerun, SCHEMA))
