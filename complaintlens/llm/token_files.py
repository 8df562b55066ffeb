"""Token files: all ids one after another, with Elias-Fano coded document boundaries.

A token file is a Parquet table of blocks in document order. A block holds the ids of some
thousand documents in ``ids`` (little-endian, two bytes each for vocabularies of up to 65,536
ids, else four), the documents' ids in ``doc_ids``, and where each document starts in
``boundaries``. Blocks are found by ``part`` and ``block``; ``start`` counts the ids before a
block in its part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm.tokens import text_encoder

BLOCK_IDS = 500_000
BLOCKS = "part int, block int, start long, n_ids long, id_bytes int, doc_ids binary, boundaries binary, ids binary"


class EliasFano:
    """A rising list of n numbers below u in about 2 + log2(u / n) bits each.

    The low bits of each number lie side by side. The high part is unary: number i sets bit
    (high bits + i). Every 256th set bit's byte is noted, so one number is found without reading
    those before it.
    """

    EVERY = 256

    def __init__(self, data: bytes):
        self.n, self.low_bits, n_marks = (int(x) for x in np.frombuffer(data, "<u8", 3))
        at = 24 + 8 * n_marks
        low_bytes = -(-self.n * self.low_bits // 8)
        self.marks = np.frombuffer(data, "<u8", n_marks, 24)
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, -1, at + low_bytes)

    @classmethod
    def encode(cls, numbers: np.ndarray) -> bytes:
        n, top = len(numbers), int(numbers[-1]) + 1 if len(numbers) else 1
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        numbers = numbers.astype(np.uint64)
        low = (numbers[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        places = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, dtype=np.uint8)
        high[places] = 1
        marks = places[:: cls.EVERY] // 8
        # The set bits before a mark's byte, beside the byte itself.
        before = np.concatenate([[0], np.cumsum(high)])[marks * 8] if n else marks
        marks = (marks.astype("<u8") << np.uint64(24)) | before.astype("<u8")[: len(marks)] % np.uint64(1 << 24)
        head = np.array([n, low_bits, len(marks)], dtype="<u8").tobytes()
        return head + marks.tobytes() + np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes() + np.packbits(high, bitorder="little").tobytes()

    def _low(self, i: np.ndarray) -> np.ndarray:
        value = np.zeros(len(i), dtype=np.int64)
        for b in range(self.low_bits):
            at = i * self.low_bits + b
            value |= (self.low[at >> 3] >> (at & 7) & 1).astype(np.int64) << b
        return value

    def select(self, i: int) -> int:
        """Number i alone."""
        mark = int(self.marks[i // self.EVERY])
        byte, before = mark >> 24, mark & 0xFFFFFF
        stop = int(self.marks[i // self.EVERY + 1]) >> 24 if i // self.EVERY + 1 < len(self.marks) else len(self.high) - 1
        bits = np.flatnonzero(np.unpackbits(self.high[byte : stop + 1], bitorder="little"))
        place = byte * 8 + int(bits[i - before])
        return (place - i) << self.low_bits | int(self._low(np.array([i]))[0])

    def all(self) -> np.ndarray:
        i = np.arange(self.n)
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return (places - i) << self.low_bits | self._low(i)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, parts: int | None = None) -> None:
    """Encode every whole ``text`` (null: empty), add ``end_id``, and write blocks by rising ``doc_id``.

    Rows are dealt to ``parts`` ranges of ``doc_id`` (default: the session's shuffle partitions);
    each task writes its range block by block and holds one block at a time.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        names = [c.split()[0] for c in BLOCKS.split(", ")]
        part, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        found: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, found)])
            row = [part, block, start, held, width, np.array(doc_ids, "<i8").tobytes(), EliasFano.encode(ends), np.concatenate(found).astype(f"<u{width}").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc)
                found.append(np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)))
                held += len(found[-1])
                if held >= BLOCK_IDS:
                    yield close()
                    block, start, held, doc_ids, found = block + 1, start + held, 0, [], []
        if doc_ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the token files at ``path``.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    blocks = spark.read.parquet(path)
    sizes = dict(blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    before = [0]
    for part in range(max(sizes, default=0)):
        before.append(before[-1] + sizes.get(part, 0))
    offset = F.get(F.from_json(F.lit(json.dumps(before)), "array<bigint>"), F.col("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = EliasFano(row["boundaries"]).all()
                doc_ids = np.frombuffer(row["doc_ids"], "<i8")
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                for i in range(0, len(doc_ids), 1000):
                    cut = bounds[i : i + 1001]
                    data = pa.py_buffer(ids[cut[0] : cut[-1]].tobytes())
                    offsets = pa.py_buffer(((cut - cut[0]) * 4).astype(np.int32).tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[i : i + 1000]), pa.array(cut[:-1] + row["start"]), pa.array(np.diff(cut)), pa.Array.from_buffers(pa.binary(), len(cut) - 1, [None, offsets, data])],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    placed = blocks.select("id_bytes", "doc_ids", "boundaries", "ids", (F.col("start") + offset).alias("start"))
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
