"""Remove passages that repeat earlier documents, found through recompression.

First every window of words is represented by its anchor, a high-level symbol that equal windows
share (see ``recompression``). Anchors are few, and those that only one document holds are done
with. Then only windows whose anchor several documents share are compared by themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.arrow_text import SPACED, Slice, mix, running_sum, segment_ids, slices, span_hashes, windows
from complaintlens.llm.recompression import anchors
from complaintlens.sources.tables import materialize

SLICE_BYTES = 4 << 20
BUCKET_TEXT_BYTES = 32 << 20
ENTRIES = "bucket int, keys binary, docs binary, places binary, several binary, block int"

#: The keys of a slice of texts: for each key its text, its value and the window it is from.
Keys = Callable[[Slice, list | None], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _deltas(values: np.ndarray, kind: str) -> bytes:
    """Differences of neighbours: small numbers, which shuffles compress well."""
    return np.diff(values, prepend=values.dtype.type(0)).astype(kind).tobytes()


def _sums(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, kind), dtype=np.int64)


def _blocks(docs: np.ndarray, places: np.ndarray, blocks: int) -> list[tuple[int, bytes, bytes]]:
    """Found windows by block of documents: its number, and each window's document and place."""
    block = (mix(docs.astype(np.uint64)) % np.uint64(blocks)).astype(np.int32)
    order = np.lexsort((places, docs, block))
    cuts = np.flatnonzero(np.diff(block[order], prepend=-1))
    return [(int(block[g[0]]), _deltas(docs[g], "<i8"), _deltas(places[g], "<i4")) for g in np.split(order, cuts[1:]) if len(g)]


def _gather(table: pa.Table) -> pa.Table:
    """One row for each document of a block, with the places found in it."""
    docs = np.concatenate([_sums(x, "<i8") for x in table["docs"].to_pylist()])
    places = np.concatenate([_sums(x, "<i4") for x in table["places"].to_pylist()])
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    cuts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    found = [_deltas(x, "<i4") for x in np.split(places, cuts[1:])]
    return pa.table({"doc_id": pa.array(docs[cuts], pa.int64()), "found": pa.array(found, pa.binary())})


def _shared(docs: DataFrame, keys_of: Keys, buckets: int, earlier: bool) -> DataFrame:
    """Per document the windows whose key another document has too: ``doc_id, found``.

    With ``earlier`` only keys that a document with a smaller ``doc_id`` has. One window stands
    for all with its key in a document. Every slice of documents settles what it can by itself
    and sends each key once, with its smallest document, so a key that very many documents hold
    arrives once for each slice.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            before = batch.column("found").to_pylist() if "found" in batch.schema.names else None
            for part in slices(batch.column("text"), SLICE_BYTES):
                owner, key, place = keys_of(part, before and before[part.first : part.last])
                doc = ids[part.first : part.last][owner]
                order = np.lexsort((place, doc, key))
                key, doc, place = key[order], doc[order], place[order]
                new_key = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
                new_doc = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])[: len(key)]
                heads = np.flatnonzero(new_key)
                several = np.add.reduceat(new_doc.astype(np.int64), heads) > 1 if len(heads) else np.zeros(0, bool)
                # What is settled here: any bucket may pass it on.
                settled = _blocks(doc[new_doc & ~new_key], place[new_doc & ~new_key], buckets)
                yield _entries([(block, None, docs, places, None, block) for block, docs, places in settled])
                key, doc, place = key[heads], doc[heads], place[heads]
                bucket = (key % np.uint64(buckets)).astype(np.int32)
                order = np.lexsort((place, doc, bucket))
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                groups = np.split(order, cuts[1:]) if len(order) else []
                yield _entries([
                    (int(bucket[g[0]]), key[g].tobytes(), _deltas(doc[g], "<i8"), _deltas(place[g], "<i4"), np.packbits(several[g]).tobytes(), None) for g in groups
                ])

    def meet(table: pa.Table) -> pa.Table:
        settled = table.filter(table["keys"].is_null()).select(["block", "docs", "places"])
        rows = table.filter(table["keys"].is_valid()).select(["keys", "docs", "places", "several"]).to_pylist()
        if not rows:
            return settled
        key = np.concatenate([np.frombuffer(r["keys"], "<u8") for r in rows])
        doc = np.concatenate([_sums(r["docs"], "<i8") for r in rows])
        place = np.concatenate([_sums(r["places"], "<i4") for r in rows])
        several = np.concatenate([np.unpackbits(np.frombuffer(r["several"], np.uint8))[: len(r["keys"]) // 8] for r in rows])
        order = np.lexsort((doc, key))
        key, doc, place, several = key[order], doc[order], place[order], several[order]
        head = np.concatenate([[True], key[1:] != key[:-1]])
        heads = np.flatnonzero(head)
        if earlier:
            hit = ~head
        else:
            counts = np.diff(np.append(heads, len(key)))
            hit = np.repeat((counts > 1) | (np.add.reduceat(several.astype(np.int64), heads) > 0), counts)
        columns = list(zip(*_blocks(doc[hit], place[hit], buckets))) or [[], [], []]
        return pa.concat_tables([settled, pa.table([pa.array(c, f.type) for c, f in zip(columns, settled.schema)], schema=settled.schema)])

    found = docs.mapInArrow(send, ENTRIES).groupBy("bucket").applyInArrow(meet, "block int, docs binary, places binary")
    return materialize(found.groupBy("block").applyInArrow(_gather, "doc_id long, found binary"), "shared-windows")


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.int32()]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in ENTRIES.split(", ")])


class _Windows:
    """The windows of a slice: their text, first word and hash."""

    def __init__(self, part: Slice, width: int):
        self.starts, self.ends, self.edges = part.words(SPACED)
        self.words = part.hashes(self.starts, self.ends)
        self.first, last = windows(self.edges, width)
        self.word_owner = segment_ids(self.edges)
        self.owner = self.word_owner[self.first]
        self.hash = span_hashes(running_sum(self.words), self.first, last)
        self.place = self.first - self.edges[self.owner]

    def anchors(self, width: int) -> np.ndarray:
        found = anchors(self.words, self.word_owner, self.first, width)
        return np.where(found == 0, self.hash, found)

    def with_key_at(self, key: np.ndarray, found: list) -> np.ndarray:
        """Which windows have, in their text, the key of one of the ``found`` windows."""
        own = mix(key ^ mix(self.owner.astype(np.uint64)))
        at = np.searchsorted(self.owner, np.arange(len(self.edges)))
        named = [at[i] + _sums(data, "<i4") for i, data in enumerate(found) if data]
        return np.isin(own, own[np.concatenate(named)]) if named else np.zeros(len(own), dtype=bool)


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Drop every word in a window of ``width`` words that also starts in an earlier document.

    Returns ``doc_id, text, n_words, n_removed``; ``text`` holds the kept words, unchanged and
    joined by one space. Earlier means a smaller ``doc_id``, which has to be unique. Windows are
    judged on the input, so what is removed elsewhere still counts. Null and empty texts have no
    words and give the empty text; texts shorter than a window keep all words.

    Windows are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_TEXT_BYTES))

    def anchor_keys(part: Slice, _: list | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = _Windows(part, width)
        key = found.anchors(width)
        new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (found.owner[1:] != found.owner[:-1])])[: len(key)])
        return found.owner[new], key[new], found.place[new]

    def window_keys(part: Slice, shared: list | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = _Windows(part, width)
        chosen = found.with_key_at(found.anchors(width), shared)
        return found.owner[chosen], found.hash[chosen], found.place[chosen]

    candidates = _shared(docs, anchor_keys, buckets, earlier=False)
    repeated = _shared(docs.join(candidates, "doc_id"), window_keys, buckets, earlier=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column("found").to_pylist()
            for part in slices(batch.column("text"), SLICE_BYTES):
                found = _Windows(part, width)
                gone = found.first[found.with_key_at(found.hash, before[part.first : part.last])]
                cover = np.zeros(len(found.starts) + 1, dtype=np.int64)
                np.add.at(cover, gone, 1)
                np.add.at(cover, gone + width, -1)
                keep = np.cumsum(cover[:-1]) == 0
                # Kept words and a space after each, copied byte by byte, then the last space goes.
                sizes = (found.ends - found.starts)[keep] + 1
                at = np.repeat(found.starts[keep] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                data = np.append(part.data, np.uint8(0x20))[at]
                data[np.cumsum(sizes) - 1] = 0x20
                kept = np.concatenate([[0], np.cumsum(keep)])[found.edges]
                ends = np.concatenate([[0], np.cumsum(sizes)])[kept]
                texts = [data[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends[:-1], ends[1:])]
                counts = np.diff(found.edges)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, len(part)), pa.array(texts, pa.string()), pa.array(counts), pa.array(counts - np.diff(kept))],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    return docs.join(repeated, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
