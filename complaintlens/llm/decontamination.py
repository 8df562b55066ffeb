"""Find benchmark passages in training documents and cut them out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.arrow_text import ALPHANUMERIC, Slice, running_sum, segment_ids, slices, span_hashes, windows
from complaintlens.llm.fm_index import PhraseIndex

SHARD_BYTES = 4 << 20


class Phrases:
    """The windows of benchmark items as word ids, and which items each window belongs to."""

    def __init__(self, items: pa.Table, words: int):
        hashes, edges = [np.zeros(0, np.uint64)], [0]
        for part in slices(items["text"]):
            starts, ends, cuts = part.lower().words(ALPHANUMERIC)
            hashes.append(part.lower().hashes(starts, ends))
            edges += (cuts[1:] + edges[-1]).tolist()
        found, edges = np.concatenate(hashes), np.array(edges)
        self.vocabulary = np.unique(found)
        ids = np.searchsorted(self.vocabulary, found) + 1
        first, last = windows(edges, words, short=True)
        _, where, self.phrase = np.unique(span_hashes(running_sum(found), first, last), return_index=True, return_inverse=True)
        self.item = segment_ids(np.searchsorted(first, edges))
        self.lengths = (last - first)[where]
        column = np.arange(words) - words + self.lengths[:, None]
        self.table = np.where(column >= 0, np.append(ids, 0)[np.minimum(first[where][:, None] + np.maximum(column, 0), len(ids))], 0)
        by_phrase = np.argsort(self.phrase, kind="stable")
        self.item = self.item[by_phrase]
        self.items_of = np.searchsorted(self.phrase[by_phrase], np.arange(len(where) + 1))
        self.names = items["item_id"].to_pylist()


def _expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and which range each is from."""
    owner = np.repeat(np.arange(len(starts)), counts)
    return starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts), owner


def _hits(part: Slice, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the shard, which of them are hit, and pairs of text and item."""
    starts, ends, edges = part.words(ALPHANUMERIC)
    hit = np.zeros(len(starts) + 1, dtype=np.int64)
    none = np.zeros(0, dtype=np.int64)
    if not len(phrases.lengths) or not len(starts):
        return starts, ends, edges, hit[:-1] > 0, none, none
    hashes = part.lower().hashes(starts, ends)
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == hashes
    # A phrase lies within a run of known words of one text; shorter runs can hold none.
    owner = segment_ids(edges)
    fresh = np.concatenate([[True], ~known[:-1] | (owner[1:] != owner[:-1])]) & known
    runs = np.flatnonzero(fresh)
    run = np.cumsum(fresh) - 1
    counts = np.bincount(run[known], minlength=len(runs))
    runs, counts = runs[counts >= phrases.lengths.min()], counts[counts >= phrases.lengths.min()]
    if not len(runs):
        return starts, ends, edges, hit[:-1] > 0, none, none
    word, of = _expand(runs, counts + 1)
    text = np.where(np.append(np.diff(of) > 0, True), 0, np.append(at, 0)[word] + 1)
    index = PhraseIndex(text, len(phrases.vocabulary))
    low, high = index.find(phrases.table)
    row, phrase = _expand(low, np.maximum(high - low, 0))
    first = word[index.locate(row)]
    np.add.at(hit, first, 1)
    np.add.at(hit, first + phrases.lengths[phrase], -1)
    item, which = _expand(phrases.items_of[:-1][phrase], np.diff(phrases.items_of)[phrase])
    pairs = np.unique(owner[first[which]] * np.int64(len(phrases.names)) + phrases.item[item])
    return starts, ends, edges, np.cumsum(hit[:-1]) > 0, pairs // len(phrases.names), pairs % len(phrases.names)


def find_contamination(docs: DataFrame, benchmark: DataFrame, words: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """Per document: ``doc_id, n_words, spans, items``.

    A window is ``words`` consecutive words of one benchmark text, or all of a shorter one; words
    are lower-cased runs of letters and digits. ``spans`` are the merged character ranges of the
    document that windows occur in, as words ``first_word`` to ``last_word`` and UTF-8 bytes
    ``first`` to ``last``, both ends exclusive; ``items``
    are the ``item_id`` texts of those windows, sorted. Null and empty texts have no words; an
    item without an id marks spans but is not listed.

    Each task indexes its documents shard by shard and searches all windows in every shard. The
    benchmark travels to the tasks in blocks of at most about ``block_bytes``, however large it is.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes

    def found_in(block: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = spark.sparkContext.broadcast(Phrases(rows.toArrow(), words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch.column("text"), SHARD_BYTES):
                    starts, ends, edges, hit, text, item = _hits(part, phrases.value)
                    items: list[list[str]] = [[] for _ in range(len(part))]
                    for t, i in zip(text.tolist(), item.tolist()):
                        if phrases.value.names[i] is not None:
                            items[t].append(phrases.value.names[i])
                    owner = segment_ids(edges)
                    change = np.concatenate([[True], owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, bool)
                    opens = np.flatnonzero(hit & (change | ~np.concatenate([[False], hit[:-1]])[: len(hit)]))
                    closes = np.flatnonzero(hit & np.append(change[1:] | ~hit[1:], True)[: len(hit)])
                    base = part.bounds[owner[opens]]
                    before = edges[owner[opens]]
                    spans = pa.StructArray.from_arrays([*map(pa.array, (opens - before, closes + 1 - before, starts[opens] - base, ends[closes] - base))], names=["first_word", "last_word", "first", "last"])
                    cuts = pa.array(np.searchsorted(opens, edges).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(part.first, len(part)), pa.array(np.diff(edges)), pa.ListArray.from_arrays(cuts, spans), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))],
                        names=["doc_id", "n_words", "spans", "items"],
                    )

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, spans array<struct<first_word:long,last_word:long,first:long,last:long>>, items array<string>")

    found = found_in(0)
    for block in range(1, blocks):
        found = found.union(found_in(block))
    if blocks == 1:
        return found
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        _merged(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def _merged(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(
            last.first_word.alias("first_word"), F.greatest(last.last_word, span.last_word).alias("last_word"), last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last")
        )
        touches = (F.size(done) > 0) & (span.first_word <= F.get(done, F.size(done) - 1).last_word)
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """``docs`` without the passages that ``find_contamination`` finds, in ``docs``' columns.

    Only the found words and what lies between them go; a document of which no word is left goes
    too. Documents without hits, null and empty texts among them, stay as they are.
    """
    found = find_contamination(docs, benchmark, words).where(F.size("spans") > 0)
    data = F.encode(F.col("text"), "UTF-8")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.last_word - s.first_word)
    # What lies between the spans: from each one's end to the next one's start.
    opens = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["last"]))
    closes = F.concat(F.transform("spans", lambda s: s["first"]), F.array(F.octet_length("text").cast("long")))
    gaps = F.transform(F.arrays_zip(opens.alias("a"), closes.alias("b")), lambda g: F.decode(F.substring(data, (g.a + 1).cast("int"), (g.b - g.a).cast("int")), "UTF-8"))
    joined = docs.join(found.select("doc_id", "spans", (n_hit == F.col("n_words")).alias("emptied")), "doc_id", "left")
    return joined.where("emptied IS NOT TRUE").withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(gaps, ""))).select(*docs.columns)
