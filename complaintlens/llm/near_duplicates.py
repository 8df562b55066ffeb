"""Near-duplicate documents: similarity sketches, banding and exact verification.

A document is the set of its word shingles. Its sketch has 128 coordinates. In each round every
shingle falls into one hashed coordinate, which keeps the smallest value it sees, and earlier
rounds win over later ones; rounds go on until no coordinate is empty. After 128 rounds each
further round serves one fixed coordinate, so even a single shingle fills all. Two sketches
agree in a coordinate with the probability that is their sets' Jaccard similarity.

Bands of four coordinates propose candidates: at a similarity of 0.8 the chance that no band
agrees is 5e-8. Every link is confirmed on the full sets of both documents.

A set also has 512 parity bits, of which each shingle flips one. Two sets differ in at least as
many shingles as their parities do in bits, which rules out most pairs without reading the sets
and never one that is similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.arrow_text import SPACED, Slice, mix, running_sum, segment_ids, slices, span_hashes, windows
from complaintlens.llm.graph import components
from complaintlens.sources.tables import materialize

COORDINATES = 128
BAND_WIDTH = 4
PARITY_WORDS = 8
_COORDINATE_BITS = np.uint64(64 - 7)


def shingle_hashes(texts: Slice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of lower-cased texts, and each text's edges in that array."""
    texts = texts.lower()
    starts, ends, edges = texts.words(SPACED)
    first, last = windows(edges, words, short=True)
    return span_hashes(running_sum(texts.hashes(starts, ends)), first, last), np.searchsorted(first, edges)


def sketches(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of 128 coordinates for each text; a text without shingles has a row of ones."""
    n = len(edges) - 1
    owner = segment_ids(edges)
    sketch = np.full(n * COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    top = np.uint64(8)  # room for the round number, which is below 256
    for turn in range(2 * COORDINATES):
        if not len(shingles):
            break
        value = mix(shingles ^ np.uint64((turn + 1) * 0xD6E8FEB86659FD93 % (1 << 64)))
        slot = value >> _COORDINATE_BITS if turn < COORDINATES else np.uint64(turn - COORDINATES)
        value = (np.uint64(turn) << np.uint64(56)) | ((value << np.uint64(7)) >> top)
        np.minimum.at(sketch, owner * COORDINATES + slot.astype(np.int64), value)
        empty = (sketch.reshape(n, COORDINATES) == np.iinfo(np.uint64).max).any(axis=1)
        keep = empty[owner]
        if not keep.all():
            shingles, owner = shingles[keep], owner[keep]
    return sketch.reshape(n, COORDINATES)


def parities(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each text 512 flags: is the number of its distinct shingles that hash there odd?"""
    flags = np.zeros((len(edges) - 1) * PARITY_WORDS, dtype=np.uint64)
    place = mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 9)
    np.bitwise_xor.at(flags, segment_ids(edges) * PARITY_WORDS + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return flags


def _sketch_batches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, edges = shingle_hashes(part, words)
                sets = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                edges = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                flat = np.concatenate(sets)
                sketch = sketches(flat, edges)
                bands = sketch.reshape(-1, BAND_WIDTH)
                per = COORDINATES // BAND_WIDTH
                key = np.tile(np.arange(per, dtype=np.uint64), len(part))
                for i in range(BAND_WIDTH):
                    key = mix(key ^ bands[:, i]) + np.uint64(i)
                sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64) for x in (mix(flat), mix(flat + np.uint64(1)))]
                digests = [(s[edges[1:]] - s[edges[:-1]]).view(np.int64) for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(part)),
                        pa.array(np.diff(edges)),
                        *map(pa.array, digests),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * per), pa.array(key.view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * PARITY_WORDS), pa.array(parities(flat, edges).view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "parity"],
                )

    return run


def _set_batches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, edges = shingle_hashes(part, words)
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(part.first, len(part)), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def _confirm_batches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            near = []
            for x, y in zip(left, right):
                both = np.concatenate([x.values.to_numpy(), y.values.to_numpy()])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                near.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near, pa.bool_())], names=["a", "b", "near"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Which of ``pairs(a, b)`` are near duplicates, by their full shingle sets."""
    rows = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a"
    )
    found = rows.select("a", "b", "left", "right").mapInArrow(_confirm_batches(percent), "a long, b long, near boolean")
    return materialize(found, "confirmed")


def _relabel(members: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups of ``members(key, id, n, group)`` that ``links`` between groups join."""
    merged = components(links).select(F.col("id").alias("group"), "component")
    return materialize(
        members.join(merged, "group", "left").select("key", "id", "n", F.coalesce("component", "group").alias("group")), "members"
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id, kept``: the component is the smallest ``doc_id`` that
    links lead to, and ``kept`` marks that document.

    Shingles are ``words`` consecutive lower-cased words; a shorter text is one shingle, and a
    null text or one without words has none and is linked with nothing. Equal sets are handled
    as one document, so any number of copies costs one comparison. In a bucket of candidates
    each document is first compared with one other; only documents that this leaves in different
    groups are compared further, so a large group of copies never becomes all its pairs.
    """
    sketch = materialize(docs.select("doc_id", "text").mapInArrow(_sketch_batches(words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, parity array<long>"), "sketches")
    classes = materialize(
        sketch.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("parity").alias("parity")), "classes"
    )
    buckets = classes.select(F.explode("bands").alias("key"), "id", F.col("n_shingles").alias("n"))
    shared = buckets.groupBy("key").agg(F.min("id").alias("group"), F.count("*").alias("size")).where("size > 1").select("key", "group")
    members = materialize(buckets.join(shared, "key"), "members")

    sets = docs.select(F.col("doc_id").alias("id"), "text").join(members.select("id").distinct(), "id", "left_semi")
    sets = materialize(sets.mapInArrow(_set_batches(words), "id long, shingles array<long>"), "shingle-sets")

    # First each document with the smallest one of its buckets.
    tried = _confirmed(members.where("id <> group").select(F.col("group").alias("a"), F.col("id").alias("b")).distinct(), sets, percent)
    links = tried.where("near").select("a", "b")
    members = _relabel(members.withColumn("group", F.col("id")), links)

    # Then, where a bucket still has several groups, with varying documents of the largest.
    # At last every pair between groups that their parities leave possible.
    differing = " + ".join(f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_WORDS))
    for turn in range(3):
        sizes = members.groupBy("key", "group").agg(F.count("*").alias("size"), F.min_by("id", F.xxhash64("key", "id", F.lit(turn))).alias("pick"))
        mixed = sizes.groupBy("key").agg(F.max_by(F.struct("group", "pick"), F.struct("size", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1").select("key", "main")
        rest = members.join(mixed, "key").where("group <> main.group")
        if turn == 2:
            compared = materialize(members.join(mixed, "key").join(classes.select("id", "parity"), "id"), "compared")
            others = compared.select("key", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "group", "parity")])
            pairs = (
                compared.where("group <> main.group")
                .join(others, "key")
                .where(f"group <> other_group AND ({differing}) * {100 + percent} <= (n + other_n) * {100 - percent}")
                .withColumnRenamed("other_id", "other")
            )
        else:
            pairs = rest.select("id", F.col("main.pick").alias("other"))
        pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
        fresh = _confirmed(pairs, sets, percent)
        tried = tried.union(fresh)
        group_of = members.select("id", "group").distinct()
        links = (
            fresh.where("near")
            .join(group_of.select(F.col("id").alias("a"), F.col("group").alias("left")), "a")
            .join(group_of.select(F.col("id").alias("b"), F.col("group").alias("right")), "b")
            .select(F.col("left").alias("a"), F.col("right").alias("b"))
        )
        members = _relabel(members, links)

    labels = classes.join(members.select("id", "group").distinct(), "id", "left").select("set_a", "set_b", "n_shingles", F.coalesce("group", "id").alias("component"))
    return sketch.drop("bands", "parity").join(labels, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept")
    )
