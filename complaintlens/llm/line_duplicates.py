"""Remove lines that repeat an earlier line exactly or with a few edits.

How many edits a near copy may have grows with the length of the line. Of k + 1 segments of a line,
k edits leave one untouched, so each line is indexed by k + 1 segments and looked up by what stands
at their places, shifted as far as the edits allow. Candidates are verified by a banded
bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from complaintlens.llm.arrow_text import LINES, SPACED, Slice, mix, segment_ids, slices
from complaintlens.sources.tables import materialize

#: So many places, about 10 MB, are sent to every task.
FEW_PLACES = 200_000
LINE_ROWS = "line long, doc_id long, line_no long, chars long, pairs_a long, pairs_b long"
SEGMENT_ROWS = "line long, key long, own boolean"
#: A segment is told by one part of it that has at least so many characters.
LEAST_PART = 10
#: Fewer pairs of lines than that are compared one after another.
FEW_PAIRS = 100
#: Lines of a crowded group are compared in blocks of about so many, two blocks at a time.
BLOCK_LINES = 500
#: Columns of letter-pair flags by which lines of crowded groups are told apart.
CROWD_FLAGS = 8
#: A task remembers so many lines at most, about 50 MB, to leave out copies.
SEEN_LINES = 500_000


def length_classes(least_chars: int, chars_per_edit: int, most_edits: int) -> list[tuple[int, int, int]]:
    """``chars, edits, segment``: lines from so many characters on may have so many edits.

    Their segments have ``segment`` characters. Classes of the same number of edits widen by a
    quarter, so that long lines have long segments.
    """
    edits = lambda chars: min(most_edits, max(1, chars // chars_per_edit))
    found, chars = [], max(2, least_chars)
    while chars < 1 << 31:
        k = edits(chars)
        found.append((chars, k, max(1, chars // (k + 1))))
        wider = chars + max(1, chars // 4)
        chars = min(wider, (chars // chars_per_edit + 1) * chars_per_edit) if edits(wider) > k else wider
    return found


def within_edits(a: str, b: str, most: int = 1) -> bool:
    """Whether ``most`` insertions, deletions and substitutions turn ``a`` into ``b``.

    Only the diagonals at most ``most`` off the main one are followed: bit d of ``states[e]`` says
    that e edits lead to the place d - ``most`` characters further in ``b`` than in ``a``.
    """
    if abs(len(a) - len(b)) > most:
        return False
    head = len(commonprefix([a, b]))
    a, b = a[head:], b[head:]
    tail = len(commonprefix([a[::-1], b[::-1]]))
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    band = (1 << (2 * most + 1)) - 1
    states = [1 << most]
    for _ in range(most):
        states.append(states[-1] | states[-1] << 1 & band)
    places: dict[str, int] = {}
    for i, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << (i + most)
    for i, c in enumerate(a):
        same = places.get(c, 0) >> i & band
        new = [states[0] & same]
        for e in range(1, most + 1):
            changed = states[e - 1] | states[e - 1] >> 1
            new.append((states[e] & same | changed | new[-1] << 1) & band)
        states = new
        if not states[-1]:
            return False
    return bool(states[-1] >> (len(b) - len(a) + most) & 1)


def _side_by_side(a: list[str], b: list[str], most: int) -> np.ndarray:
    """``within_edits`` of pairs whose lengths are at most ``most`` apart, one character of all pairs at a time.

    Both lines of a pair get the same ending, which changes no distance, so that all of ``a`` are equally long.
    """
    longest = max(map(len, a))
    codes = lambda texts, size: np.frombuffer("".join(x.ljust(size, "\n") for x in texts).encode("utf-32-le"), np.uint32).reshape(-1, size).T
    first, second = codes(a, longest).copy(), np.pad(codes(b, longest + most), ((most, 0), (0, 0)))
    target = np.array([len(y) - len(x) + most for x, y in zip(a, b)], np.uint32)
    band = np.uint32((1 << (2 * most + 1)) - 1)
    one = np.uint32(1)
    states = [np.full(len(a), 1 << most, np.uint32)]
    for _ in range(most):
        states.append(states[-1] | states[-1] << one & band)
    left, found = np.arange(len(a)), np.zeros(len(a), dtype=bool)
    for i in range(longest):
        same = np.zeros(len(left), np.uint32)
        for n, flags in enumerate(np.packbits(second[i : i + 2 * most + 1] == first[i], axis=0, bitorder="little")):
            same |= flags.astype(np.uint32) << np.uint32(8 * n)
        new = [states[0] & same]
        for e in range(1, most + 1):
            new.append((states[e] & same | states[e - 1] | states[e - 1] >> one | new[-1] << one) & band)
        states = new
        if i % 16 == 15:
            open_ = np.flatnonzero(states[-1])
            if len(open_) < 0.8 * len(left):
                left, target, first, second = left[open_], target[open_], first[:, open_], second[:, open_]
                states = [x[open_] for x in states]
            if not len(left):
                return found
    found[left] = states[-1] >> target & one == 1
    return found


def all_within_edits(a: list[str], b: list[str], most: list[int]) -> np.ndarray:
    """``within_edits`` of each pair. Many pairs of like length are compared side by side."""
    sizes, others, edits = np.array([len(x) for x in a], np.int64), np.array([len(y) for y in b], np.int64), np.array(most, np.int64)
    found = np.zeros(len(a), dtype=bool)
    rows = np.flatnonzero(np.abs(sizes - others) <= edits)
    kinds = edits[rows] << 40 | sizes[rows] // 32
    rows = rows[np.argsort(kinds, kind="stable")]
    for group in np.split(rows, np.flatnonzero(np.diff(np.sort(kinds))) + 1):
        if len(group) < FEW_PAIRS or edits[group[0]] > 15:
            found[group] = [within_edits(a[i], b[i], most[i]) for i in group]
        else:
            found[group] = _side_by_side([a[i] for i in group], [b[i] for i in group], most[group[0]])
    return found


def _pair_flags(columns: int) -> list[np.ndarray]:
    """The flag of every pair of bytes: one bit in one of the columns."""
    pairs = mix(np.arange(1 << 16, dtype=np.uint64))
    flags = np.uint64(1) << (pairs >> np.uint64(58))
    return [np.where(pairs % np.uint64(columns) == n, flags, np.uint64(0)) for n in range(columns)]


class _Lines:
    """The lines of a slice, without those of white space only."""

    def __init__(self, part: Slice):
        starts, ends, edges = part.words(LINES)
        owner = segment_ids(edges)
        breaks = np.concatenate([[0], np.cumsum(part.data == 0x0A)])
        self.leads = np.append(np.flatnonzero((part.data & 0xC0) != 0x80), len(part.data))
        first, last = np.searchsorted(self.leads, starts), np.searchsorted(self.leads, ends)
        seen = np.concatenate([[0], np.cumsum(SPACED[part.data])])
        said = seen[ends] > seen[starts]
        self.starts, self.ends, self.owner = starts[said], ends[said], owner[said]
        self.first, self.last = first[said], last[said]
        self.number = breaks[self.starts] - breaks[part.bounds[self.owner]]
        self.part = part

    def letter_pairs(self, columns: int = 2) -> list[np.ndarray]:
        """For each line, 64 flags a column, of which an edit changes four at most: is a letter pair's count odd?"""
        ends = self.part.data[self.leads[1:] - 1].astype(np.uint16)
        pairs = ends[:-1] << np.uint16(8) | ends[1:]
        found = []
        for flags in _pair_flags(columns):
            totals = np.zeros(len(pairs) + 1, np.uint64)
            np.bitwise_xor.accumulate(flags[pairs], out=totals[1:])
            found.append(totals[self.last - 1] ^ totals[self.first])
        return found

    def segments(self, classes: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``row, key, own``: keys of lines' own segments, and those by which they find shorter or equally long lines.

        If k edits lead from a line to a longer one, some segment i is untouched, with i edits before
        it and k - i at most behind it; that bounds the shift. A segment's key is the least hash of
        its parts, which neighbouring shifts mostly share.
        """
        size = self.last - self.first
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
        for n, (chars, k, segment) in enumerate(classes):
            end = classes[n + 1][0] if n + 1 < len(classes) else 1 << 62
            rows = np.flatnonzero((size >= chars) & (size < end + k))
            if not len(rows):
                continue
            slack = max(0, min(segment - LEAST_PART, max(8, segment // 2)))
            for i in range(k + 1):
                before = min(i, k - i, i * segment)
                at = np.arange(i * segment - before, i * segment + i + slack + 1)
                at = self.first[rows, None] + np.minimum(at, size[rows, None] - segment + slack)
                parts = self.part.sums(self.leads[at], self.leads[at + segment - slack])
                keys = mix(np.lib.stride_tricks.sliding_window_view(parts, slack + 1, axis=1).min(axis=2) + np.uint64(n << 8 | i))
                own = size[rows] < end
                found.append((rows[own], keys[own, before], np.ones(own.sum(), dtype=bool)))
                new = np.ones(keys.shape, dtype=bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                new &= (keys != keys[:, before, None]) | ~own[:, None]
                found.append((rows[np.nonzero(new)[0]], keys[new], np.zeros(new.sum(), dtype=bool)))
        return tuple(map(np.concatenate, zip(*found)))


def _chosen_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``first, text`` of the lines at ``places(first)``, where first is ``doc_id, line_no``.

    Few places go to where the documents are; beyond ``FEW_PLACES`` the documents are joined by id.
    """
    places = materialize(places, "line-places")
    wanted = places.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list("first").alias("wanted"))
    if places.count() <= FEW_PLACES:
        wanted = F.broadcast(wanted)
    rows = docs.select("doc_id", "text").join(wanted, "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("first"))
    return rows.select("first", F.get("lines", F.col("first.line_no").cast("int")).alias("text"))


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs(early, late, most)`` whose lines are at most ``most`` edits apart."""
    pairs = materialize(pairs.distinct(), "line-pairs")
    places = pairs.select(F.col("early").alias("first")).union(pairs.select("late")).distinct()
    texts = materialize(_chosen_lines(docs, places), "line-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = all_within_edits(*(batch.column(c).to_pylist() for c in ("x", "y", "most")))
            yield batch.select(["late"]).filter(pa.array(near))

    both = pairs.join(texts.select(F.col("first").alias("early"), F.col("text").alias("x")), "early").join(texts.select(F.col("first").alias("late"), F.col("text").alias("y")), "late")
    return materialize(both.select("late", "most", "x", "y").mapInArrow(verify, "late struct<doc_id:long,line_no:long>").distinct(), "linked-lines")


def _with_flags(lines: DataFrame) -> DataFrame:
    """``lines(first, text)`` with the ``flags`` of their letter pairs, one after another."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                flags = np.stack(_Lines(part).letter_pairs(CROWD_FLAGS), axis=1)
                yield batch.slice(part.first, len(part)).append_column("flags", pa.array([x.tobytes() for x in flags], pa.binary()))

    return lines.mapInArrow(add, "first struct<doc_id:long,line_no:long>, text string, flags binary")


def _whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows sorted ``by`` some columns, cut anew so that no group of equal values is split."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        new = np.zeros(max(0, len(batch) - 1), dtype=bool)
        for c in by:
            new |= np.diff(batch.column(c).to_numpy()) != 0
        cut = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _near_in_blocks(rows: DataFrame, chars_per_edit: int, most_edits: int) -> DataFrame:
    """``late``: the open lines that are near an earlier line of two blocks.

    ``rows(key, left, right, block, own, first, chars, open, text, flags, keys)`` holds the lines of
    blocks ``left`` and ``right`` of each key's group. Lines that share several keys are compared
    under the least one only.
    """

    def pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        get = lambda c: batch.column(c).to_numpy(zero_copy_only=False)
        key, left, right, block, own, chars, open_ = map(get, ("key", "left", "right", "block", "own", "chars", "open"))
        flags = np.frombuffer(b"".join(batch.column("flags").to_pylist()), np.uint64).reshape(-1, CROWD_FLAGS)
        doc, line = (x.to_numpy(zero_copy_only=False) for x in batch.column("first").flatten())
        place = np.empty(len(key), np.int64)
        place[np.lexsort((line, doc))] = np.arange(len(key))
        # The same line can stand in several groups, but only once in each.
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(left) != 0) | (np.diff(right) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(key)]):
            late, early = start + np.flatnonzero(open_[start:end]), np.arange(start, end)
            edits = np.clip(np.minimum(chars[late, None], chars[early]) // chars_per_edit, 1, most_edits)
            near = (place[early] < place[late, None]) & (own[early] | own[late, None]) & (np.abs(chars[early] - chars[late, None]) <= edits)
            if left[start] != right[start]:
                near &= block[early] != block[late, None]
            odd = np.zeros(near.shape, np.int64)
            for column in flags.T:
                odd += np.bitwise_count(column[early] ^ column[late, None])
            x, y = np.nonzero(near & (odd <= 4 * edits))
            found.append((early[y], late[x], edits[x, y]))
        early, late, edits = map(np.concatenate, zip(*found))
        shared: dict[int, dict[int, bool]] = {}
        for i in np.unique(np.concatenate([early, late])).tolist():
            shared[i] = {k["key"]: k["own"] for k in batch.column("keys")[i].as_py()}
        least = [min(k for k, o in shared[i].items() if k in shared[j] and (o or shared[j][k])) for i, j in zip(early.tolist(), late.tolist())]
        once = np.array(least, np.int64) == key[early]
        return early[once], late[once], edits[once]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches, ["key", "left", "right"]):
            early, late, edits = pairs(batch)
            texts = batch.column("text")
            near = all_within_edits(texts.take(pa.array(early)).to_pylist(), texts.take(pa.array(late)).to_pylist(), edits.tolist())
            yield pa.RecordBatch.from_arrays([batch.column("first").take(pa.array(np.unique(late[near])))], names=["late"])

    parts = rows.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right")
    return materialize(parts.mapInArrow(verify, "late struct<doc_id:long,line_no:long>").distinct(), "linked-crowds")


def remove_repeated_lines(docs: DataFrame, least_chars: int = 20, crowd: int = 10, chars_per_edit: int = 12, most_edits: int = 8) -> DataFrame:
    """``docs`` without lines that are equal to an earlier line or a few edits away from one.

    Lines are what ``\\n`` separates; earlier means a smaller ``doc_id``, or the same and further
    up. The shorter of two lines allows one edit for each ``chars_per_edit`` characters, at least
    one and at most ``most_edits``. Lines of fewer than ``least_chars`` characters go only if they
    are equal to an earlier one; lines of white space only stay. A line counts as earlier even if
    it is removed itself. Adds ``n_lines``, ``n_removed`` and ``n_links``, the number of removed
    lines that differ from all earlier ones; input columns with these names are replaced. Null
    texts stay null, with no lines.

    Equal lines are compared as one. Where more than ``crowd`` different lines share a segment, they
    are compared with the earliest of them first, and only those that differ from it with all, block
    by block. The comparisons in such a group grow with the square of its size; its rows don't,
    up to ``BLOCK_LINES`` lines, and beyond that each line is sent once for every block.
    """
    rest = docs.select(*[f"`{c}`" for c in docs.columns if c not in ("n_lines", "n_removed", "n_links")])
    classes = length_classes(least_chars, chars_per_edit, most_edits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                lines = _Lines(part)
                hashes = part.hashes(lines.starts, lines.ends).view(np.int64)
                pairs = [x.view(np.int64) for x in lines.letter_pairs()]
                columns = (hashes, ids[part.first : part.last][lines.owner], lines.number, lines.last - lines.first, *pairs)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=[c.split()[0] for c in LINE_ROWS.split(", ")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch.column("text")):
                lines = _Lines(part)
                hashes = part.hashes(lines.starts, lines.ends)
                # Of lines that this task had before, the keys are known; a full set starts anew.
                fresh = np.fromiter((h not in seen for h in hashes.tolist()), dtype=bool, count=len(hashes))
                fresh[np.setdiff1d(np.arange(len(hashes)), np.unique(hashes, return_index=True)[1])] = False
                seen = seen if len(seen) < SEEN_LINES else set()
                seen.update(hashes[fresh].tolist())
                lines.first, lines.last = lines.first[fresh], lines.last[fresh]
                rows, keys, own = lines.segments(classes)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[fresh][rows].view(np.int64)), pa.array(keys.view(np.int64)), pa.array(own)], names=["line", "key", "own"])

    texts = docs.select("doc_id", "text")
    found = materialize(texts.mapInArrow(read, LINE_ROWS), "lines")
    about = ["chars", "pairs_a", "pairs_b"]
    lines = materialize(found.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in about]), "distinct-lines")
    # Keys are shuffled once; only those that different lines share are kept.
    entries = texts.select("text").mapInArrow(cut, SEGMENT_ROWS)
    by = Window.partitionBy("key")
    shared = entries.select("*", F.count("*").over(by).alias("n"), F.max("own").over(by).alias("any_own"), (F.min("line").over(by) != F.max("line").over(by)).alias("differ"))
    members = materialize(shared.where("any_own AND differ").select("line", "key", "own", "n").distinct(), "shared-segments")
    members = materialize(members.join(lines.select("line", "first", *about), "line"), "segment-members")

    most = f"least({most_edits}, greatest(1, least(a.chars, b.chars) div {chars_per_edit}))"
    near = F.expr(f"abs(a.chars - b.chars) <= {most} AND bit_count(a.pairs_a ^ b.pairs_a) + bit_count(a.pairs_b ^ b.pairs_b) <= 4 * {most}")
    ends = [F.least("a.first", "b.first").alias("early"), F.greatest("a.first", "b.first").alias("late"), F.expr(most).alias("most")]
    crowded = members.where(F.col("n") > crowd)
    groups = crowded.groupBy("key").agg(F.min(F.struct("first", *about)).alias("e"), F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
    linked = _verified(docs, crowded.alias("a").join(groups.select("key", "e.*").alias("b"), "key").where(F.col("a.first") != F.col("b.first")).where(near).select(*ends))
    done = linked.select(F.col("late").alias("first"), F.lit(False).alias("open"))

    # Texts are fetched for lines only that may be near another one of their group.
    marked = materialize(crowded.join(done, "first", "left").withColumn("open", F.coalesce("open", F.lit(True))), "crowded-members")
    partner = F.expr("a.key = b.key AND a.first <> b.first AND (a.own OR b.own) AND if(a.first < b.first, b.open, a.open)") & near
    known = marked.alias("a").join(marked.alias("b"), partner, "left_semi").groupBy("first").agg(F.first("chars").alias("chars"), F.first("open").alias("open"), F.collect_list(F.struct("key", "own")).alias("keys"))
    known = materialize(known, "crowded-keys")
    known = materialize(known.join(_with_flags(_chosen_lines(docs, known.select("first"))), "first"), "crowded-lines")
    blocks = known.select("*", F.explode("keys").alias("k")).select("*", "k.*").join(groups.select("key", "blocks"), "key").withColumn("block", F.expr("pmod(hash(first), blocks)"))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    near_crowds = _near_in_blocks(blocks.select("key", "left", "right", "block", "own", "first", "chars", "open", "text", "flags", "keys"), chars_per_edit, most_edits)

    few = members.where(F.col("n") <= crowd)
    open_ = few.join(linked.union(near_crowds).select(F.col("late").alias("first")), "first", "left_anti")
    pairs = open_.alias("a").join(few.alias("b"), (F.col("a.key") == F.col("b.key")) & F.expr("b.first < a.first AND (a.own OR b.own)") & near).select(*ends)
    links = linked.union(near_crowds).union(_verified(docs, pairs))
    links = links.join(lines.select(F.col("first").alias("late"), "line"), "late").select("line", F.col("late").alias("other"))

    doubtful = lines.select("line", "first", "copies").join(links.distinct(), "line", "left").where("copies > 1 OR other IS NOT NULL")
    gone = (
        found.select("line", F.struct("doc_id", "line_no").alias("place"))
        .join(materialize(doubtful.select("line", "first", F.col("other").isNotNull().alias("linked")), "repeated-lines"), "line")
        .where("linked OR place <> first")
        .groupBy("place.doc_id")
        .agg(F.collect_list("place.line_no").alias("gone"), F.count_if(F.col("linked") & (F.col("place") == F.col("first"))).alias("n_links"))
    )
    names = rest.columns

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = []
            for i, numbers in enumerate(batch.column("_gone").to_pylist()):
                counts.append(texts[i].count("\n") + 1 if texts[i] else 0)
                if numbers:
                    out = set(numbers)
                    texts[i] = "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in out)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            removed = pc.fill_null(pc.list_value_length(batch.column("_gone")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), removed, pc.fill_null(batch.column("_links"), 0)], names=[*names, "n_lines", "n_removed", "n_links"])

    both = rest.alias("d").join(gone.select(F.col("doc_id").alias("_id"), F.col("gone").alias("_gone"), F.col("n_links").alias("_links")), F.col("doc_id") == F.col("_id"), "left").drop("_id")
    added = [StructField(c, LongType()) for c in ("n_lines", "n_removed", "n_links")]
    return both.mapInArrow(drop, StructType([*rest.schema.fields, *added]))
