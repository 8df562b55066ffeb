"""Records of large CSV files, read by many tasks at once.

A quoted field may hold line breaks, so a task that starts in the middle of a file can't tell from
its own lines whether it starts inside a field. It can count quotes, though: an odd number of them
before a line means that the line lies inside. One pass counts the quotes of every range of a file,
sums over the ranges before give each its start, and a second pass then cuts lines into records.
Only records that lie across ranges, at most two for each range, are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FACTS = "file string, start long, lines long, quotes long, records_outside long, records_inside long"
WHOLE = "record string"
PIECES = "file string, opener long, start long, first boolean, piece string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, start, value``: physical lines beside the file and the offset of the range they are read in."""
    # Both passes must cut files at the same places, also when executors come or go between them.
    if not spark.conf.get("spark.sql.files.minPartitionNum", None):
        spark.conf.set("spark.sql.files.minPartitionNum", str(max(1, spark.sparkContext.defaultParallelism)))
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Stretches of a batch that come from one range."""
    starts = batch.column("start").to_numpy(zero_copy_only=False)
    files = batch.column("file").dictionary_encode().indices.to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1), len(starts)] if len(starts) else [0]
    for a, b in zip(cuts, cuts[1:]):
        yield (batch.column("file")[a].as_py(), int(starts[a])), batch.slice(a, b - a)


def _blank(lines: pa.Array) -> np.ndarray:
    return pc.less_equal(pc.binary_length(pc.utf8_rtrim(lines, "\r")), 0).to_numpy(zero_copy_only=False)


def _count_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range, its lines and quotes, and how many records start there if it starts outside or inside a field."""
    totals: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for key, run in _runs(batch):
            lines = run.column("value")
            quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
            total = totals.setdefault(key, np.zeros(4, np.int64))
            inside = (total[1] + np.cumsum(quotes) - quotes) % 2 == 1
            said = ~_blank(lines)
            total += [len(lines), quotes.sum(), (said & ~inside).sum(), (said & inside).sum()]
    for (file, start), total in totals.items():
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "start", "lines", "quotes", "records_outside", "records_inside"), (file, start, *map(int, total))))])


def file_ranges(spark: SparkSession, path: str, joined: bool = False) -> DataFrame:
    """One row for each range of the files at ``path``: ``file, start, lines, records, inside, opener, headed``.

    ``inside`` says that the range starts in a quoted field, of a record that begins in the range at
    ``opener``. ``headed`` marks the first range of each file, and only that of the first file in
    name order if the files are ``joined``, that is, parts of one.
    """
    facts = _lines(spark, path).mapInArrow(_count_ranges, FACTS)
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    told = facts.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    told = told.withColumn("records", F.when(F.col("inside"), F.col("records_inside")).otherwise(F.col("records_outside")))
    first = F.col("file") == F.min("file").over(Window.partitionBy(F.lit(0))) if joined else F.lit(True)
    return told.select(
        "file", "start", "lines", "records", "inside",
        F.last(F.when(F.col("records") > 0, F.col("start")), ignorenulls=True).over(before).alias("opener"),
        ((F.col("start") == 0) & first).alias("headed"),
    )


def _cutter(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts lines into records: those that lie in one range, or the pieces of all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, inside, opener, begun = None, False, None, True
        held: list[str] = []  # lines of the record that is not over yet
        header = False  # whether the next record is the header

        def piece() -> Iterator[pa.RecordBatch]:
            """The held lines, where they began before this range or go on after it."""
            if held and not whole:
                # A record begun before this range belongs to the range that it began in.
                row = {"file": key[0], "opener": key[1] if begun else opener, "start": key[1], "first": header and begun, "piece": "\n".join(held)}
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("file", pa.string()), ("opener", pa.int64()), ("start", pa.int64()), ("first", pa.bool_()), ("piece", pa.string())]))
            held.clear()

        for batch in batches:
            for at, rows in _runs(batch):
                if at != key:
                    yield from piece()
                    key, inside, opener = at, rows.column("inside")[0].as_py(), rows.column("opener")[0].as_py()
                    begun, header = not inside, rows.column("headed")[0].as_py()
                lines = rows.column("value")
                quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
                within = (inside + np.cumsum(quotes) - quotes) % 2 == 1
                after = bool((inside + quotes.sum()) % 2)
                starts = np.flatnonzero(~within)
                head = int(starts[0]) if len(starts) else len(lines)
                if head:
                    held += lines.slice(0, head).to_pylist()
                over = len(starts) > 0 or not after
                done: list[pa.Array] = []
                if held and over:
                    if begun:
                        if whole and not header:
                            done.append(pa.array(["\n".join(held)]))
                        held.clear()
                        header = False
                    else:
                        yield from piece()
                    begun = True
                if len(starts):
                    if after:
                        held += lines.slice(int(starts[-1])).to_pylist()
                    ends = np.append(starts, [] if after else len(lines)).astype(np.int32)
                    # A blank line between records is none.
                    records = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), lines.slice(0, int(ends[-1]))), "\n") if len(ends) > 1 else pa.array([], pa.string())
                    records = records.filter(pa.array(~_blank(records))) if len(records) else records
                    if header and len(records):
                        records, header = records.slice(1), False
                    done.append(records)
                inside = after
                if whole and done:
                    found = pa.concat_arrays([x.cast(pa.string()) for x in done])
                    yield pa.RecordBatch.from_arrays([pc.utf8_rtrim(found, "\r")], names=["record"])
        yield from piece()

    return run


def read_records(spark: SparkSession, path: str, joined: bool = False) -> DataFrame:
    """``record``: the text of every CSV record of the files at ``path``, without headers and blank lines.

    Files hold UTF-8 with doubled quotes, as RFC 4180 has them. Of what ``file_ranges`` tells of each
    range, every task gets a copy: some 100 bytes for each 128 MB of the files.
    """
    ranges = file_ranges(spark, path, joined).select("file", "start", "inside", "opener", "headed")
    missing = F.raise_error(F.lit("the files, or how they are cut into ranges, changed while they were read; read them again")).cast("boolean")
    lines = _lines(spark, path).join(F.broadcast(ranges), ["file", "start"], "left").withColumn("inside", F.coalesce("inside", missing))
    pieces = lines.mapInArrow(_cutter(whole=False), PIECES).groupBy("file", "opener").agg(F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("pieces"), F.max("first").alias("first"))
    across = pieces.where("NOT first").select(F.rtrim(F.array_join("pieces.piece", "\n"), F.lit("\r")).alias("record"))
    return lines.mapInArrow(_cutter(whole=True), WHOLE).union(across)
