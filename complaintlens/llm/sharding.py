"""Deal documents into shards of near-equal bytes by a histogram sort.

Rows are ordered by key. Rounds count the exact bytes below candidate boundaries and place new
candidates between the two that enclose each wanted cut, until every cut is within tolerance.
Then all rows move once, straight to the partition their key belongs to.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.sources.tables import materialize

_LOW, _HIGH = -(1 << 63), (1 << 63) - 1
_SPAN = 1 << 64


def _place(key: tuple[int, int]) -> int:
    """A two-part key as one number, for halving the distance between two keys."""
    return (key[0] - _LOW) * _SPAN + (key[1] - _LOW)


def _key_at(place: int) -> tuple[int, int]:
    return place // _SPAN + _LOW, place % _SPAN + _LOW


def locate(key: Column, boundaries: list[tuple[int, int]]) -> Column:
    """How many of the sorted ``boundaries`` are at or below ``key``: a binary search per row."""
    if not boundaries:
        return F.lit(0)
    table = F.from_json(F.lit(json.dumps([{"k": k, "tie": t} for k, t in boundaries])), "array<struct<k:bigint,tie:bigint>>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.coalesce(F.get(table, at + step - 1) <= key, F.lit(False)), at + step).otherwise(at))


def find_boundaries(keys: DataFrame, parts: int, tolerance: float = 0.0005, probes: int = 32) -> list[tuple[int, int]]:
    """Keys that cut ``keys(k, tie, size)`` into ``parts`` of near-equal summed size.

    A cut is off by at most ``tolerance`` of a part, or by one row where rows are larger than
    that. Each round asks for at most ``probes`` candidates for each open cut; only counts reach
    the driver. An empty table gives no boundaries.
    """
    pair = F.struct("k", "tie")
    total, rows, low, high = keys.agg(F.sum("size"), F.count("*"), F.min(pair), F.max(pair)).first()
    if not rows:
        return []
    # What is known of the key order: at each place, the exact bytes and rows below it.
    known = {_place(tuple(low)): (0, 0), _place(tuple(high)) + 1: (total, rows)}
    cuts: dict[int, int] = {}
    while len(cuts) < parts - 1:
        order = sorted(known)
        asked: set[int] = set()
        at = 1
        for i in (i for i in range(1, parts) if i not in cuts):
            wanted = total * i / parts
            while known[order[at]][0] < wanted:
                at += 1
            a, b = order[at - 1], order[at]
            nearest = min((a, b), key=lambda p: abs(known[p][0] - wanted))
            if abs(known[nearest][0] - wanted) <= total / parts * tolerance or known[b][1] - known[a][1] <= 1 or b - a == 1:
                cuts[i] = nearest
            else:
                asked |= {a + (b - a) * j // (probes + 1) for j in range(1, probes + 1)} - {a}
        if asked:
            places = sorted(asked)
            gaps = keys.groupBy(locate(pair, [_key_at(p) for p in places]).alias("gap")).agg(F.sum("size"), F.count("*")).collect()
            held = {gap: (size, n) for gap, size, n in gaps}
            below = (0, 0)
            for gap, place in enumerate(places):
                size, n = held.get(gap, (0, 0))
                below = (below[0] + size, below[1] + n)
                known[place] = below
    return [_key_at(cuts[i]) for i in sorted(cuts)]


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", parts_per_shard: int | None = None) -> DataFrame:
    """All of ``docs`` with ``shard`` (0 to ``shards`` - 1), ``slot`` (gapless from 0 in its shard) and ``shard_size``.

    Shards hold consecutive ranges of ``key``, an integer column, and near-equal sums of
    ``shard_size``: the UTF-8 bytes of ``text`` plus 1 for the row. Rows with equal or null keys
    are ordered by a hash of the whole row, so a key that many rows share is split like any
    other; only rows equal in every column stay side by side. Null keys come first.

    Every shard is written by ``parts_per_shard`` tasks (by default so many that the session's
    shuffle partitions are used), so no task holds a whole shard.
    """
    spark = docs.sparkSession
    if parts_per_shard is None:
        parts_per_shard = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    parts = shards * parts_per_shard
    rest = [c for c in docs.columns if c != key]
    keyed = docs.select(
        F.struct(
            F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(_LOW)).alias("k"),
            F.xxhash64(F.lit(1), *[F.col(f"`{c}`") for c in rest]).alias("tie"),
        ).alias("place"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    keys = materialize(keyed.select("place.*", "size"), "shard-keys")
    boundaries = find_boundaries(keys, parts)
    part = locate(F.struct("k", "tie"), boundaries).alias("part")
    before, rows_before = [0] * parts, dict(keys.groupBy(part).count().collect())
    for i in range(1, parts):
        before[i] = 0 if i % parts_per_shard == 0 else before[i - 1] + rows_before.get(i - 1, 0)

    dealt = (
        keyed.withColumn("part", locate(F.col("place"), boundaries))
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("place")
        # Each partition is one part in key order, so the low bits of this id count its rows.
        .withColumn("slot", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    offsets = F.from_json(F.lit(json.dumps(before)), "array<bigint>")
    placed = dealt.select(
        "row.*",
        F.expr(f"CAST(part DIV {parts_per_shard} AS INT)").alias("shard"),
        (F.get(offsets, F.col("part")) + F.col("slot")).alias("slot"),
        F.col("size").alias("shard_size"),
    )
    return placed
