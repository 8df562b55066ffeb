"""Connected components of a table of links, without bringing links or labels to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component's id is its smallest member.

    Every vertex hooks onto its smallest neighbour, links move to the hooks, and links inside one
    vertex vanish; this repeats until none is left. Each pass reads what the one before it wrote,
    so a lost executor costs one pass. An empty table gives an empty result.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    links = materialize(links, "links")
    labels = None
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
        hooks = materialize(ends.groupBy("id").agg(F.least("id", F.min("other")).alias("hook")), "hooks")
        if labels is None:
            labels = hooks.select("id", F.col("hook").alias("component"))
        else:
            moved = hooks.select(F.col("id").alias("component"), "hook")
            labels = labels.join(moved, "component", "left").select("id", F.coalesce("hook", "component").alias("component"))
        labels = materialize(labels, "labels")
        links = (
            links.join(hooks.select(F.col("id").alias("a"), F.col("hook").alias("left")), "a")
            .join(hooks.select(F.col("id").alias("b"), F.col("hook").alias("right")), "b")
            .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = materialize(links, "links")
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
