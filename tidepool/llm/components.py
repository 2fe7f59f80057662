"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import written


def smallest_reachable(links: DataFrame, folder: str) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a``, ``b``): the smallest
    node reachable from it.

    Each round a node takes the smallest label among its neighbours and then
    its label's label, which halves the remaining distance.  Rounds end when
    no label changes.  Labels of a round are written to ``folder``; the
    driver sees only the number of changes.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(),
                   folder, "links")
    labels = written(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.col("node"), F.min("b")).alias("label")), folder, "labels-0")
    step, changed = 0, not both.isEmpty()
    while changed:
        step += 1
        near = (both.join(labels, both.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", "label",
                                                 F.least("label", "near").alias("new"))
        target = labels.select(F.col("node").alias("new"), F.col("label").alias("next"))
        moved = lower.join(target, "new").select(
            "node", F.least("new", "next").alias("label"),
            (F.least("new", "next") < F.col("label")).alias("changed"))
        done = written(moved, folder, f"labels-{step}")
        labels, changed = done.select("node", "label"), not done.where("changed").isEmpty()
    return labels
