"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import stored


def _links_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Join each node's neighbours to the least node around it.

    With `larger_only` the node looks at all its neighbours and moves the larger ones; otherwise it
    looks at its smaller neighbours and moves itself and them. Either way components stay the same.
    """
    seen = edges
    if larger_only:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    joined = seen.join(least, F.col("a") == F.col("node"))
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map each node of `edges` (columns a and b) to the least node it is connected to.

    Returns `node` and `component` for every node that has an edge to another one, save for the
    components' least nodes. Edges are rewired in alternating steps until every node points straight
    at its component's least node, which takes few rounds even for long chains. Only minima per node are
    aggregated, so a node with very many edges needs no more memory than others.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = summary
        now = stored(_links_to_least(_links_to_least(now, True), False))
