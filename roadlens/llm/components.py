"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Map each linked node to one representative node of its component.

    ``links`` has the columns ``a`` and ``b``. Every round gives each node the
    neighbour (or itself) with the smallest hash, merges nodes that got the same
    one, and goes on with the links between merged nodes. The hash changes by
    round, so the number of nodes falls by a constant factor on average, also on
    long chains. All steps are joins and partially aggregated minima: a node with very
    many links costs no task more than its share. Rounds are written to ``folder``.

    Returns ``node`` and ``component`` (a node; every member has the same).
    """
    spark = links.sparkSession
    edges = stored(links.where("a <> b").distinct(), f"{folder}/links-0")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        n = len(steps) + 1
        both = edges.select("a", "b").union(edges.select("b", "a"))
        order = F.xxhash64("b", F.lit(n))
        own = F.xxhash64("a", F.lit(n))
        chosen = (
            both.groupBy("a")
            .agg(F.min(F.struct(order.alias("order"), F.col("b").alias("node"))).alias("best"))
            .select(
                F.col("a").alias("node"),
                F.least(F.col("best"), F.struct(own.alias("order"), F.col("a").alias("node")))["node"].alias("to"),
            )
        )
        step = stored(chosen, f"{folder}/step-{n}")
        ends = (
            edges.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b").where("to_a <> to_b")
        )
        edges = stored(
            ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            f"{folder}/links-{n}",
        )
        steps.append(step)
    if not steps:
        return spark.createDataFrame([], links.select(F.col("a").alias("node"), F.col("b").alias("component")).schema)
    # A node chosen in one round need not be linked in the next: it then stands for itself.
    merged = steps[-1].toDF("node", "component")
    for step in reversed(steps[:-1]):
        later = merged.toDF("to", "component")
        merged = step.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return merged
