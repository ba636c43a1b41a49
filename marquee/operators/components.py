"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def _flatten(parents: DataFrame) -> DataFrame:
    """Follow (node, parent) pointers until every parent is a root; their length halves with each pass."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        parents = materialize(
            parents.join(above, "parent", "left").select(
                "node",
                F.coalesce("_next", "parent").alias("parent"),
                F.coalesce(F.col("_next") != F.col("parent"), F.lit(False)).alias("_moved"),
            )
        )
        settled = parents.where("_moved").isEmpty()
        parents = parents.drop("_moved")
        if settled:
            return parents


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component_id): the smallest id that each linked id reaches, itself included.

    Every id points at its smallest neighbour, the pointers are followed to
    their roots, and links are redrawn between roots. This repeats until no
    link joins two roots, so a long chain takes a few passes, not one per
    step, and nothing limits their number. Links with a null end and links
    of an id with itself are left out.
    """
    a, b = F.col(left), F.col(right)
    edges = materialize(
        links.where(a != b).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct()
    )
    labels = edges.select(F.col("low").alias("node"), F.col("low").alias("component_id"))
    first = True
    while not edges.isEmpty():
        ends = F.explode(F.array(F.struct("low", "high"), F.struct(F.col("high").alias("low"), F.col("low").alias("high"))))
        parents = (
            edges.select(ends.alias("end"))
            .groupBy(F.col("end.low").alias("node"))
            .agg(F.min("end.high").alias("parent"))
            .select("node", F.least("node", "parent").alias("parent"))
        )
        parents = _flatten(parents)
        roots = parents.withColumnRenamed("parent", "_root")
        edges = materialize(
            edges.join(roots.withColumnRenamed("node", "low"), "low")
            .select(F.col("_root").alias("_low"), "high")
            .join(roots.withColumnRenamed("node", "high"), "high")
            .where(F.col("_low") != F.col("_root"))
            .select(F.least("_low", "_root").alias("low"), F.greatest("_low", "_root").alias("high"))
            .distinct()
        )
        if first:  # this pass knows every id; later ones only lead its roots on
            labels, first = parents.withColumnRenamed("parent", "component_id"), False
        else:
            labels = materialize(
                labels.join(roots.withColumnRenamed("node", "component_id"), "component_id", "left").select(
                    "node", F.coalesce("_root", "component_id").alias("component_id")
                )
            )
    return labels
