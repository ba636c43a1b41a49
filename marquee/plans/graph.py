"""The co-star graph: components, degrees of separation and PageRank.

Actors are nodes; two actors are joined when credited in the same film.
Components and shortest paths never build the actor-actor edge list: they
walk the actor-film credits instead (actor -> film -> actor is one hop), so
each round is two joins and two aggregations over the credits, linear in
their size however large a cast. PageRank needs each actor's number of
distinct neighbours, so it builds the distinct edge list once with
``member_pairs``, which splits very large casts over several tasks.

Every round is a few DataFrame steps; the state is checkpointed into the
shared checkpoint folder each round, so lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.operators.pairs import member_pairs, mirror_pairs
from marquee.plans.common import credits, report
from marquee.session import checkpoint_dir
from marquee.sources.tables import RentalTables


def _fixed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder, cutting its lineage."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


@report
def costar_components(t: RentalTables) -> DataFrame:
    """Each credited actor with the smallest actor id it is connected to and that group's size."""
    cast = credits(t).select("actor_id", "film_id")
    # Linking a film's cast to its smallest actor id joins it as well as all its pairs would.
    firsts = _fixed(t.spark, cast.groupBy("film_id").agg(F.min("actor_id").alias("_first")))
    groups = connected_components(cast.join(firsts, "film_id"), "_first", "actor_id")
    comp = (
        cast.select("actor_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "actor_id"), "actor_id", "left")
        .select("actor_id", F.coalesce("component_id", "actor_id").alias("component_id"))
    )
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("actor_id", "component_id", "component_size")


def _most_credited_actor(t: RentalTables) -> int | None:
    row = (
        credits(t)
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("actor_id").asc())
        .first()
    )
    return None if row is None else int(row["actor_id"])


@report
def actor_separation(t: RentalTables, source_actor_id: int | None = None) -> DataFrame:
    """Fewest co-star hops from ``source_actor_id`` to every reachable actor (source at 0).

    A breadth-first search over actor -> film -> actor steps; films already
    crossed are never crossed again. Without a source, the actor with the
    most credits is used.
    """
    spark = t.spark
    if source_actor_id is None:
        source_actor_id = _most_credited_actor(t)
        if source_actor_id is None:
            return spark.createDataFrame([], "actor_id bigint, hops int")
    edges = _fixed(spark, credits(t))
    src = F.lit(int(source_actor_id)).cast("bigint")
    frontier = _fixed(spark, edges.where(F.col("actor_id") == src).select("actor_id").distinct())
    if frontier.isEmpty():
        return spark.createDataFrame([], "actor_id bigint, hops int")
    reached = frontier.withColumn("hops", F.lit(0))
    seen_films = spark.createDataFrame([], "film_id bigint")
    for hop in count(1):
        films = edges.join(frontier, "actor_id").select("film_id").distinct().join(seen_films, "film_id", "left_anti")
        films = _fixed(spark, films)
        nxt = (
            edges.join(films, "film_id")
            .select("actor_id")
            .distinct()
            .join(reached.select("actor_id"), "actor_id", "left_anti")
        )
        nxt = _fixed(spark, nxt)
        if nxt.isEmpty():
            return reached
        seen_films = _fixed(spark, seen_films.unionByName(films))
        reached = _fixed(spark, reached.unionByName(nxt.withColumn("hops", F.lit(hop))))
        frontier = nxt


def costar_edges(t: RentalTables) -> DataFrame:
    """Distinct undirected co-star edges as (src, dst) in both directions."""
    pairs = member_pairs(credits(t), "film_id", "actor_id").select(
        F.col("member_1").alias("src"), F.col("member_2").alias("dst")
    ).distinct()
    return mirror_pairs(pairs, "src", "dst")


@report
def actor_costar_rank(t: RentalTables, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of actors on the co-star graph; actors without co-stars spread their rank evenly.

    Power iteration until no rank moves by more than ``tol`` relative to its
    value. Each round is one join and aggregation over the edges, stored to
    the checkpoint folder, and one aggregate read on the driver (largest
    relative change and the rank held by actors without co-stars).
    """
    spark = t.spark
    edges = costar_edges(t)
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = _fixed(spark, edges.join(degree, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    nodes = credits(t).select("actor_id").distinct()
    flagged = nodes.join(degree.select(F.col("src").alias("actor_id"), F.lit(False).alias("_lone")), "actor_id", "left")
    ranks = flagged.select("actor_id", F.coalesce("_lone", F.lit(True)).alias("lone"))
    n = ranks.count()
    if n == 0:
        return spark.createDataFrame([], "actor_id bigint, rank double")
    ranks = _fixed(spark, ranks.withColumn("rank", F.lit(1.0 / n)))
    lone_mass = ranks.where("lone").agg(F.sum("rank")).first()[0] or 0.0
    while True:
        contrib = (
            weighted.join(ranks.select(F.col("actor_id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("actor_id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("_c"))
        )
        base = (1.0 - damping) / n + damping * lone_mass / n
        new = ranks.select("actor_id", "lone", F.col("rank").alias("_old")).join(contrib, "actor_id", "left").select(
            "actor_id",
            "lone",
            "_old",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_c"), F.lit(0.0))).alias("rank"),
        )
        new = _fixed(spark, new)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("moved"),
            F.sum(F.when(F.col("lone"), F.col("rank")).otherwise(F.lit(0.0))).alias("lone_mass"),
        ).first()
        ranks = new.drop("_old")
        lone_mass = stats["lone_mass"] or 0.0
        if stats["moved"] <= tol:
            return ranks.select("actor_id", "rank")
