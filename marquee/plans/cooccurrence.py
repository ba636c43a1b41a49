"""Pairs and rankings built from shared films: co-stars, co-renters, similar films.

Every pair report follows the same plan:

1. reduce the input to distinct (group, member) edges, so repeats never
   inflate a count;
2. drop members that cannot reach the threshold before pairing;
3. pair members inside each group once with ``member_pairs``, or with
   ``shared_counts`` or ``frequent_pairs`` where only the number of shared
   groups matters; all split very large groups over several tasks;
4. filter, then mirror survivors when both orders are wanted and attach
   names last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.pairs import frequent_pairs, member_pairs, mirror_pairs, shared_counts
from marquee.operators.ranking import rank_within
from marquee.plans.catalog import actor_film_counts
from marquee.plans.common import credits, loans, loans_with_copy, report
from marquee.session import materialize
from marquee.plans.customers import customer_films
from marquee.sources.tables import RentalTables

HOUSE_ACCOUNT = 1


def _names(df: DataFrame, id_col: str, suffix: str) -> DataFrame:
    return df.select(
        F.col(id_col).alias(f"{id_col}_{suffix}"),
        F.col("first_name").alias(f"first_name_{suffix}"),
        F.col("last_name").alias(f"last_name_{suffix}"),
    )


@report
def actor_pairs(t: RentalTables) -> DataFrame:
    """Every pair of co-stars once (id_1 < id_2) with the number of films they share."""
    pairs = member_pairs(credits(t), "film_id", "actor_id")
    counted = pairs.groupBy(F.col("member_1").alias("actor_id_1"), F.col("member_2").alias("actor_id_2")).agg(
        F.count(F.lit(1)).alias("films_together")
    )
    actor = t.actor.select("actor_id", "first_name", "last_name")
    return (
        counted.join(_names(actor, "actor_id", "1"), "actor_id_1")
        .join(_names(actor, "actor_id", "2"), "actor_id_2")
        .select(
            "actor_id_1", "first_name_1", "last_name_1", "actor_id_2", "first_name_2", "last_name_2", "films_together"
        )
        .orderBy("actor_id_1", "actor_id_2")
    )


@report
def customer_pairs(t: RentalTables, more_than: int = 3) -> DataFrame:
    """Ordered pairs of customers sharing more than ``more_than`` distinct films."""
    edges = customer_films(t)
    eligible = edges.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_films")).where(
        F.col("_films") > more_than
    )
    edges = materialize(edges.join(eligible.select("customer_id"), "customer_id", "left_semi"))
    counted = frequent_pairs(edges, "film_id", "customer_id", more_than + 1).select(
        F.col("member_1").alias("customer_id_1"), F.col("member_2").alias("customer_id_2"), F.col("shared").alias("films_in_common")
    )
    both = mirror_pairs(counted, "customer_id_1", "customer_id_2")
    patron = t.patron.select("customer_id", "first_name", "last_name")
    return (
        both.join(_names(patron, "customer_id", "1"), "customer_id_1")
        .join(_names(patron, "customer_id", "2"), "customer_id_2")
        .select(
            "customer_id_1",
            "first_name_1",
            "last_name_1",
            "customer_id_2",
            "first_name_2",
            "last_name_2",
            "films_in_common",
        )
    )


@report
def repeat_renter_pairs(t: RentalTables, min_rentals: int = 3) -> DataFrame:
    """Both orders of two customers who each rented the same film at least ``min_rentals`` times."""
    repeaters = (
        loans_with_copy(t, ["customer_id"])
        .where(F.col("customer_id").isNotNull())
        .groupBy("film_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_rentals)
        .select("film_id", "customer_id")
    )
    pairs = member_pairs(repeaters, "film_id", "customer_id").select(
        F.col("member_1").alias("customer_id_1"), F.col("member_2").alias("customer_id_2"), "film_id"
    )
    both = mirror_pairs(pairs, "customer_id_1", "customer_id_2")
    return both.join(t.film.select("film_id", "title"), "film_id").select(
        "customer_id_1", "customer_id_2", "film_id", "title"
    )


@report
def film_similarity(t: RentalTables, k: int = 10) -> DataFrame:
    """For each film, the k films whose renters overlap most with its own (Jaccard; ties at k kept).

    The house account is left out of every renter set: it rents everything
    and would make all films alike. All counts of a film arrive in one
    partition with the sizes of both sets, so pairs are scored and ranked
    where they are counted and none is sent on.
    """
    edges = materialize(customer_films(t).where(F.col("customer_id") != HOUSE_ACCOUNT))
    union = F.col("size_1") + F.col("size_2") - F.col("shared")
    scored = shared_counts(edges, "customer_id", "film_id", both_orders=True).select(
        F.col("member_1").alias("film_id"),
        F.col("member_2").alias("other_film_id"),
        "shared",
        (F.col("shared").cast("double") / union.cast("double")).alias("jaccard"),
    )
    ranked = rank_within(scored, ["film_id"], [F.col("jaccard").desc()], "sim_rank", max_rank=k)
    return ranked.select("film_id", "other_film_id", "shared", "jaccard", "sim_rank")


@report
def multi_film_actors(t: RentalTables, min_films: int = 2) -> DataFrame:
    """Each film's actors credited in at least ``min_films`` films (names only; namesakes repeat)."""
    qualifying = actor_film_counts(t).where(F.col("number_of_movies") >= min_films).select("actor_id")
    return (
        credits(t)
        .join(qualifying, "actor_id", "left_semi")
        .join(t.film.select("film_id", "title"), "film_id")
        .join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .select("title", "first_name", "last_name")
    )


@report
def top_actor_per_film(t: RentalTables) -> DataFrame:
    """For each film, its credited actor(s) with the most films overall; ties all kept."""
    counted = credits(t).join(actor_film_counts(t), "actor_id")
    best = rank_within(counted, ["film_id"], [F.col("number_of_movies").desc()], "_rank", max_rank=1)
    return best.join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id").select(
        "film_id", "actor_id", "first_name", "last_name", "number_of_movies"
    )


@report
def overlapping_copy_loans(t: RentalTables) -> DataFrame:
    """Data check: pairs of loans of one copy whose periods [rental, return) share an instant.

    Of two overlapping loans, the one that starts later (or either, on a
    tie) starts inside the other's period. So each loan probes, at the day of
    its start, the loans of the same copy covering that day: a loan is listed
    once for each day it is out (open loans up to the copy's last loan
    start). Work is keyed by (copy, day), so a copy with a huge number of
    loans is still spread over many tasks, and no pair of loans is ever
    compared unless one is out on the day the other starts.
    """
    periods = loans(t).where(
        F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))
    ).select("inventory_id", "rental_id", "rental_date", "return_date")
    last_start = periods.groupBy("inventory_id").agg(F.max(F.to_date("rental_date")).alias("_last_day"))
    until = F.coalesce(F.to_date("return_date"), F.col("_last_day"))
    covering = periods.join(last_start, "inventory_id").select(
        "inventory_id",
        F.explode(F.sequence(F.to_date("rental_date"), F.greatest(until, F.to_date("rental_date")))).alias("_day"),
        F.col("rental_id").alias("_a"),
        F.col("rental_date").alias("_sa"),
        F.col("return_date").alias("_ea"),
    )
    probes = periods.select(
        "inventory_id",
        F.to_date("rental_date").alias("_day"),
        F.col("rental_id").alias("_b"),
        F.col("rental_date").alias("_sb"),
    )
    inside = (
        (F.col("_a") != F.col("_b"))
        & (F.col("_sa") <= F.col("_sb"))
        & (F.col("_ea").isNull() | (F.col("_sb") < F.col("_ea")))
    )
    found = covering.join(probes, ["inventory_id", "_day"]).where(inside)
    return found.select(
        "inventory_id",
        F.least("_a", "_b").alias("rental_id_1"),
        F.greatest("_a", "_b").alias("rental_id_2"),
    ).distinct()
