"""Film demand and availability: what is rented, what earns, what is on the shelf."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import month_of
from marquee.functions.keys import title_key
from marquee.operators.ranking import rank_by_value, top_k
from marquee.plans.common import MONEY, credits, genre_links, loans, loans_with_copy, report
from marquee.plans.stores import store_loan_payments
from marquee.session import materialize
from marquee.sources.tables import RentalTables


@report
def most_rented_films(t: RentalTables, k: int = 20) -> DataFrame:
    """The k title keys with the most loans over all copies of all films carrying them."""
    per_film = loans_with_copy(t, ["rental_id"]).groupBy("film_id").agg(F.count(F.lit(1)).alias("_n"))
    per_title = (
        per_film.join(t.film.select("film_id", title_key("title").alias("title")), "film_id")
        .groupBy("title")
        .agg(F.sum("_n").cast("bigint").alias("number_rentals"))
    )
    return top_k(per_title, k, F.col("number_rentals").desc(), F.col("title").asc())


@report
def top_genres_by_revenue(t: RentalTables, k: int = 5) -> DataFrame:
    """The k genres with the most revenue from payments for loans of their films.

    Payments are summed per film first, so the many-to-many genre links
    multiply one row per film, not one per payment.
    """
    per_film = store_loan_payments(t).groupBy("film_id").agg(F.sum("amount").alias("_r"))
    cat = t.category.select("category_id", F.col("name").alias("category"))
    per_genre = (
        per_film.join(genre_links(t), "film_id")
        .join(cat, "category_id")
        .groupBy("category")
        .agg(F.sum("_r").cast(MONEY).alias("gross_revenues"))
    )
    return top_k(per_genre, k, F.col("gross_revenues").desc_nulls_last(), F.col("category").asc())


@report
def film_last_activity(t: RentalTables, title: str | None = None, store_id: int = 1) -> DataFrame:
    """A title's latest rental and return over all stores, if the given store ever lent it.

    Titles are compared by key (trimmed, upper-cased). Without a title the
    report covers every title key the store has lent at least once.
    """
    films = t.film.select("film_id", title_key("title").alias("title"))
    if title is not None:
        films = films.where(F.col("title") == title_key(F.lit(title)))
    lent = loans_with_copy(t, ["rental_date", "return_date"]).join(films, "film_id")
    return (
        lent.groupBy("title")
        .agg(
            F.max("rental_date").alias("last_rental_date"),
            F.max("return_date").alias("last_return_date"),
            F.count_if(F.col("store_id") == store_id).alias("_here"),
        )
        .where(F.col("_here") > 0)
        .select("title", "last_rental_date", "last_return_date", F.lit(store_id).cast("bigint").alias("store_id"))
    )


@report
def film_availability(t: RentalTables, title: str | None = None, store_id: int = 1) -> DataFrame:
    """Whether the store has a copy of each film it stocks on its shelf now.

    A copy is on loan while some current loan of it has no return date;
    copies never lent are available. With ``title`` only films with that
    title key are shown.
    """
    copies = t.inventory.where(F.col("store_id") == store_id).select("inventory_id", "film_id", "store_id")
    films = t.film.select("film_id", "title")
    if title is not None:
        films = films.where(title_key("title") == title_key(F.lit(title)))
    copies = copies.join(films, "film_id")
    out = loans(t).where(F.col("return_date").isNull()).select("inventory_id").distinct().withColumn("_out", F.lit(1))
    return (
        copies.join(out, "inventory_id", "left")
        .groupBy("film_id", "title", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_if(F.col("_out").isNull()).alias("copies_available"))
        .withColumn("is_available", F.col("copies_available") > 0)
    )


@report
def film_rank_change_monthly(t: RentalTables) -> DataFrame:
    """Each film's loans and rank per month, with its rank in the month before."""
    monthly = (
        loans_with_copy(t, ["rental_date"])
        .groupBy(month_of("rental_date").alias("month"), "film_id")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    ranked = materialize(rank_by_value(materialize(monthly), "month", "loans", "month_rank"))
    prev = ranked.select(
        F.add_months("month", 1).alias("month"), "film_id", F.col("month_rank").alias("prev_rank")
    )
    return ranked.join(prev, ["month", "film_id"], "left").select("month", "film_id", "loans", "month_rank", "prev_rank")


@report
def actor_revenue(t: RentalTables) -> DataFrame:
    """Loan revenue credited in full to every actor of the film lent."""
    per_film = store_loan_payments(t).groupBy("film_id").agg(F.sum("amount").alias("_r"), F.count("amount").alias("_n"))
    per_actor = (
        credits(t)
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("films"), F.sum("_r").cast(MONEY).alias("revenue"))
    )
    actor = t.actor.select("actor_id", "first_name", "last_name")
    return per_actor.join(actor, "actor_id", "left").select("actor_id", "first_name", "last_name", "films", "revenue")


@report
def store_film_gaps(t: RentalTables, k: int = 20) -> DataFrame:
    """For each store the k most rented films that it has never stocked, with their loans and how many stores hold them.

    A store that stocks s films finds its k gaps among the k + s most rented
    films, so each store looks at that many ranks and no store meets every film.
    """
    stock = materialize(t.inventory.select("store_id", "film_id").distinct())
    holders = stock.groupBy("film_id").agg(F.countDistinct("store_id").alias("stores"))
    lent = loans_with_copy(t, []).groupBy("film_id").agg(F.count(F.lit(1)).alias("loans"))
    reach = t.store.select("store_id").join(stock, "store_id", "left").groupBy("store_id").agg(
        (F.count("film_id") + k).cast("int").alias("_reach")
    )
    furthest = reach.agg(F.max("_reach")).first()[0] or 0
    films = t.film.select("film_id", "title").join(lent, "film_id").join(holders, "film_id")
    leaders = films.orderBy(F.col("loans").desc(), "film_id").limit(furthest)
    leaders = leaders.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("loans").desc(), "film_id")))
    looked_at = reach.select("store_id", F.explode(F.sequence(F.lit(1), "_reach")).alias("_rank"))
    gaps = looked_at.join(materialize(leaders), "_rank").join(stock, ["store_id", "film_id"], "left_anti")
    order = Window.partitionBy("store_id").orderBy("_rank")
    return (
        gaps.withColumn("gap_rank", F.row_number().over(order))
        .where(F.col("gap_rank") <= k)
        .select("store_id", "gap_rank", "film_id", "title", "loans", "stores")
    )
