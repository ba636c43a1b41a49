"""Catalogue reports: films, genres, cast and stock.

These read the slowly growing catalogue tables (film, category, links,
credits, inventory). Joins are left to Spark's planner: with adaptive
execution a genre or store table is broadcast because it is measured small,
never because this code assumes so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.keys import name_key, title_key
from marquee.operators.pairs import member_pairs
from marquee.operators.ranking import rank_by_value, top_k
from marquee.plans.common import credits, genre_links, loans, loans_with_copy, report
from marquee.session import materialize
from marquee.sources.sinks import run_folder
from marquee.sources.tables import RentalTables


@report
def duplicate_titles(t: RentalTables) -> DataFrame:
    """Title keys (trimmed, upper-cased) held by two or more films.

    The audit behind grouping rentals by title: if it returns rows, counting
    by title merges those films.
    """
    return (
        t.film.select(title_key("title").alias("title"), "film_id")
        .groupBy("title")
        .agg(F.count_distinct("film_id").alias("number_films_same_title"))
        .where(F.col("number_films_same_title") > 1)
    )


def _genre_films(t: RentalTables) -> DataFrame:
    """(category, film_id, length) for distinct links of existing films and genres."""
    cat = t.category.select("category_id", F.col("name").alias("category"))
    film = t.film.select("film_id", "length")
    return genre_links(t).join(film, "film_id").join(cat, "category_id")


@report
def category_avg_length(t: RentalTables, k: int = 5) -> DataFrame:
    """The k genres with the highest mean running time, rounded half away from zero.

    Genres are ranked by the rounded mean; ties go to the name that sorts
    first in byte order.
    """
    agg = (
        _genre_films(t)
        .where(F.col("length").isNotNull())
        .groupBy("category")
        .agg(F.round(F.avg("length")).cast("bigint").alias("average_length"))
    )
    return top_k(agg, k, F.col("average_length").desc(), F.col("category").asc())


@report
def category_total_length(t: RentalTables, k: int = 5) -> DataFrame:
    """The k genres with the greatest total running time of their films."""
    agg = (
        _genre_films(t)
        .where(F.col("length").isNotNull())
        .groupBy("category")
        .agg(F.sum("length").cast("bigint").alias("total_length"))
    )
    return top_k(agg, k, F.col("total_length").desc(), F.col("category").asc())


@report
def category_name_length(t: RentalTables, k: int = 5) -> DataFrame:
    """The k genres with the longest names, in UTF-8 bytes."""
    lengths = t.category.select("name", F.octet_length("name").cast("bigint").alias("category_length"))
    return top_k(lengths, k, F.col("category_length").desc(), F.col("name").asc())


@report
def longest_films(t: RentalTables, k: int = 20) -> DataFrame:
    """The k longest films; ties by film_id."""
    films = t.film.where(F.col("length").isNotNull()).select("film_id", "title", "length")
    return top_k(films, k, F.col("length").desc(), F.col("film_id").asc())


@report
def film_length_rank_in_category(t: RentalTables) -> DataFrame:
    """Films ranked by running time inside each genre (ties share a rank, the next skips)."""
    film = t.film.where(F.col("length").isNotNull()).select("film_id", "length")
    cat = t.category.select("category_id", F.col("name").alias("category"))
    linked = genre_links(t).join(film, "film_id").join(cat, "category_id", "left")
    ranked = rank_by_value(materialize(linked), "category_id", "length", "length_rank")
    return ranked.select("category_id", "category", "film_id", "length", "length_rank")


@report
def large_cast_films(t: RentalTables, more_than: int = 3) -> DataFrame:
    """Films with more than ``more_than`` distinct credited actors."""
    return (
        credits(t)
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("actors"))
        .where(F.col("actors") > more_than)
    )


def actor_film_counts(t: RentalTables) -> DataFrame:
    """(actor_id, number_of_movies): distinct films per credited actor."""
    return credits(t).groupBy("actor_id").agg(F.count(F.lit(1)).alias("number_of_movies"))


@report
def actor_film_count_histogram(t: RentalTables) -> DataFrame:
    """How many actors have exactly n films, for each n that occurs."""
    return actor_film_counts(t).groupBy("number_of_movies").agg(F.count(F.lit(1)).alias("actors"))


@report
def actor_namesakes(t: RentalTables) -> DataFrame:
    """Name keys (trimmed, upper-cased first and last name) shared by several actor ids."""
    return (
        t.actor.select(name_key("first_name", "last_name").alias("name"), "actor_id")
        .groupBy("name")
        .agg(
            F.count_distinct("actor_id").alias("actors"),
            F.array_sort(F.collect_set("actor_id")).alias("actor_ids"),
        )
        .where(F.col("actors") >= 2)
    )


@report
def genre_pairs(t: RentalTables) -> DataFrame:
    """Pairs of genres (id_1 < id_2) with the number of films linked to both."""
    pairs = member_pairs(genre_links(t), "film_id", "category_id")
    counted = pairs.groupBy(
        F.col("member_1").alias("category_id_1"), F.col("member_2").alias("category_id_2")
    ).agg(F.count(F.lit(1)).alias("films"))
    names = t.category.select("category_id", "name")
    n1 = names.select(F.col("category_id").alias("category_id_1"), F.col("name").alias("name_1"))
    n2 = names.select(F.col("category_id").alias("category_id_2"), F.col("name").alias("name_2"))
    return counted.join(n1, "category_id_1", "left").join(n2, "category_id_2", "left").select(
        "category_id_1", "name_1", "category_id_2", "name_2", "films"
    )


@report
def special_feature_counts(t: RentalTables) -> DataFrame:
    """Per special feature: films carrying it and loans of those films."""
    features = t.film.select("film_id", F.explode(F.array_distinct("special_features")).alias("feature"))
    film_loans = loans_with_copy(t, ["rental_id"]).groupBy("film_id").agg(F.count(F.lit(1)).alias("film_loans"))
    return (
        features.join(film_loans, "film_id", "left")
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.coalesce(F.sum("film_loans"), F.lit(0)).cast("bigint").alias("loans"),
        )
    )


WORD_SPLIT = r"[^\p{L}\p{Nd}]+"


def _words(c) -> F.Column:
    return F.split(F.lower(F.coalesce(c, F.lit(""))), WORD_SPLIT)


@report
def film_text_search(t: RentalTables, words: list[str] | tuple[str, ...] = ("macho",)) -> DataFrame:
    """Films whose title or description holds every given word (case ignored).

    Text is cut into words at every character that is not a letter or a
    digit. ``in_title`` tells whether the title alone holds all the words.
    """
    if not words:
        raise ValueError("give at least one word")
    wanted = F.array(*[F.lower(F.lit(w)) for w in words])
    title_words = _words(F.col("title"))
    all_words = F.array_union(title_words, _words(F.col("description")))
    return (
        t.film.select("film_id", "title", "description")
        .where(F.size(F.array_except(wanted, all_words)) == 0)
        .select("film_id", "title", (F.size(F.array_except(wanted, title_words)) == 0).alias("in_title"))
    )


@report
def film_title_search(t: RentalTables, title: str | None = None, store_id: int = 1) -> DataFrame:
    """The store's copies of a title typed in any case, padding ignored.

    Without a title every copy the store holds is listed with its title.
    """
    films = t.film.select("film_id", "title")
    if title is not None:
        films = films.where(title_key("title") == title_key(F.lit(title)))
    copies = t.inventory.where(F.col("store_id") == store_id).select("inventory_id", "film_id")
    return copies.join(films, "film_id").select("inventory_id", "film_id", "title")


@report
def store_stock(t: RentalTables, store_id: int | None = None) -> DataFrame:
    """Copies of each film per store; one store only when ``store_id`` is given."""
    inv = t.inventory
    if store_id is not None:
        inv = inv.where(F.col("store_id") == store_id)
    return inv.groupBy("store_id", "film_id").agg(F.count_distinct("inventory_id").alias("copies"))


@report
def films_never_rented(t: RentalTables) -> DataFrame:
    """Films none of whose copies appears in any loan row, with their copy counts."""
    inv = t.inventory.select("inventory_id", "film_id")
    rented_copies = t.rental.select("inventory_id").distinct()
    rented_films = inv.join(rented_copies, "inventory_id", "left_semi").select("film_id")
    copies = inv.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        t.film.select("film_id", "title")
        .join(rented_films, "film_id", "left_anti")
        .join(copies, "film_id", "left")
        .select("film_id", "title", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"))
    )


def _listed(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """Per film a sorted list of ``columns``, each different entry once."""
    entry = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
    return df.groupBy("film_id").agg(F.sort_array(F.collect_list(entry)).alias(name))


@report
def film_documents(t: RentalTables, out_dir: str | None = None) -> DataFrame:
    """One document per film for an online catalogue, also written as a JSON line each.

    Holds the film's details, the names of its genres, its cast by actor_id, and
    for each store the number of copies and how many of them are not on loan. Lists without entries are empty, never null.
    """
    lent = loans(t).where("return_date is null").select("inventory_id", F.lit(1).alias("_lent")).distinct()
    stock = (
        t.inventory.select("inventory_id", "film_id", "store_id")
        .join(lent, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_if(F.col("_lent").isNull()).alias("copies_available"))
    )
    lists = {
        "genres": _listed(genre_links(t).join(t.category.select("category_id", "name"), "category_id"), "genres", "name"),
        "actors": _listed(credits(t).join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id"), "actors", "actor_id", "first_name", "last_name"),
        "stock": _listed(stock, "stock", "store_id", "copies", "copies_available"),
    }
    films = t.film.select("film_id", "title", "description", "release_year", "length", "rating")
    for name, found in lists.items():
        films = films.join(found, "film_id", "left").withColumn(name, F.coalesce(name, F.array().cast(found.schema[name].dataType)))
    documents = materialize(films)
    documents.write.json(run_folder(t.spark, "film_documents", out_dir))
    return documents
