"""Patterns in what customers rent: film bundles, journeys through genres, and shifts in a store's demand."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.pairs import frequent_pairs
from marquee.plans.common import genre_links, loans_with_copy, report
from marquee.session import materialize
from marquee.sources.tables import RentalTables

#: The counter's own account; it stands for many people.
HOUSE_ACCOUNT = 1


def _customer_loans(t: RentalTables, *columns: str) -> DataFrame:
    """Current loans of existing copies by known customers other than the house account."""
    return loans_with_copy(t, ["customer_id", *columns]).where(F.col("customer_id") != HOUSE_ACCOUNT)


@report
def film_bundles(t: RentalTables, min_customers: int = 20) -> DataFrame:
    """Sets of three or more films of which at least ``min_customers`` customers have rented every one.

    All such sets are found, also those inside larger ones, with their exact
    number of customers. Sets grow by one film at a time, in ascending order. A
    customer's row for a set lists which of their later films may follow: only
    those that make a set that enough customers rented. So there are as many rows as
    customers rented frequent sets, and no task holds all customers of a film.
    """
    rented = materialize(_customer_loans(t).select("customer_id", "film_id").distinct())
    popular = rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_customers)
    rented = materialize(rented.join(popular, "film_id", "left_semi"))
    pairs = frequent_pairs(rented, "customer_id", "film_id", min_customers)
    frequent = pairs.select(F.array(F.least("member_1", "member_2")).alias("films"), F.greatest("member_1", "member_2").alias("next"))
    baskets = rented.groupBy("customer_id").agg(F.sort_array(F.collect_list("film_id")).alias("more"))
    held = rented.join(baskets, "customer_id").select("customer_id", F.array("film_id").alias("films"), "more")
    bundles = t.spark.createDataFrame([], "films array<bigint>, customers bigint")
    while True:
        follow = frequent.groupBy("films").agg(F.collect_list("next").alias("_follow"))
        grown = held.join(follow, "films").select("customer_id", "films", F.array_intersect("more", "_follow").alias("more"))
        grown = grown.select("customer_id", "films", "more", F.explode("more").alias("_film"))
        later = F.filter("more", lambda film: film > F.col("_film"))
        held = materialize(grown.select("customer_id", F.array_append("films", F.col("_film")).alias("films"), later.alias("more")).where(F.size("more") > 0))
        counts = held.select("films", F.explode("more").alias("next")).groupBy("films", "next").agg(F.count(F.lit(1)).alias("customers"))
        frequent = materialize(counts.where(F.col("customers") >= min_customers))
        if frequent.isEmpty():
            return bundles
        bundles = bundles.unionByName(frequent.select(F.array_append("films", F.col("next")).alias("films"), "customers"))


@report
def genre_journeys(t: RentalTables, min_share: float = 0.2) -> DataFrame:
    """Orders of two or more different genres in which at least ``min_share`` of all customers rented.

    Each step needs a loan that started later than that of the step before.
    Journeys grow by one genre at a time, and only those that enough
    customers make grow further. For each customer and journey the earliest
    possible end is kept, which is all that the next step needs.
    """
    names = t.category.select("category_id", F.col("name").alias("genre"))
    visits = (
        _customer_loans(t, "rental_date")
        .join(genre_links(t), "film_id")
        .join(names, "category_id")
        .groupBy("customer_id", "genre")
        .agg(F.sort_array(F.collect_set("rental_date")).alias("dates"))
    )
    visits = materialize(visits.groupBy("customer_id").agg(F.collect_list(F.struct("genre", "dates")).alias("visits")))
    customers = visits.count()
    made = visits.select("customer_id", F.explode("visits").alias("v")).select(
        "customer_id", F.array("v.genre").alias("genres"), F.col("v.dates")[0].alias("until")
    )
    share = F.col("customers") / F.lit(max(customers, 1))
    common = made.groupBy("genres").agg(F.count(F.lit(1)).alias("customers")).withColumn("share", share)
    journeys = common.limit(0)
    while True:
        frequent = materialize(common.where(F.col("share") >= min_share))
        if frequent.isEmpty():
            return journeys
        journeys = journeys.unionByName(frequent.where(F.size("genres") > 1))
        # Each of these journeys has its share of all customers, so they stay few however many customers there are.
        further = made.join(F.broadcast(frequent), "genres", "left_semi").join(visits, "customer_id")
        made = materialize(
            further.select("customer_id", "genres", "until", F.explode("visits").alias("v"))
            .where(~F.array_contains("genres", F.col("v.genre")))
            .withColumn("next", F.array_min(F.filter("v.dates", lambda date: date > F.col("until"))))
            .where("next is not null")
            .select("customer_id", F.array_append("genres", F.col("v.genre")).alias("genres"), F.col("next").alias("until"))
        )
        common = made.groupBy("genres").agg(F.count(F.lit(1)).alias("customers")).withColumn("share", share)


def level_stretches(values: np.ndarray, strength: float) -> list[int]:
    """Where the stretches of a series begin, if it is cut at the least total cost.

    A stretch costs the squared differences from its mean and a penalty of ``strength`` times the logarithm of
    the series' length times its variance. Of equal totals the one with fewer stretches wins.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values.astype(float) ** 2))
    penalty = strength * math.log(n) * values.var()
    slack = 1e-9 * (1 + squares[-1])
    cost, count, begin = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for end in range(1, n + 1):
        length = end - np.arange(end)
        total = cost[:end] + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length + penalty
        best = np.flatnonzero(total <= total.min() + slack)
        begin[end] = best[np.argmin(count[best])]
        cost[end], count[end] = total[begin[end]], count[begin[end]] + 1
    starts = [int(begin[n])]
    while starts[-1]:
        starts.append(int(begin[starts[-1]]))
    return starts[::-1]


@report
def demand_shifts(t: RentalTables, strength: float = 3.0) -> DataFrame:
    """Stretches of days on which a store lent about the same number of copies a day, and the change from one to the next.

    Spark counts the loans of each store and day; what is left of a store is
    one number per calendar day, and these series are cut one store per task.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.set_index(pd.to_datetime(days["day"]))["loans"].sort_index()
        days = days.reindex(pd.date_range(days.index[0], days.index[-1]), fill_value=0)
        starts = level_stretches(days.to_numpy(), strength)
        ends = [*starts[1:], len(days)]
        levels = pd.Series([days.iloc[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        return pd.DataFrame(
            {"first_day": days.index[starts].date, "last_day": days.index[[e - 1 for e in ends]].date, "loans_per_day": levels, "change": levels.diff()}
        )

    def cut_store(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        return cut(days).assign(store_id=key[0])[["store_id", "first_day", "last_day", "loans_per_day", "change"]]

    per_day = (
        loans_with_copy(t, ["rental_date"]).groupBy("store_id", F.to_date("rental_date").alias("day")).agg(F.count(F.lit(1)).alias("loans"))
    )
    found = per_day.groupBy("store_id").applyInPandas(
        cut_store, "store_id bigint, first_day date, last_day date, loans_per_day double, change double"
    )
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))
