"""Store, staff and revenue reports.

Revenue follows two paths, kept apart on purpose:

* by the store of the employee who took the payment (``store_payments``):
  fees without a loan count, and so does every payment of a known employee;
* by the store of the copy that was lent (``store_loan_payments``): only
  payments tied to a loan of an existing copy count.

The two totals need not agree. Every sum is an exact decimal sum in which
null amounts are skipped and refunds (negative amounts) subtract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import day_of, hours_between, micros_between, month_of, wall_clock
from marquee.operators.ranking import rank_within
from marquee.operators.sequences import nearest_rank_percentiles, segmented_running_sum
from marquee.plans.common import (
    MONEY,
    genre_links,
    loans,
    loans_with_copy,
    money_sum,
    payments,
    report,
    store_payments,
)
from marquee.sources.tables import RentalTables


@report
def store_locations(t: RentalTables) -> DataFrame:
    """Each store with the city and country of its city_id, as stored."""
    city = t.city.select("city_id", "city", "country")
    return t.store.select("store_id", "city_id").join(city, "city_id").select("store_id", "city", "country")


@report
def store_managers(t: RentalTables) -> DataFrame:
    """Each store with its manager's name, its city and how many staff it has."""
    manager = t.staff.select(
        F.col("staff_id").alias("manager_staff_id"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
    )
    city = t.city.select("city_id", "city")
    staff_count = (
        t.staff.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("staff_count"))
    )
    return (
        t.store.select("store_id", "manager_staff_id", "city_id")
        .join(manager, "manager_staff_id", "left")
        .join(city, "city_id", "left")
        .join(staff_count, "store_id", "left")
        .select(
            "store_id",
            "manager_first_name",
            "manager_last_name",
            "city",
            F.coalesce("staff_count", F.lit(0)).cast("bigint").alias("staff_count"),
        )
    )


@report
def store_revenue(t: RentalTables) -> DataFrame:
    """Money each store took in, by the store of the employee who took each payment."""
    return store_payments(t).groupBy("store_id").agg(money_sum("amount", "turnover"))


@report
def staff_revenue(t: RentalTables) -> DataFrame:
    """Payments taken and money collected per employee id found in the payments."""
    per_staff = payments(t).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("payments"), money_sum("amount", "amount_total")
    )
    staff = t.staff.select("staff_id", "store_id")
    return per_staff.join(staff, "staff_id", "left").select("staff_id", "store_id", "payments", "amount_total")


@report
def monthly_store_revenue(t: RentalTables) -> DataFrame:
    """Money taken by each store in each calendar month (first day of the month)."""
    return (
        store_payments(t)
        .groupBy("store_id", month_of("payment_date").alias("month"))
        .agg(money_sum("amount", "revenue"), F.count(F.lit(1)).alias("payments"))
    )


def _geo_payments(t: RentalTables) -> DataFrame:
    city = t.city.select("city_id", "country_id", "country")
    store = t.store.select("store_id", "city_id")
    staff = t.staff.where(F.col("store_id").isNotNull()).select("staff_id", "store_id")
    return payments(t).select("staff_id", "amount").join(staff, "staff_id").join(store, "store_id").join(city, "city_id")


@report
def revenue_by_country(t: RentalTables) -> DataFrame:
    """Money taken per country of the store that took it, with the number of contributing stores."""
    per_store = _geo_payments(t).groupBy("country_id", "country", "store_id").agg(F.sum("amount").alias("_r"))
    return per_store.groupBy("country_id").agg(
        F.min("country").alias("country"),
        F.sum("_r").cast(MONEY).alias("revenue"),
        F.count_distinct("store_id").alias("stores"),
    )


@report
def revenue_rollup_geo(t: RentalTables) -> DataFrame:
    """Revenue subtotals by country, city and store, plus the grand total.

    Payments are summed per store first; the roll-up then runs on that
    store-level table, which has one row per store however many payments.
    """
    per_store = _geo_payments(t).groupBy("country_id", "city_id", "store_id").agg(F.sum("amount").alias("_r"))
    rolled = per_store.rollup("country_id", "city_id", "store_id").agg(
        F.sum("_r").cast(MONEY).alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "store")
        .when(F.col("_gid") == 1, "city")
        .when(F.col("_gid") == 3, "country")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "country_id", "city_id", "store_id", "revenue")


@report
def running_store_revenue(t: RentalTables) -> DataFrame:
    """Each store's revenue per payment day and its running total up to that day."""
    daily = store_payments(t).groupBy("store_id", day_of("payment_date").alias("day")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("day_revenue")
    )
    upto = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_revenue", F.sum("day_revenue").over(upto).cast("decimal(25,2)"))


@report
def top_customers_per_store(t: RentalTables, k: int = 10) -> DataFrame:
    """Each store's customers ranked by money paid to it; ties at the cut-off kept."""
    paid = (
        store_payments(t)
        .where(F.col("customer_id").isNotNull())
        .groupBy("store_id", "customer_id")
        .agg(money_sum("amount", "paid"))
    )
    return rank_within(paid, ["store_id"], [F.col("paid").desc()], "paid_rank", max_rank=k).select(
        "store_id", "customer_id", "paid", "paid_rank"
    )


@report
def staff_monthly_performance(t: RentalTables) -> DataFrame:
    """Per employee and month: loans handed out, payments taken and money collected."""
    lent = loans(t).groupBy("staff_id", month_of("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("loans")
    )
    taken = payments(t).groupBy("staff_id", month_of("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("_collected")
    )
    return lent.join(taken, ["staff_id", "month"], "full").select(
        "staff_id",
        "month",
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("_collected", F.lit(0)).cast(MONEY).alias("collected"),
    )


def store_loan_payments(t: RentalTables) -> DataFrame:
    """Distinct payments tied to a loan of an existing copy, with the copy's store and film."""
    lent = loans_with_copy(t, ["rental_id"]).select("rental_id", "store_id", "film_id")
    return payments(t).where(F.col("rental_id").isNotNull()).select("rental_id", "amount").join(lent, "rental_id")


@report
def category_revenue_share_by_store(t: RentalTables) -> DataFrame:
    """Each genre's loan revenue in each store and its share of the store's genre revenue."""
    cat = t.category.select("category_id", F.col("name").alias("category"))
    per_film = store_loan_payments(t).groupBy("store_id", "film_id").agg(F.sum("amount").alias("_r"))
    per_genre = (
        per_film.join(genre_links(t), "film_id")
        .join(cat, "category_id")
        .groupBy("store_id", "category")
        .agg(F.sum("_r").cast(MONEY).alias("revenue"))
    )
    store_total = Window.partitionBy("store_id")
    return per_genre.withColumn(
        "share", F.col("revenue").cast("double") / F.sum("revenue").over(store_total).cast("double")
    )


RATING_COLUMNS = {"G": "g", "PG": "pg", "PG-13": "pg_13", "R": "r", "NC-17": "nc_17"}


@report
def rating_store_pivot(t: RentalTables) -> DataFrame:
    """Loans per store broken out by film rating, one column per rating."""
    film = t.film.select("film_id", "rating")
    lent = loans_with_copy(t, ["rental_id"]).join(film, "film_id")
    known = F.col("rating").isin(*RATING_COLUMNS)
    aggs = [F.count_if(F.col("rating") == r).alias(c) for r, c in RATING_COLUMNS.items()]
    aggs.append(F.count_if(~F.coalesce(known, F.lit(False))).alias("unrated"))
    return lent.groupBy("store_id").agg(*aggs)


@report
def hourly_rental_profile(t: RentalTables) -> DataFrame:
    """Loans per store by ISO weekday (1 Monday) and hour of day, as stored."""
    return (
        loans_with_copy(t, ["rental_date"])
        .groupBy(
            "store_id",
            (F.weekday("rental_date") + 1).alias("weekday"),
            F.hour("rental_date").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("loans"))
    )


@report
def rolling_7day_store_rentals(t: RentalTables) -> DataFrame:
    """Loans started per store and day, every day from the first to the last, with the 7-day trailing sum."""
    daily = loans_with_copy(t, ["rental_date"]).groupBy("store_id", day_of("rental_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    span = daily.groupBy("store_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = span.select("store_id", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = calendar.join(daily, ["store_id", "day"], "left").select(
        "store_id", "day", F.coalesce("_n", F.lit(0)).cast("bigint").alias("loans")
    )
    week = Window.partitionBy("store_id").orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("loans_7d", F.sum("loans").over(week).cast("bigint"))


@report
def copies_on_loan_at(t: RentalTables, at="2024-06-30 12:00:00") -> DataFrame:
    """Per store: its copies and how many of them were out on loan at the moment ``at``."""
    moment = wall_clock(at)
    out = (
        loans(t)
        .where((F.col("rental_date") <= moment) & (F.col("return_date").isNull() | (F.col("return_date") > moment)))
        .select("inventory_id")
        .distinct()
        .withColumn("_out", F.lit(1))
    )
    inv = t.inventory.select("inventory_id", "store_id")
    return (
        inv.join(out, "inventory_id", "left")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count("_out").alias("copies_out"))
    )


def loan_periods(lent: DataFrame, key: str = "store_id") -> DataFrame:
    """Start (+1) and end (-1) events of non-empty loan periods [rental_date, return_date).

    Both events come from one pass over the loans.
    """
    nonempty = lent.where(F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date")))
    start = F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("delta"))
    end = F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("delta"))
    events = F.filter(F.array(start, end), lambda e: e["at"].isNotNull())
    return nonempty.select(key, F.inline(events))


@report
def peak_concurrent_loans(t: RentalTables) -> DataFrame:
    """Per store: the most loans out at once and the first instant that many were out.

    A sweep over start (+1) and end (-1) events; the running count is built
    per store and day with a carry from earlier days, so a busy store is
    never sorted in one task.
    """
    events = loan_periods(loans_with_copy(t, ["rental_date", "return_date"]))
    running = segmented_running_sum(events, ["store_id"], "at", "delta", "out")
    # The least of (-out, at) is the greatest count at its earliest instant.
    peak = running.groupBy("store_id").agg(F.min(F.struct((-F.col("out")).alias("out"), "at")).alias("peak"))
    return peak.select(
        "store_id", (-F.col("peak.out")).cast("bigint").alias("peak_loans"), F.col("peak.at").alias("peak_at")
    )


def returned_loans(lent: DataFrame) -> DataFrame:
    """Loans with a return_date not before rental_date, with ``hours_out``."""
    return lent.where(
        F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    ).withColumn("hours_out", hours_between("rental_date", "return_date"))


@report
def rental_duration_percentiles(t: RentalTables) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of hours out, per store."""
    back = returned_loans(loans_with_copy(t, ["rental_date", "return_date"]))
    pct = nearest_rank_percentiles(back, ["store_id"], "hours_out", {"p50_hours": 50, "p90_hours": 90})
    return pct.select("store_id", F.col("n").cast("bigint").alias("returned"), "p50_hours", "p90_hours")


@report
def inventory_utilization(t: RentalTables) -> DataFrame:
    """Per copy, idle ones included: loans, days out, open loans and the last rental date."""
    lent = loans(t)
    ok_return = F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    days = micros_between(F.col("rental_date"), F.col("return_date")) / F.lit(86_400_000_000.0)
    per_copy = lent.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("_loans"),
        F.sum(F.when(ok_return, days)).alias("_days"),
        F.count_if(F.col("return_date").isNull()).alias("_open"),
        F.max("rental_date").alias("last_rental_date"),
    )
    return t.inventory.select("inventory_id", "store_id", "film_id").join(per_copy, "inventory_id", "left").select(
        "inventory_id",
        "store_id",
        "film_id",
        F.coalesce("_loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("_days", F.lit(0.0)).alias("days_out"),
        F.coalesce("_open", F.lit(0)).cast("bigint").alias("open_loans"),
        "last_rental_date",
    )
