"""Customer reports: activity, value, habits, repeats and money owed.

Per-customer aggregates are plain grouped aggregations with map-side
partial sums, so the house account, which holds about a tenth of all loans,
is combined inside every task before the shuffle. Ordered per-customer work
(visits) goes through ``gap_sessions``, which never sends a whole customer
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import add_days, micros_between, month_of, wall_clock
from marquee.functions.keys import email_key, title_key
from marquee.operators.ranking import first_within
from marquee.operators.sequences import gap_sessions
from marquee.plans.common import MONEY, genre_links, loan_payments, loans, loans_with_copy, payments, report
from marquee.sources.tables import RentalTables


def customer_loans(t: RentalTables) -> DataFrame:
    """Current loans with a non-null customer_id."""
    return loans(t).where(F.col("customer_id").isNotNull())


@report
def customer_last_activity(t: RentalTables) -> DataFrame:
    """Per customer: loans, returned loans, latest rental and latest return."""
    return customer_loans(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count("return_date").alias("returned_loans"),
        F.max("rental_date").alias("last_rental_date"),
        F.max("return_date").alias("last_return_date"),
    )


def customer_films(t: RentalTables) -> DataFrame:
    """Distinct (customer_id, film_id) over current loans of existing copies."""
    return (
        loans_with_copy(t, ["customer_id"])
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "film_id")
        .distinct()
    )


@report
def customer_distinct_films(t: RentalTables) -> DataFrame:
    """Per customer: the number of different films rented."""
    return customer_films(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("distinct_films"))


@report
def customer_lifetime_value(t: RentalTables) -> DataFrame:
    """Per customer: total paid, loans, first and last loan, and average paid per loan."""
    paid = (
        payments(t)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("_paid"))
    )
    lent = customer_loans(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_loans"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    total = F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY)
    n = F.coalesce(F.col("_loans"), F.lit(0)).cast("bigint")
    return paid.join(lent, "customer_id", "full").select(
        "customer_id",
        total.alias("total_paid"),
        n.alias("loans"),
        "first_rental",
        "last_rental",
        F.when(n > 0, total.cast("double") / n.cast("double")).alias("avg_per_loan"),
    )


@report
def customer_geography(t: RentalTables) -> DataFrame:
    """Patrons, loans and revenue by the country of the patron's home city."""
    city = t.city.select("city_id", "country_id", "country")
    patrons = t.patron.select("customer_id", "city_id").join(city, "city_id")
    per_country = patrons.groupBy("country_id").agg(
        F.min("country").alias("country"), F.count(F.lit(1)).alias("patrons")
    )
    home = patrons.select("customer_id", "country_id")
    lent = (
        customer_loans(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
        .join(home, "customer_id")
        .groupBy("country_id")
        .agg(F.sum("_n").alias("_loans"))
    )
    paid = (
        payments(t).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("amount").alias("_p"))
        .join(home, "customer_id")
        .groupBy("country_id")
        .agg(F.sum("_p").alias("_paid"))
    )
    return per_country.join(lent, "country_id", "left").join(paid, "country_id", "left").select(
        "country_id",
        "country",
        "patrons",
        F.coalesce("_loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("_paid", F.lit(0)).cast(MONEY).alias("revenue"),
    )


@report
def customer_favorite_category(t: RentalTables) -> DataFrame:
    """Each customer's most rented genre (ties to the name first in byte order)."""
    cat = t.category.select("category_id", F.col("name").alias("category"))
    per_film = (
        loans_with_copy(t, ["customer_id"])
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "film_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    linked = per_film.join(genre_links(t), "film_id")
    per_genre = linked.join(cat, "category_id").groupBy("customer_id", "category").agg(F.sum("_n").alias("loans"))
    # A loan with several genres counts once in the customer's total.
    with_genre = per_film.join(genre_links(t).select("film_id").distinct(), "film_id", "left_semi")
    totals = with_genre.groupBy("customer_id").agg(F.sum("_n").alias("total_loans"))
    best = first_within(per_genre, ["customer_id"], [F.col("loans").desc(), F.col("category").asc()])
    return best.join(totals, "customer_id").select(
        "customer_id", "category", F.col("loans").cast("bigint"), F.col("total_loans").cast("bigint")
    )


@report
def cohort_retention(t: RentalTables) -> DataFrame:
    """Of the customers whose first loan fell in a month, how many rented n months later."""
    active = customer_loans(t).select("customer_id", month_of("rental_date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(first, "customer_id")
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort")
        .select("cohort", "months_since", "active", "cohort_size")
    )


@report
def rental_sessions(t: RentalTables, gap_minutes: int = 30) -> DataFrame:
    """Each customer's loans grouped into visits: loans started less than ``gap_minutes`` apart."""
    visits = gap_sessions(customer_loans(t), "customer_id", "rental_date", gap_minutes * 60, "loans")
    return visits.select(
        "customer_id",
        F.col("session_start").alias("visit_start"),
        F.col("session_end").alias("visit_end"),
        "loans",
    )


@report
def customer_reactivation(t: RentalTables, lapse_days: int = 90) -> DataFrame:
    """Customers who came back after ``lapse_days`` or more without starting a loan.

    A customer's loans are cut into active spells wherever two consecutive
    loans start ``lapse_days`` or more apart; each spell after the first is a
    return. One row per return: the last loan start before the lapse
    (``lapsed_from``), the first after it (``returned_at``), the gap in days,
    and how many loans the returning spell holds.
    """
    spells = gap_sessions(customer_loans(t), "customer_id", "rental_date", lapse_days * 86_400, "loans")
    previous = Window.partitionBy("customer_id").orderBy("session_start")
    return (
        spells.withColumn("lapsed_from", F.lag("session_end").over(previous))
        .where(F.col("lapsed_from").isNotNull())
        .select(
            "customer_id",
            "lapsed_from",
            F.col("session_start").alias("returned_at"),
            (micros_between(F.col("lapsed_from"), F.col("session_start")) / F.lit(86_400_000_000.0)).alias(
                "gap_days"
            ),
            F.col("loans").alias("loans_after"),
        )
    )


@report
def patron_conversion(t: RentalTables, within_days: int = 30) -> DataFrame:
    """Per home store and registration month: new patrons and how many borrowed within ``within_days``.

    A patron converts when their first loan starts no later than
    ``within_days`` days after create_date. Re-registrations count as new
    patron rows, as the store systems record them. Registrations whose
    ``within_days`` days the loan records do not cover are left out.
    """
    covered = loans(t).agg(F.min("rental_date").alias("since"), F.max("rental_date").alias("until")).first()
    since, until = (wall_clock(moment or "9999-12-31") for moment in covered)
    first = customer_loans(t).groupBy("customer_id").agg(F.min("rental_date").alias("_first"))
    horizon = F.col("create_date") + F.make_dt_interval(days=F.lit(within_days))
    patrons = t.patron.where((F.col("create_date") >= since) & (horizon <= until))
    joined = patrons.select("customer_id", "store_id", "create_date").join(first, "customer_id", "left")
    converted = F.col("_first").isNotNull() & (F.col("_first") <= horizon)
    return (
        joined.groupBy("store_id", month_of("create_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_patrons"), F.count_if(converted).alias("converted"))
        .withColumn("conversion_rate", F.col("converted").cast("double") / F.col("new_patrons").cast("double"))
    )


@report
def patrons_without_rentals(t: RentalTables) -> DataFrame:
    """Patrons whose customer_id appears in no loan row."""
    renters = t.rental.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return t.patron.join(renters, "customer_id", "left_anti").select(
        "customer_id", "store_id", "first_name", "last_name", "active", "create_date"
    )


@report
def duplicate_patrons(t: RentalTables) -> DataFrame:
    """Later patron records sharing a mailbox (trimmed, case ignored) with an earlier one."""
    keyed = t.patron.select("customer_id", email_key("email").alias("_key")).where(F.col("_key").isNotNull())
    groups = keyed.groupBy("_key").agg(
        F.min("customer_id").alias("canonical_id"), F.count(F.lit(1)).alias("duplicates")
    ).where(F.col("duplicates") >= 2)
    return (
        keyed.join(groups, "_key")
        .where(F.col("customer_id") != F.col("canonical_id"))
        .select("customer_id", "canonical_id", "duplicates")
    )


@report
def repeat_copy_rentals(t: RentalTables, min_rentals: int = 3) -> DataFrame:
    """Customers who rented the same physical copy at least ``min_rentals`` times."""
    return (
        customer_loans(t)
        .groupBy("customer_id", "inventory_id")
        .agg(F.count(F.lit(1)).alias("number_rentals"))
        .where(F.col("number_rentals") >= min_rentals)
    )


@report
def repeat_title_rentals(t: RentalTables, min_rentals: int = 3) -> DataFrame:
    """Customers who rented one title key at least ``min_rentals`` times, any copy."""
    per_film = (
        loans_with_copy(t, ["customer_id"])
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "film_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    titles = t.film.select("film_id", title_key("title").alias("title"))
    return (
        per_film.join(titles, "film_id")
        .groupBy("customer_id", "title")
        .agg(F.sum("_n").cast("bigint").alias("number_rentals"))
        .where(F.col("number_rentals") >= min_rentals)
    )


@report
def unpaid_rentals(t: RentalTables) -> DataFrame:
    """Loans whose rental_id appears in no payment row."""
    paid = t.payment.where(F.col("rental_id").isNotNull()).select("rental_id").distinct()
    return loans(t).join(paid, "rental_id", "left_anti").select("rental_id", "customer_id", "rental_date", "return_date")


@report
def payment_shortfall(t: RentalTables) -> DataFrame:
    """Loans whose payments add up to less than the film's rental rate."""
    film = t.film.select("film_id", "rental_rate")
    lent = loans_with_copy(t, ["rental_id"]).join(film, "film_id")
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY)
    return (
        lent.join(loan_payments(t), "rental_id", "left")
        .select("rental_id", "film_id", "rental_rate", paid.alias("paid"))
        .where(F.col("paid") < F.col("rental_rate"))
        .withColumn("shortfall", (F.col("rental_rate") - F.col("paid")).cast("decimal(16,2)"))
    )


def due_loans(t: RentalTables, cols: list[str]) -> DataFrame:
    """Current loans of existing copies and films with ``due_date`` = rental_date + rental_duration days."""
    film = t.film.select("film_id", "rental_duration")
    lent = loans_with_copy(t, ["rental_date", "return_date", *cols]).join(film, "film_id")
    return lent.withColumn("due_date", F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration")))


@report
def overdue_rentals(t: RentalTables, as_of="2025-01-15 00:00:00") -> DataFrame:
    """Loans still out past their due time at the moment ``as_of``."""
    moment = wall_clock(as_of)
    due = due_loans(t, ["rental_id", "customer_id"])
    over = due.where(
        F.col("return_date").isNull() & (F.col("rental_date") <= moment) & (F.col("due_date") < moment)
    )
    days = F.floor(micros_between(F.col("due_date"), moment) / F.lit(86_400_000_000))
    return over.select(
        "rental_id", "customer_id", "film_id", "store_id", "due_date", days.cast("bigint").alias("days_overdue")
    )


@report
def late_returns_by_category(t: RentalTables) -> DataFrame:
    """Per genre: returned loans and how many came back after their due time."""
    due = due_loans(t, ["rental_id"]).where(
        F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    )
    per_film = due.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("return_date") > F.col("due_date")).alias("_late")
    )
    cat = t.category.select("category_id", F.col("name").alias("category"))
    return (
        per_film.join(genre_links(t), "film_id")
        .join(cat, "category_id")
        .groupBy("category")
        .agg(F.sum("_n").cast("bigint").alias("returned"), F.sum("_late").cast("bigint").alias("late"))
        .withColumn("late_share", F.col("late").cast("double") / F.col("returned").cast("double"))
    )


@report
def customer_balance(t: RentalTables, as_of: str = "2025-01-15 00:00:00", daily_fee: str = "1.00") -> DataFrame:
    """What each customer owes at ``as_of``: rental rates and late fees of their loans, less what was paid for these.

    A loan costs ``daily_fee`` for each full day between its due time and its
    return (or ``as_of`` while it is out), at most the film's replacement cost.
    """
    moment = wall_clock(as_of)
    film = t.film.select("film_id", "rental_duration", "rental_rate", "replacement_cost")
    lent = (
        loans(t)
        .where(F.col("customer_id").isNotNull() & (F.col("rental_date") <= moment))
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film, "film_id")
    )
    until = F.least(F.coalesce("return_date", moment), moment)
    late = F.floor(micros_between(add_days("rental_date", "rental_duration"), until) / F.lit(86_400_000_000))
    fee = F.least(F.greatest(late, F.lit(0)).cast("int") * F.lit(daily_fee).cast("decimal(5,2)"), F.col("replacement_cost"))
    paid = (
        payments(t)
        .where(F.col("rental_id").isNotNull() & (F.col("payment_date") <= moment))
        .groupBy("rental_id")
        .agg(F.sum("amount").alias("_paid"))
    )
    return (
        lent.select("rental_id", "customer_id", (F.col("rental_rate") + fee).alias("_cost"))
        .join(paid, "rental_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("_cost").cast("decimal(15,2)").alias("charged"),
            F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(15,2)").alias("paid"),
        )
        .withColumn("balance", (F.col("charged") - F.col("paid")).cast("decimal(16,2)"))
    )
