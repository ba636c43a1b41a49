"""What the physical copies do for the business: payback, empty shelves, and copies that would serve better elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import add_days, micros_between, wall_clock
from marquee.operators.ranking import number_within
from marquee.operators.sequences import segmented_running_sum
from marquee.plans.common import MONEY, loans, loans_with_copy, payments, report
from marquee.plans.stores import loan_periods
from marquee.session import materialize
from marquee.sources.tables import RentalTables


@report
def film_payback(t: RentalTables) -> DataFrame:
    """Per film with copies: what they cost, what their loans earned, and when the earnings first covered the cost.

    Later refunds don't undo a payback. Films that never got there have a null ``paid_back_at``.
    """
    copies = t.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    costs = t.film.select("film_id", "replacement_cost").join(copies, "film_id").select(
        "film_id", "copies", (F.col("copies") * F.col("replacement_cost")).cast(MONEY).alias("cost")
    )
    paid = payments(t).where(F.col("rental_id").isNotNull()).select(
        "rental_id", "payment_date", F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount")
    )
    earned = paid.join(loans_with_copy(t, ["rental_id"]), "rental_id")
    running = materialize(segmented_running_sum(earned, ["film_id"], "payment_date", "amount", "earned"))
    totals = running.groupBy("film_id").agg(F.sum("amount").cast(MONEY).alias("revenue"))
    covered = (
        running.join(costs, "film_id")
        .where(F.col("earned") >= F.col("cost"))
        .groupBy("film_id")
        .agg(F.min("payment_date").alias("paid_back_at"))
    )
    return costs.join(totals, "film_id", "left").join(covered, "film_id", "left").select(
        "film_id", "copies", "cost", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), "paid_back_at"
    )


def _changes(running: DataFrame, change: str, level: str, full: Column) -> tuple[Column, Column]:
    """Whether a running level reaches ``full`` at an instant, and whether it leaves it."""
    before = F.col(level) - F.col(change)
    return (F.col(level) >= full) & (before < full), (F.col(level) < full) & (before >= full)


@report
def film_stockouts(
    t: RentalTables, period_start="2023-01-01 00:00:00", period_end="2025-01-01 00:00:00"
) -> DataFrame:
    """Per store and film it stocks: how often and for how many hours no copy was left on the shelf.

    Loans of one copy may overlap, so each copy's loans first become the
    instants at which it leaves the shelf and comes back. These add up to the
    number of copies out, and the store is out of the film while that is all of them.
    """
    copies = t.inventory.select("inventory_id", "store_id", "film_id")
    events = loan_periods(loans(t).select("inventory_id", "rental_date", "return_date"), "inventory_id")
    lent = segmented_running_sum(events, ["inventory_id"], "at", "delta", "lent")
    leaves, returns = _changes(lent, "delta", "lent", F.lit(1))
    moves = lent.withColumn("out", F.when(leaves, 1).when(returns, -1)).where("out is not null").join(copies, "inventory_id")
    held = materialize(copies.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies")))
    away = segmented_running_sum(moves, ["store_id", "film_id"], "at", "out", "away").join(held, ["store_id", "film_id"])
    empties, refills = _changes(away, "out", "away", F.col("copies"))

    start, end = wall_clock(period_start), wall_clock(period_end)
    length = micros_between(start, end)
    at = micros_between(start, F.least(F.greatest("at", start), end))
    stretches = away.groupBy("store_id", "film_id").agg(
        (F.count_if(empties & (F.col("at") < end)) - F.count_if(refills & (F.col("at") <= start))).alias("stockouts"),
        # Every stretch lasts until its end, or until the end of the period when it has none.
        (F.sum(F.when(empties, length - at).when(refills, at - length).otherwise(0)) / 3_600_000_000.0).alias("hours_without"),
    )
    return held.join(stretches, ["store_id", "film_id"], "left").select(
        "store_id",
        "film_id",
        "copies",
        F.coalesce("stockouts", F.lit(0)).cast("bigint").alias("stockouts"),
        F.coalesce("hours_without", F.lit(0.0)).alias("hours_without"),
    )


@report
def stock_transfer_plan(t: RentalTables, as_of="2025-01-01 00:00:00", idle_days: int = 30) -> DataFrame:
    """Which idle copies to send to stores whose own copies of the film are all out on loan.

    The n-th idle copy of a film goes to the n-th store that is short of it,
    so a copy moves at most once and a store gets at most one copy of a film.
    """
    moment = wall_clock(as_of)
    out = (F.col("rental_date") <= moment) & (F.col("return_date").isNull() | (F.col("return_date") > moment))
    recent = (F.col("rental_date") > add_days(moment, -idle_days)) & (F.col("rental_date") <= moment)
    used = loans(t).groupBy("inventory_id").agg(F.max(out).alias("_out"), F.max(recent).alias("_recent"))
    no = F.lit(False)
    copies = materialize(
        t.inventory.join(used, "inventory_id", "left").select(
            "inventory_id", "film_id", "store_id", F.coalesce("_out", no).alias("out"), F.coalesce("_recent", no).alias("recent")
        )
    )
    idle = copies.where(~F.col("out") & ~F.col("recent")).select("film_id", "inventory_id", F.col("store_id").alias("from_store_id"))
    short = copies.groupBy("film_id", "store_id").agg(F.min("out").alias("out")).where("out")
    short = short.select("film_id", F.col("store_id").alias("to_store_id"))
    return (
        number_within(idle, "film_id", "inventory_id", "_n")
        .join(number_within(short, "film_id", "to_store_id", "_n"), ["film_id", "_n"])
        .select("inventory_id", "film_id", "from_store_id", "to_store_id")
    )
