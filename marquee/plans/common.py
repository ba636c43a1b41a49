"""Shared building blocks: the ``report`` calling convention and the loan views.

Most reports start from the same cleaned views of the raw export:

* ``loans``: one row per rental_id, its row with the greatest last_update.
* ``loans_with_copy``: those loans joined to their copy (film_id, store_id);
  loans naming no copy drop out.
* ``payments``: one row per payment_id.
* ``store_payments``: payments joined to the store of the employee who took them.

They are plain DataFrame plans; Spark plans each where it is used and reuses
exchanges when the same view feeds two sides of a join.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.versions import current_loans, distinct_credits, distinct_links, distinct_payments
from marquee.sources.tables import RentalTables

MONEY = "decimal(15,2)"


def _is_session(obj) -> bool:
    return isinstance(obj, SparkSession) or (hasattr(obj, "read") and hasattr(obj, "createDataFrame"))


def report(fn):
    """Let a report be called as ``fn(tables, ...)`` or ``fn(spark, folder, ...)``.

    With a session and a folder the tables are read from ``<folder>/<name>.parquet``.
    """

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        if len(args) >= 2 and _is_session(args[0]) and isinstance(args[1], str):
            args = (RentalTables.from_folder(args[0], args[1]),) + tuple(args[2:])
        return fn(*args, **kwargs)

    return wrapper


def loans(t: RentalTables) -> DataFrame:
    """One row per rental_id: the loan's newest row."""
    return t.rental if t.curated else current_loans(t.rental)


def loans_with_copy(t: RentalTables, cols: list[str] | None = None) -> DataFrame:
    """Current loans of existing copies, with the copy's film_id and store_id."""
    base = loans(t)
    if cols is not None:
        base = base.select("inventory_id", *[c for c in cols if c != "inventory_id"])
    inv = t.inventory.select("inventory_id", "film_id", "store_id")
    return base.join(inv, "inventory_id")


def payments(t: RentalTables) -> DataFrame:
    """One row per payment_id."""
    return t.payment if t.curated else distinct_payments(t.payment)


def store_payments(t: RentalTables) -> DataFrame:
    """Distinct payments with the store of the employee who took them.

    Payments whose employee has no row, or no store, drop out; so do stores
    with no row in ``store``.
    """
    staff = t.staff.where(F.col("store_id").isNotNull()).select("staff_id", "store_id")
    stores = t.store.select("store_id")
    return payments(t).join(staff, "staff_id").join(stores, "store_id")


def credits(t: RentalTables) -> DataFrame:
    """Distinct (actor_id, film_id) acting credits."""
    return t.film_actor.select("actor_id", "film_id") if t.curated else distinct_credits(t.film_actor)


def genre_links(t: RentalTables) -> DataFrame:
    """Distinct (film_id, category_id) film-genre links."""
    return t.film_category.select("film_id", "category_id") if t.curated else distinct_links(t.film_category)


def loan_payments(t: RentalTables) -> DataFrame:
    """Per rental_id: the exact sum of its distinct payments (``paid``) and their number."""
    return (
        payments(t)
        .where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.sum("amount").cast(MONEY).alias("paid"), F.count(F.lit(1)).alias("payment_rows"))
    )


def money_sum(c: str = "amount", name: str = "revenue") -> "F.Column":
    """Exact decimal sum (nulls skipped) in the report money type."""
    return F.sum(c).cast(MONEY).alias(name)
