"""Collapsing versioned and repeated rows to one row per entity.

The rental export writes one row per change of a loan, in arrival order, and
re-sends some rows; payments and link tables repeat rows too. Every report
first reduces them to the entity's current row.

``latest_per_key`` keeps, per key, the row with the greatest version column.
It is planned as a ``row_number`` window: one shuffle on the key, then a
sort inside each partition. Spark turns the ``rank == 1`` filter into a
``WindowGroupLimit`` on both sides of the shuffle, so repeated versions are
dropped before they are sent. Keys of loans and payments are near-unique
(a handful of versions each), so the shuffle is never skewed by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version must be copies of each other (true of the
    rental export), so the choice among them does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_loans(rental: DataFrame) -> DataFrame:
    """One row per loan (rental_id): the row with the greatest last_update."""
    return latest_per_key(rental, "rental_id", "last_update")


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id; rows sharing a payment_id are identical copies."""
    return payment.dropDuplicates(["payment_id"])


def distinct_credits(film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) acting credits."""
    return film_actor.select("actor_id", "film_id").distinct()


def distinct_links(film_category: DataFrame) -> DataFrame:
    """Distinct (film_id, category_id) film-genre links."""
    return film_category.select("film_id", "category_id").distinct()
