"""Expected rows on a tiny hand-built shop, covering the dirty cases one by one."""

from decimal import Decimal

import pytest

from marquee.plans import catalog, cooccurrence, customers, films, quality, stores
from tables import tiny, ts


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return tiny(spark, str(tmp_path_factory.mktemp("shop")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_store_revenue_follows_the_employee(spark, shop):
    # Store 1 takes 2.99 once (the repeated row counts once) and 0.99; store 2 a refund, a fee and a null.
    got = rows(stores.store_revenue(spark, shop), "store_id", "turnover")
    assert got == [(1, Decimal("3.98")), (2, Decimal("0.50"))]


def test_availability_counts_never_lent_and_open_copies(spark, shop):
    got = rows(films.film_availability(spark, shop, store_id=1), "film_id", "copies", "copies_available", "is_available")
    assert got == [(1, 1, 0, False), (2, 1, 1, True), (4, 1, 0, False)]


def test_availability_by_title_ignores_case_and_padding(spark, shop):
    got = rows(films.film_availability(spark, shop, title="  Alpha ", store_id=2), "film_id", "copies_available")
    assert got == [(1, 1), (3, 1)]


def test_visits_split_at_thirty_minutes(spark, shop):
    got = rows(customers.rental_sessions(spark, shop).where("customer_id = 2"), "visit_start", "visit_end", "loans")
    assert got == [
        (ts(1, 10), ts(1, 10, 20), 2),
        (ts(1, 11), ts(1, 11), 1),
        (ts(7, 9), ts(7, 9), 1),
        (ts(10, 9), ts(10, 9), 1),
    ]


def test_namesakes_and_duplicates(spark, shop):
    assert rows(catalog.actor_namesakes(spark, shop), "name", "actors") == [("ANA LEE", 2)]
    assert rows(catalog.duplicate_titles(spark, shop), "title", "number_films_same_title") == [("ALPHA", 2)]
    assert rows(customers.duplicate_patrons(spark, shop), "customer_id", "canonical_id", "duplicates") == [(4, 2, 2)]


def test_rule_checks(spark, shop):
    got = rows(quality.validate_rentals(spark, shop), "rental_id", "reason")
    assert got == [(4, "return_before_rental"), (6, "unknown_copy"), (7, "null_customer")]
    got = rows(quality.validate_payments(spark, shop), "payment_id", "reason")
    assert got == [(5, "null_customer"), (6, "null_amount"), (7, "unknown_staff")]


def test_actor_pairs_once_with_names(spark, shop):
    got = rows(cooccurrence.actor_pairs(spark, shop), "actor_id_1", "actor_id_2", "films_together")
    assert got == [(1, 2, 2), (1, 3, 1), (2, 3, 1)]


def test_top_actor_keeps_ties(spark, shop):
    got = rows(cooccurrence.top_actor_per_film(spark, shop), "film_id", "actor_id", "number_of_movies")
    assert got == [(1, 1, 2), (1, 2, 2), (2, 1, 2), (2, 2, 2), (4, 4, 1)]


def test_repeat_copy_threshold_is_inclusive(spark, shop):
    got = rows(customers.repeat_copy_rentals(spark, shop), "customer_id", "inventory_id", "number_rentals")
    assert got == [(2, 1, 3)]
