"""Bundles, journeys, demand levels and fuzzy titles against trying everything; all rows are made up for the tests."""

import datetime as dt
import itertools
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.plans import lookup, patterns
from marquee.session import materialize
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import RentalTables
from tables import money, ts


def _shop(spark, loans, copies, links=(), genres=(), films=()):
    """Tables of (rental_id, inventory_id, customer_id, rental_date), (inventory_id, film_id, store_id) and so on."""
    frames = {
        "rental": spark.createDataFrame(loans, "rental_id long, inventory_id long, customer_id long, rental_date timestamp_ntz").withColumns(
            {"return_date": F.lit(None), "staff_id": F.lit(1), "last_update": F.lit("2024-02-01")}),
        "inventory": spark.createDataFrame(copies, "inventory_id long, film_id long, store_id long").withColumn("last_update", F.lit(None)),
        "film_category": spark.createDataFrame(links, "film_id long, category_id long").withColumn("last_update", F.lit(None)),
        "category": spark.createDataFrame(genres, "category_id long, name string").withColumn("last_update", F.lit(None)),
        "film": spark.createDataFrame(
            [(i, title, None, 2020, "en", None, 3, money("1.00"), 90, money("9.00"), None, [], ts(1)) for i, title in films],
            SCHEMAS["film"]),
    }
    return RentalTables.from_frames(spark, frames)


@pytest.fixture(scope="module")
def random_loans():
    rng = random.Random(7)
    loans = [(i, rng.randint(1, 12), rng.choice([None, 1, *range(2, 14)]), ts(rng.randint(1, 9), rng.choice([9, 10]))) for i in range(260)]
    return loans + loans[:40]


COPIES = [(i, (i + 1) // 2, i % 2) for i in range(1, 12)]


def test_bundles_equal_trying_all_sets(spark, random_loans):
    film = {i: f for i, f, _ in COPIES}
    rented = defaultdict(set)
    for _, copy, customer, _ in random_loans:
        if customer not in (None, 1) and copy in film:
            rented[customer].add(film[copy])
    want = {}
    for size in range(3, 7):
        for films in itertools.combinations(range(1, 7), size):
            n = sum(set(films) <= have for have in rented.values())
            if n >= 7:
                want[films] = n
    found = patterns.film_bundles(_shop(spark, random_loans, COPIES), min_customers=7).collect()
    assert want and len(found) == len(want) and {tuple(r.films): r.customers for r in found} == want
    assert patterns.film_bundles(_shop(spark, random_loans, COPIES), min_customers=50).collect() == []


def test_journeys_equal_trying_all_orders(spark, random_loans):
    links = [(1, 1), (2, 1), (2, 2), (3, 2), (4, 3), (5, 4), (6, 5), (6, 5)]
    genres = [(1, "Drama"), (2, "Comedy"), (3, "Crime"), (4, "Drama"), (5, "War")]
    film, name = {i: f for i, f, _ in COPIES}, dict(genres)
    visits = defaultdict(set)
    for _, copy, customer, at in random_loans[:70]:
        for f, category in links:
            if customer not in (None, 1) and film.get(copy) == f:
                visits[customer].add((at, name[category]))

    def makes(events, journey):
        at = dt.datetime.min
        for genre in journey:
            later = [when for when, g in events if g == genre and when > at]
            if not later:
                return False
            at = min(later)
        return True

    names = sorted(set(name.values()))
    want = {}
    for size in (2, 3, 4):
        for journey in itertools.permutations(names, size):
            n = sum(makes(events, journey) for events in visits.values())
            if n / len(visits) >= 0.25:
                want[journey] = n
    found = patterns.genre_journeys(_shop(spark, random_loans[:70], COPIES, links, genres), min_share=0.25).collect()
    assert want and {tuple(r.genres): r.customers for r in found} == want and len(found) == len(want)
    assert all(r.share == r.customers / len(visits) for r in found)


def test_journeys_are_not_sent_by_genre(spark, monkeypatch):
    # Everybody rents drama, comedy, then crime; customer 2 alone goes on to war. Genre 5 has no film, and loan 1 comes twice.
    loans = [(10 * c + g, 2 * g, c, ts(g)) for c in (2, 3, 4) for g in (1, 2, 3)] + [(24, 8, 2, ts(4)), (21, 2, 2, ts(1))]
    genres = [(1, "Drama"), (2, "Comedy"), (3, "Crime"), (4, "War"), (5, None)]
    shop = _shop(spark, loans, COPIES, [(g, g) for g in range(1, 5)], genres)
    plans = []

    def noted(df):
        if "until" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(patterns, "materialize", noted)
    found = {tuple(r.genres): r.customers for r in patterns.genre_journeys(shop, min_share=0.5).collect()}
    assert found == dict.fromkeys([("Drama", "Comedy"), ("Drama", "Crime"), ("Comedy", "Crime"), ("Drama", "Comedy", "Crime")], 3)
    # Rows of customers are never sent by journey, which would put a common one into one task.
    assert plans and not any(re.search(r"SortMergeJoin(\(skew=true\))? \[genres", plan) for plan in plans)


def test_stretches_equal_trying_all_cuts():
    rng = np.random.default_rng(4)

    def total(values, starts, strength):
        parts = np.split(values, starts[1:])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * strength * math.log(len(values)) * values.var()

    for i in range(60):
        values = np.concatenate([rng.poisson(level, rng.integers(1, 5)) for level in rng.choice([1, 4, 20], 3)])
        if i % 10 == 0:
            values[:] = 3
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(values)), k) for k in range(len(values)))
        best = min((round(total(values, (0, *cut), 0.4), 6), len(cut)) for cut in cuts)
        starts = patterns.level_stretches(values, 0.4)
        assert (round(total(values, starts, 0.4), 6), len(starts) - 1) == best


def test_demand_shifts_of_a_store(spark):
    per_day = [2] * 20 + [9] * 15 + [0] * 3 + [9]
    loans = [(d * 100 + i, 1, None, ts(1, 12) + dt.timedelta(days=d)) for d, n in enumerate(per_day) for i in range(n)]
    found = patterns.demand_shifts(_shop(spark, [*loans, (9999, 2, 5, ts(3))], COPIES), strength=1).orderBy("store_id", "first_day").collect()
    assert [tuple(r)[1:] for r in found if r.store_id == 0] == [(dt.date(2024, 1, 3), dt.date(2024, 1, 3), 1.0, None)]
    rows = [r for r in found if r.store_id == 1]
    assert rows[0][1:] == (dt.date(2024, 1, 1), dt.date(2024, 1, 20), 2.0, None)
    assert rows[1].first_day == dt.date(2024, 1, 21) and rows[1].change == rows[1].loans_per_day - 2


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_titles_equal_comparing_all(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("ABÉ ") for _ in range(rng.randint(0, 9))) for _ in range(150)]
    films = [(i, rng.choice([" ", ""]) + rng.choice([w, w.lower()])) for i, w in enumerate(words[:100], 1)]
    copies = [(i, i % 90 + 1, i % 3) for i in range(250)]
    typed = [*words[60:], " abé", None, words[0], words[0]]
    t = _shop(spark, [(1, 1, 1, ts(1))], copies, films=films)
    for most in (0, 1, 2):
        found = lookup.fuzzy_title_lookup(t, typed, store_id=1, max_edits=most).collect()
        want = set()
        for text in {x for x in typed if x is not None}:
            for film_id, title in films:
                n = sum(f == film_id and s == 1 for _, f, s in copies)
                edits = _edits(text.strip().upper(), title.strip().upper())
                if n and edits <= most:
                    want.add((text, film_id, title, edits, n))
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_pieces_of_titles_are_never_copied_to_every_task(spark):
    texts = spark.range(50).select(F.concat(F.lit("TITLE "), "id").alias("title"))
    found = lookup.similar_keys(texts.withColumnRenamed("title", "typed"), texts, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
