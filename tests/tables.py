"""Small rental tables built in tests, written as Parquet with the declared schemas."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from marquee.sources.schemas import SCHEMAS


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """Day ``day`` of January 2024 at the given time."""
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day - 1, hours=hour, minutes=minute)


def money(x: str) -> Decimal:
    return Decimal(x)


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every rental table (empty unless given) under ``folder`` and return it."""
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def tiny(spark, folder: str) -> str:
    """A two-store shop with dirty rows: repeats, late versions, an unknown copy, a null customer.

    All names and values are made up for the tests.
    """
    t0 = ts(1)
    city = [(1, "Aston", 10, "Norland", t0), (2, "Brill ", 20, "Southia", t0)]
    category = [(1, "Drama", t0), (2, "Comédie", t0), (3, "Western", t0), (4, "Silent", t0)]
    store = [
        (1, 1, "1 Main St", None, "North", 1, "111", "555-1", t0),
        (2, 2, "2 Side St", "", "South", 2, None, "+1 555-2", t0),
    ]
    staff = [
        (1, "ANN", "LEE", 1, "a@x", "ann", True, t0),
        (2, "BO", "KIM", 2, "b@x", "bo", True, t0),
        (3, "CY", "ROY", None, "c@x", "cy", True, t0),
    ]
    patron = [
        (1, 1, "HOUSE", "ACCOUNT", None, "-", None, "-", 1, None, "-", True, t0, t0),
        (2, 1, "DEE", "FOX", "dee@mail", "a", None, "d", 1, None, "p", True, t0, t0),
        (3, 2, "ELI", "GAO", "eli@mail", "a", None, "d", 2, None, "p", False, t0, t0),
        (4, 2, "FAY", "HO", " DEE@MAIL", "a", None, "d", 2, None, "p", True, t0, t0),
        (5, 1, "GUS", "IVY", None, "a", None, "d", 1, None, "p", True, t0, t0),
    ]
    actor = [(1, "ANA", "LEE", t0), (2, "ana ", "LEE", t0), (3, "BO", "KIM", t0), (4, "CY", "ROY", t0)]
    film = [
        (1, "ALPHA", "a tale of dogs", 2020, "en", None, 3, money("2.99"), 100, money("9.99"), "PG", ["Trailers"], t0),
        (2, "BRAVO", None, 2020, "en", None, 5, money("0.99"), 101, money("9.99"), "R", ["Trailers", "Trailers"], t0),
        (3, " alpha", "Dogs and cats", 2021, "en", None, 2, money("4.99"), None, money("9.99"), None, [], t0),
        (4, "DELTA", "cats", 2021, "en", None, 4, money("1.99"), 90, money("9.99"), "G", ["Commentaries"], t0),
    ]
    film_category = [(1, 1, t0), (1, 1, ts(2)), (1, 2, t0), (2, 1, t0), (3, 2, t0), (4, 3, t0)]
    film_actor = [(1, 1, t0), (2, 1, t0), (1, 2, t0), (2, 2, t0), (3, 1, t0), (3, 1, ts(3)), (4, 4, t0)]
    inventory = [(1, 1, 1, t0), (2, 1, 2, t0), (3, 2, 1, t0), (4, 3, 2, t0), (5, 4, 1, t0), (6, 2, 2, t0)]
    rental = [
        # (rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update)
        (1, ts(1, 10), 1, 2, None, 1, ts(1, 10)),
        (1, ts(1, 10), 1, 2, ts(3, 9), 1, ts(3, 9)),
        (1, ts(1, 10), 1, 2, ts(3, 9), 1, ts(3, 9)),
        (2, ts(1, 10, 20), 3, 2, ts(8, 12), 1, ts(8, 12)),
        (3, ts(1, 11), 5, 2, None, 1, ts(1, 11)),
        (4, ts(2, 9), 2, 3, ts(2, 8), 2, ts(2, 9)),
        (5, ts(4, 9), 1, 3, None, 2, ts(4, 9)),
        (6, ts(5, 9), 99, 4, ts(6, 9), 2, ts(6, 9)),
        (7, ts(5, 12), 4, None, ts(6, 12), 2, ts(6, 12)),
        (8, ts(6, 9), 6, 1, ts(7, 9), 3, ts(7, 9)),
        (9, ts(6, 9), 6, 3, None, 2, ts(6, 9)),
        (10, ts(7, 9), 1, 2, ts(9, 9), 1, ts(9, 9)),
        (11, ts(10, 9), 1, 2, ts(11, 9), 1, ts(11, 9)),
    ]
    payment = [
        # (payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update)
        (1, 2, 1, 1, money("2.99"), ts(1, 10), ts(1, 10)),
        (1, 2, 1, 1, money("2.99"), ts(1, 10), ts(1, 10)),
        (2, 2, 1, 2, money("0.99"), ts(1, 10), ts(1, 10)),
        (3, 3, 2, 4, money("-1.00"), ts(2, 9), ts(2, 9)),
        (4, 3, 2, None, money("1.50"), ts(2, 9), ts(2, 9)),
        (5, None, 3, 7, money("4.99"), ts(5, 12), ts(5, 12)),
        (6, 4, 2, 6, None, ts(5, 9), ts(5, 9)),
        (7, 2, 9, 10, money("2.99"), ts(7, 9), ts(7, 9)),
    ]
    return write_tables(
        spark,
        folder,
        {
            "city": city,
            "category": category,
            "store": store,
            "staff": staff,
            "patron": patron,
            "actor": actor,
            "film": film,
            "film_category": film_category,
            "film_actor": film_actor,
            "inventory": inventory,
            "rental": rental,
            "payment": payment,
        },
    )
