"""Declared schemas of the twelve raw rental tables.

Every table is read with its schema stated up front, never inferred, so a
changed export fails loudly at read time instead of producing wrong joins.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


ID = LongType()
TS = TimestampNTZType()
TEXT = StringType()

CITY = _schema(
    ("city_id", ID, False),
    ("city", TEXT, False),
    ("country_id", ID, False),
    ("country", TEXT, False),
    ("last_update", TS, False),
)

CATEGORY = _schema(
    ("category_id", ID, False),
    ("name", TEXT, False),
    ("last_update", TS, False),
)

STORE = _schema(
    ("store_id", ID, False),
    ("manager_staff_id", ID, False),
    ("address", TEXT, False),
    ("address2", TEXT, True),
    ("district", TEXT, False),
    ("city_id", ID, False),
    ("postal_code", TEXT, True),
    ("phone", TEXT, False),
    ("last_update", TS, False),
)

STAFF = _schema(
    ("staff_id", ID, False),
    ("first_name", TEXT, False),
    ("last_name", TEXT, False),
    ("store_id", ID, True),
    ("email", TEXT, False),
    ("username", TEXT, False),
    ("active", BooleanType(), False),
    ("last_update", TS, False),
)

PATRON = _schema(
    ("customer_id", ID, False),
    ("store_id", ID, False),
    ("first_name", TEXT, False),
    ("last_name", TEXT, False),
    ("email", TEXT, True),
    ("address", TEXT, False),
    ("address2", TEXT, True),
    ("district", TEXT, False),
    ("city_id", ID, False),
    ("postal_code", TEXT, True),
    ("phone", TEXT, False),
    ("active", BooleanType(), False),
    ("create_date", TS, False),
    ("last_update", TS, False),
)

ACTOR = _schema(
    ("actor_id", ID, False),
    ("first_name", TEXT, False),
    ("last_name", TEXT, False),
    ("last_update", TS, False),
)

FILM = _schema(
    ("film_id", ID, False),
    ("title", TEXT, False),
    ("description", TEXT, True),
    ("release_year", IntegerType(), False),
    ("language", TEXT, False),
    ("original_language", TEXT, True),
    ("rental_duration", IntegerType(), False),
    ("rental_rate", DecimalType(4, 2), False),
    ("length", IntegerType(), True),
    ("replacement_cost", DecimalType(5, 2), False),
    ("rating", TEXT, True),
    ("special_features", ArrayType(TEXT, True), False),
    ("last_update", TS, False),
)

FILM_CATEGORY = _schema(
    ("film_id", ID, False),
    ("category_id", ID, False),
    ("last_update", TS, False),
)

FILM_ACTOR = _schema(
    ("actor_id", ID, False),
    ("film_id", ID, False),
    ("last_update", TS, False),
)

INVENTORY = _schema(
    ("inventory_id", ID, False),
    ("film_id", ID, False),
    ("store_id", ID, False),
    ("last_update", TS, False),
)

RENTAL = _schema(
    ("rental_id", ID, False),
    ("rental_date", TS, False),
    ("inventory_id", ID, False),
    ("customer_id", ID, True),
    ("return_date", TS, True),
    ("staff_id", ID, False),
    ("last_update", TS, False),
)

PAYMENT = _schema(
    ("payment_id", ID, False),
    ("customer_id", ID, True),
    ("staff_id", ID, False),
    ("rental_id", ID, True),
    ("amount", DecimalType(5, 2), True),
    ("payment_date", TS, False),
    ("last_update", TS, False),
)

# Table name -> declared schema, in load order (dimensions first).
SCHEMAS: dict[str, StructType] = {
    "city": CITY,
    "category": CATEGORY,
    "store": STORE,
    "staff": STAFF,
    "patron": PATRON,
    "actor": ACTOR,
    "film": FILM,
    "film_category": FILM_CATEGORY,
    "film_actor": FILM_ACTOR,
    "inventory": INVENTORY,
    "rental": RENTAL,
    "payment": PAYMENT,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
