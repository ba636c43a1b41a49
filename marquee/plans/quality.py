"""Data-quality jobs: rule checks with quarantine, a referential audit, and a profile of every column.

Rule checks attach every failed rule to the failing row as a reason code;
passing rows go to a clean table and failing ones, with their reasons, to a
quarantine table, so clean plus quarantined always equals the input. Each
check is a left join against the key set of the referenced table, computed
once per table, so the cost is a few shuffles regardless of how many rules
are added.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.plans.common import loans, payments, report
from marquee.session import materialize
from marquee.sources.schemas import TABLE_NAMES
from marquee.sources.sinks import run_folder, write_table
from marquee.sources.tables import RentalTables


def _flag(df: DataFrame, keys: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add boolean ``name``: whether ``df[left]`` matches a value of ``keys[right]``."""
    found = keys.select(F.col(right).alias(left)).distinct().withColumn(name, F.lit(True))
    return df.join(found, left, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def _reasons(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in rules.items()])
    return df.withColumn("reasons", F.filter(codes, lambda c: c.isNotNull()))


def _split(df: DataFrame, key: str, data_cols: list[str], out: str) -> DataFrame:
    """Write clean rows and (row, reasons) quarantine rows; return (key, reason) failures."""
    df = materialize(df)
    clean = df.where(F.size("reasons") == 0).select(*data_cols)
    bad = df.where(F.size("reasons") > 0).select(*data_cols, "reasons")
    write_table(clean, os.path.join(out, "clean"))
    quarantine = write_table(bad, os.path.join(out, "quarantine"))
    return quarantine.select(key, F.explode("reasons").alias("reason"))


RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]
PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date", "last_update"]


@report
def validate_rentals(t: RentalTables, out_dir: str | None = None) -> DataFrame:
    """Check each loan's current row; write clean and quarantined loans; return (rental_id, reason)."""
    out = run_folder(t.spark, "validate_rentals", out_dir)
    df = loans(t)
    df = _flag(df, t.inventory, "inventory_id", "inventory_id", "_copy")
    df = _flag(df, t.patron, "customer_id", "customer_id", "_patron")
    df = _flag(df, t.staff, "staff_id", "staff_id", "_staff")
    df = _reasons(
        df,
        {
            "unknown_copy": ~F.col("_copy"),
            "null_customer": F.col("customer_id").isNull(),
            "unknown_customer": F.col("customer_id").isNotNull() & ~F.col("_patron"),
            "unknown_staff": ~F.col("_staff"),
            "return_before_rental": F.col("return_date") < F.col("rental_date"),
        },
    )
    return _split(df, "rental_id", RENTAL_COLUMNS, out)


@report
def validate_payments(t: RentalTables, out_dir: str | None = None) -> DataFrame:
    """Check each distinct payment; write clean and quarantined payments; return (payment_id, reason)."""
    out = run_folder(t.spark, "validate_payments", out_dir)
    df = payments(t)
    df = _flag(df, t.rental, "rental_id", "rental_id", "_rental")
    df = _flag(df, t.staff, "staff_id", "staff_id", "_staff")
    df = _flag(df, t.patron, "customer_id", "customer_id", "_patron")
    df = _reasons(
        df,
        {
            "null_amount": F.col("amount").isNull(),
            "unknown_rental": F.col("rental_id").isNotNull() & ~F.col("_rental"),
            "unknown_staff": ~F.col("_staff"),
            "unknown_customer": F.col("customer_id").isNotNull() & ~F.col("_patron"),
            "null_customer": F.col("customer_id").isNull(),
        },
    )
    return _split(df, "payment_id", PAYMENT_COLUMNS, out)


# Every reference of the rental model as (child table, column, parent table, parent key).
REFERENCES = [
    ("store", "city_id", "city", "city_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("staff", "store_id", "store", "store_id"),
    ("patron", "store_id", "store", "store_id"),
    ("patron", "city_id", "city", "city_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "patron", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "patron", "customer_id"),
    ("payment", "staff_id", "staff", "staff_id"),
]


@report
def referential_integrity_audit(t: RentalTables) -> DataFrame:
    """Per reference 'child.column->parent': raw rows checked and rows pointing at no parent row.

    Child rows are first counted per referenced value, so each join moves
    one row per distinct value rather than one per raw row.
    """
    parts = []
    for child, col, parent, key in REFERENCES:
        values = (
            t.table(child).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        )
        keys = t.table(parent).select(F.col(key).alias("_v")).distinct().withColumn("_found", F.lit(True))
        parts.append(
            values.join(keys, "_v", "left").agg(
                F.lit(f"{child}.{col}->{parent}").alias("reference"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_checked"),
                F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(
                    "orphan_rows"
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@report
def table_profile(t: RentalTables) -> DataFrame:
    """Per column of each raw table: rows, nulls, blank texts and distinct non-null values, all counted exactly.

    Each column is counted on its own, so a task holds the different values
    of one column at a time and not those of all columns of its rows.
    """
    parts = []
    for name in TABLE_NAMES:
        df, columns = t.table(name), []
        for field in df.schema.fields:
            values = df.groupBy(F.col(field.name).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
            blank = F.col("_v").rlike(r"^\s*$") if field.dataType == StringType() else F.lit(False)
            counts = {"rows": F.lit(True), "nulls": F.col("_v").isNull(), "blanks": blank}
            columns.append(
                values.agg(
                    *[F.coalesce(F.sum(F.when(rows, F.col("_n"))), F.lit(0)).cast("bigint").alias(c) for c, rows in counts.items()],
                    F.count("_v").alias("distinct_values"),
                ).select(F.lit(name).alias("table_name"), F.lit(field.name.lower()).alias("column_name"), *counts, "distinct_values")
            )
        parts.append(functools.reduce(DataFrame.unionByName, columns))
    return functools.reduce(DataFrame.unionByName, parts)
