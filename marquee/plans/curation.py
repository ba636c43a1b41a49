"""Curation jobs: load the raw export into clean tables, deduplicate, merge and build the loan fact.

All of these write Parquet tables and return a DataFrame read back from
what was written, so the result is what a downstream reader sees.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import micros_between, wall_clock
from marquee.functions.keys import email_key
from marquee.operators.arrivals import append, newest_rows, prepare
from marquee.operators.versions import latest_per_key
from marquee.plans.common import MONEY, loan_payments, loans, payments, report
from marquee.session import materialize
from marquee.sources.schemas import SCHEMAS, TABLE_NAMES
from marquee.sources.sinks import run_folder, write_table
from marquee.sources.tables import RentalTables


def curate(name: str, raw: DataFrame) -> DataFrame:
    """The curated form of a raw table: repeats removed, superseded loan rows dropped."""
    if name == "rental":
        return latest_per_key(raw, "rental_id", "last_update")
    if name == "payment":
        return raw.dropDuplicates(["payment_id"])
    if name == "film_category":
        return latest_per_key(raw, ["film_id", "category_id"], "last_update")
    if name == "film_actor":
        return latest_per_key(raw, ["actor_id", "film_id"], "last_update")
    return raw.distinct()


@report
def load_rental_model(t: RentalTables, out_dir: str | None = None) -> DataFrame:
    """Read the twelve raw tables with their declared schemas and write curated copies.

    A table whose stored types differ from the declaration fails the job
    before anything is written. Each curated table replaces the previous
    one at ``<out_dir>/<name>.parquet``, so ``RentalTables.from_folder(spark,
    out_dir, curated=True)`` reads them back and reports skip their own
    deduplication. Returns per table the raw and written row counts.
    """
    spark = t.spark
    out = run_folder(spark, "rental_model", out_dir)
    raws = {name: t.table(name) for name in TABLE_NAMES}
    rows = []
    for name in TABLE_NAMES:
        raw = raws[name]
        written = write_table(curate(name, raw), os.path.join(out, f"{name}.parquet"))
        rows.append((name, raw.count(), written.count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


@report
def merge_patrons(t: RentalTables, out_dir: str | None = None) -> DataFrame:
    """Fold patron records that share a mailbox into one person, who keeps the smallest customer_id.

    Writes ``patron`` (one row per person, with the details of the newest
    record), ``patron_ids`` (every old id with the kept one), and ``rental``
    and ``payment`` (current loans and distinct payments under the kept id).
    Returns per person the number of records and loans, and the money paid.
    """
    out = run_folder(t.spark, "merge_patrons", out_dir)
    mailbox = F.when(email_key("email") != "", email_key("email"))
    person = F.struct(mailbox.alias("mailbox"), F.when(mailbox.isNull(), F.col("customer_id")).alias("alone"))
    records = t.patron.withColumn("_person", person)
    details = [c for c in t.patron.columns if c not in ("customer_id", "create_date")]
    people = materialize(
        records.groupBy("_person").agg(
            F.min("customer_id").alias("_kept"),
            F.count(F.lit(1)).alias("records"),
            F.min("create_date").alias("first_registered"),
            F.max(F.struct("create_date", "customer_id", *details)).alias("_newest"),
        )
    )
    patron = people.select(F.col("_kept").alias("customer_id"), "_newest.create_date", *[f"_newest.{c}" for c in details])
    write_table(patron.select(*t.patron.columns), os.path.join(out, "patron"))
    ids = records.select("customer_id", "_person").join(people.select("_person", "_kept"), "_person")
    ids = write_table(ids.select("customer_id", F.col("_kept").alias("kept_customer_id")), os.path.join(out, "patron_ids"))

    moved = ids.where("customer_id != kept_customer_id")

    def carried(df: DataFrame, name: str) -> DataFrame:
        owner = F.coalesce("kept_customer_id", "customer_id").alias("customer_id")
        columns = [owner if c == "customer_id" else F.col(c) for c in df.columns]
        return write_table(df.join(moved, "customer_id", "left").select(*columns), os.path.join(out, name))

    lent = carried(loans(t), "rental").groupBy("customer_id").agg(F.count(F.lit(1)).alias("loans"))
    paid = carried(payments(t), "payment").groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("paid"))
    return (
        people.select(
            F.col("_kept").alias("customer_id"),
            "records",
            *[f"_newest.{c}" for c in ("first_name", "last_name", "store_id", "active")],
            "first_registered",
        )
        .join(lent, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .withColumns({"loans": F.coalesce("loans", F.lit(0)), "paid": F.coalesce("paid", F.lit(0)).cast(MONEY)})
    )


@report
def payment_dedup(t: RentalTables, out_dir: str | None = None) -> DataFrame:
    """Write each payment once (repeated rows removed; fees, refunds and null amounts kept)."""
    out = run_folder(t.spark, "payment_dedup", out_dir)
    cols = [f.name for f in SCHEMAS["payment"].fields]
    return write_table(t.payment.dropDuplicates(["payment_id"]).select(*cols), out)


RENTAL_COLUMNS = [f.name for f in SCHEMAS["rental"].fields]


@report
def rental_current_upsert(t: RentalTables, target: str | None = None, batch_unit: str = "quarter") -> DataFrame:
    """Merge the loan rows, in arrival batches by ``last_update`` period, into a current-loan table.

    The table keeps what every batch brought, and a loan's newest row holds, so late or
    repeated rows never undo a newer state. Returns the loans' state after the last batch.
    """
    spark = t.spark
    target = run_folder(spark, "rental_current", target)
    rows = t.rental.select(*RENTAL_COLUMNS)
    # Whole periods as text bounds: the scan then skips row groups outside a batch's range.
    period = F.trunc(F.to_date("last_update"), batch_unit)
    starts = [str(r[0]) for r in rows.select(period.alias("start")).distinct().orderBy("start").collect()]
    prepare(spark, target)
    for number, (start, end) in enumerate(zip(starts, [*starts[1:], None], strict=True)):
        batch = rows.where(F.col("last_update") >= wall_clock(start))
        if end:
            batch = batch.where(F.col("last_update") < wall_clock(end))
        append(target, number, row=latest_per_key(batch, "rental_id", "last_update"))
    return newest_rows(spark, target, SCHEMAS["rental"], "rental_id", "last_update")


@report
def rental_fact_build(t: RentalTables, out_dir: str | None = None) -> DataFrame:
    """One wide row per loan with its copy, film, store and amount paid, written by rental month.

    A rerun replaces only the months it rebuilds (dynamic partition
    overwrite).
    """
    out = run_folder(t.spark, "rental_fact", out_dir)
    inv = t.inventory.select("inventory_id", "film_id", "store_id")
    film = t.film.select("film_id", "title")
    paid = loan_payments(t).select("rental_id", F.col("paid").alias("amount_paid"))
    days = F.floor(micros_between(F.col("rental_date"), F.col("return_date")) / F.lit(86_400_000_000))
    fact = (
        loans(t)
        .join(inv, "inventory_id", "left")
        .join(film, "film_id", "left")
        .join(paid, "rental_id", "left")
        .select(
            "rental_id",
            "rental_date",
            "return_date",
            "customer_id",
            "staff_id",
            "inventory_id",
            "film_id",
            "store_id",
            "title",
            F.col("amount_paid").cast(MONEY).alias("amount_paid"),
            days.cast("bigint").alias("days_out"),
            F.trunc(F.to_date("rental_date"), "month").alias("rental_month"),
        )
    )
    written = write_table(fact.hint("rebalance", "rental_month"), out, partition_by=["rental_month"], dynamic=True)
    return written.select(*fact.columns)
