"""Jobs on the whole set of records: finding the loans behind loose payments, and forgetting patrons who left."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import add_days, wall_clock
from marquee.operators.sequences import latest_before
from marquee.plans.common import loans, payments, report
from marquee.plans.patterns import HOUSE_ACCOUNT
from marquee.session import materialize
from marquee.sources.sinks import run_folder, write_table
from marquee.sources.tables import RentalTables


@report
def match_loose_payments(t: RentalTables, out_dir: str | None = None) -> DataFrame:
    """The loan behind each payment recorded without one: that of the customer's last visit until then.

    A customer visits to take a copy and to bring it back. Of several loans at one visit the
    greatest rental_id is taken. Payments of the house account or of nobody stay without a loan. All distinct
    payments are written to ``out_dir`` with the loans found; the result has one row per loose payment.
    """
    distinct = materialize(payments(t))
    loose = distinct.where("rental_id is null").select("payment_id", "customer_id", "payment_date")
    visits = loans(t).where(F.col("customer_id") != HOUSE_ACCOUNT).select(
        "customer_id", F.col("rental_id").alias("matched_rental_id"), F.explode(F.array("rental_date", "return_date")).alias("visit_time")
    )
    found = materialize(
        latest_before(
            loose.where(F.col("customer_id") != HOUSE_ACCOUNT), visits.where("visit_time is not null"),
            "customer_id", "payment_date", ["visit_time", "matched_rental_id"],
        ).select("payment_id", "matched_rental_id", "visit_time")
    )
    whole = distinct.join(found.select("payment_id", "matched_rental_id"), "payment_id", "left")
    whole = whole.withColumn("rental_id", F.coalesce("rental_id", "matched_rental_id")).select(*distinct.columns)
    write_table(whole, run_folder(t.spark, "match_loose_payments", out_dir))
    return loose.select("payment_id").join(found, "payment_id", "left")


@report
def erase_patrons(t: RentalTables, as_of: str = "2025-01-15 00:00:00", keep_days: int = 365, out_dir: str | None = None) -> DataFrame:
    """Remove patrons without any activity in the ``keep_days`` before ``as_of`` from all tables.

    Registering, renting, returning and paying count as activity, in every row that names the
    patron. Whoever still has a copy out stays. The patron table is written without the erased; loan and payment rows are
    all written, without a customer where they named one of them. Returns the erased patrons and how many rows named them.
    """
    lent, paid = t.rental.where("customer_id is not null"), t.payment.where("customer_id is not null")
    seen = (
        lent.select("customer_id", F.greatest("rental_date", "return_date").alias("at"), F.lit("rental").alias("kind"))
        .unionByName(paid.select("customer_id", F.col("payment_date").alias("at"), F.lit("payment").alias("kind")))
        .groupBy("customer_id")
        .agg(F.max("at").alias("seen"), *[F.count_if(F.col("kind") == kind).alias(f"{kind}_rows") for kind in ("rental", "payment")])
    )
    out = loans(t).where("return_date is null").select("customer_id")
    erased = materialize(
        t.patron.select("customer_id", "create_date")
        .join(seen, "customer_id", "left")
        .withColumn("last_activity", F.greatest("create_date", "seen"))
        .where(add_days("last_activity", keep_days) < wall_clock(as_of))
        .join(out, "customer_id", "left_anti")
        .select("customer_id", "last_activity", *[F.coalesce(f"{kind}_rows", F.lit(0)).alias(f"{kind}_rows") for kind in ("rental", "payment")])
    )
    folder = run_folder(t.spark, "erase_patrons", out_dir)
    write_table(t.patron.join(erased, "customer_id", "left_anti").select(*t.patron.columns), os.path.join(folder, "patron.parquet"))
    gone = erased.select("customer_id", F.lit(True).alias("_gone")).distinct()
    for name in ("rental", "payment"):
        rows = t.table(name)
        kept = rows.join(gone, "customer_id", "left").withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id")))
        write_table(kept.select(*rows.columns), os.path.join(folder, f"{name}.parquet"))
    return erased
