"""A report of loans and revenue per film that follows newly arrived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.calendar import wall_clock
from marquee.operators.versions import distinct_payments, latest_per_key
from marquee.plans.common import MONEY, report
from marquee.session import materialize
from marquee.sources.sinks import run_folder
from marquee.sources.tables import RentalTables

#: One table holds what is known of loans and payments and every correction of the report, so that a batch is one write.
_STORED = f"id bigint, ref bigint, at timestamp_ntz, loans bigint, amount {MONEY}, kind string, batch bigint"


def _stored(spark: SparkSession, target: str, kind: str, **columns: str) -> DataFrame:
    rows = spark.read.schema(_STORED).parquet(target).where(F.col("kind") == kind)
    return rows.select(*[F.col(old).alias(new) for new, old in columns.items()])


def film_report(spark: SparkSession, target: str) -> DataFrame:
    """The report at ``target`` as of its last batch: film_id, loans, revenue."""
    rows = _stored(spark, target, "film", film_id="id", loans="loans", revenue="amount", batch="batch")
    return latest_per_key(rows, "film_id", "batch").where("loans > 0").drop("batch")


def _earnings(loans: DataFrame, payments: DataFrame, copies: DataFrame, sign: int) -> DataFrame:
    """Per film, the loans among these and what they brought in, added or taken back."""
    current = latest_per_key(loans, "rental_id", "last_update").select("rental_id", "inventory_id")
    paid = distinct_payments(payments).groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    return current.join(copies, "inventory_id").join(paid, "rental_id", "left").select(
        "film_id", F.lit(sign).alias("loans"), (F.coalesce("paid", F.lit(0)) * sign).cast(MONEY).alias("amount")
    )


def refresh_film_report(target: str, rentals: DataFrame, payments: DataFrame, inventory: DataFrame) -> None:
    """Bring the report at ``target`` up to date with newly arrived loan and payment rows.

    Only loans named by the new rows are looked up among the stored ones. What
    they earned before is taken back from their films, what they earn now is added, and the
    films whose figures change get a new row. All of it is one append,
    so a stop leaves the report as it was. Rows may come in any order and again: a batch without news corrects nothing.
    """
    spark = rentals.sparkSession
    spark.createDataFrame([], _STORED).write.partitionBy("kind", "batch").mode("append").parquet(target)
    new_loans = materialize(rentals.select("rental_id", "inventory_id", "last_update").distinct())
    amount = F.col("amount").cast(MONEY).alias("amount")
    new_payments = materialize(payments.where("rental_id is not null").select("payment_id", "rental_id", amount).distinct())
    named = new_loans.select("rental_id").union(new_payments.select("rental_id")).distinct()
    loans = _stored(spark, target, "loan", rental_id="id", inventory_id="ref", last_update="at").join(named, "rental_id", "left_semi")
    paid = _stored(spark, target, "payment", payment_id="id", rental_id="ref", amount="amount").join(named, "rental_id", "left_semi")
    loans, paid = materialize(loans), materialize(paid)
    new_loans, new_payments = new_loans.exceptAll(loans), new_payments.join(paid, "payment_id", "left_anti")

    copies = inventory.select("inventory_id", "film_id")
    before = _earnings(loans, paid, copies, -1)
    after = _earnings(loans.unionByName(new_loans), paid.unionByName(new_payments), copies, 1)
    change = before.unionByName(after).groupBy("film_id").agg(F.sum("loans").alias("more"), F.sum("amount").alias("earned")).where("more != 0 or earned != 0")
    films = change.join(film_report(spark, target), "film_id", "left").select(
        F.col("film_id").alias("id"),
        (F.coalesce("loans", F.lit(0)) + F.col("more")).alias("loans"),
        (F.coalesce("revenue", F.lit(0)) + F.col("earned")).cast(MONEY).alias("amount"),
        F.lit("film").alias("kind"),
    )
    rows = films.unionByName(
        new_loans.select(F.col("rental_id").alias("id"), F.col("inventory_id").alias("ref"), F.col("last_update").alias("at"), F.lit("loan").alias("kind")),
        allowMissingColumns=True,
    ).unionByName(
        new_payments.select(F.col("payment_id").alias("id"), F.col("rental_id").alias("ref"), "amount", F.lit("payment").alias("kind")),
        allowMissingColumns=True,
    )
    # The number puts a film's corrections in order; loans and payments are looked up without it.
    last = _stored(spark, target, "film", batch="batch").agg(F.max("batch")).first()[0]
    rows.withColumn("batch", F.lit((last or 0) + 1)).write.partitionBy("kind", "batch").mode("append").parquet(target)


@report
def report_refresh(t: RentalTables, target: str | None = None, batch_unit: str = "quarter") -> DataFrame:
    """Loans and revenue per film, kept up to date over the rows in the order they arrived.

    Loan and payment rows come in batches by period of ``last_update``. A loan's newest row says whose
    film it counts for; its payments go with it. Loans of unknown copies don't count.
    """
    target = run_folder(t.spark, "report_refresh", target)
    arrived = t.rental.select("last_update").union(t.payment.select("last_update"))
    period = F.trunc(F.to_date("last_update"), batch_unit)
    starts = [str(row.start) for row in arrived.select(period.alias("start")).distinct().orderBy("start").collect()]
    for start, end in zip(starts, [*starts[1:], "9999-12-31"], strict=True):
        within = (F.col("last_update") >= wall_clock(start)) & (F.col("last_update") < wall_clock(end))
        refresh_film_report(target, t.rental.where(within), t.payment.where(within), t.inventory)
    if not starts:
        refresh_film_report(target, t.rental, t.payment, t.inventory)
    return film_report(t.spark, target)
