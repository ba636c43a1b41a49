"""Streaming jobs: current-loan merge, payment dedup, revenue and loan counters, overdue alerts.

Each micro-batch is appended to a plain Parquet table together with the
corrections it makes to the job's figures (see ``marquee.operators.arrivals``). Spark replays a
micro-batch after a failure with the same number and rows; the replay only
repeats what is stored, so every row counts once, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.calendar import hour_of, wall_clock
from marquee.operators.arrivals import append, follow, followed, newest_rows, prepare, stored
from marquee.operators.versions import latest_per_key
from marquee.session import materialize
from marquee.sources.schemas import SCHEMAS

MONEY = "decimal(15,2)"
RENTAL_COLUMNS = [f.name for f in SCHEMAS["rental"].fields]
PAYMENT_COLUMNS = [f.name for f in SCHEMAS["payment"].fields]


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Rows of ``table`` arriving as Parquet files in ``folder``, read with the declared schema.

    Files are taken oldest first, ``files_per_batch`` per micro-batch.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_available(start: Callable[..., StreamingQuery], *args, **kwargs) -> None:
    """Start a job on everything that has arrived, wait until it is processed, and stop."""
    query = start(*args, trigger={"availableNow": True}, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str):
    w = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w


# Current loan per rental_id ---------------------------------------------------------------


def start_rental_merge(rentals: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep up in ``target`` with each loan's newest row (greatest last_update) from the loan stream."""
    prepare(rentals.sparkSession, target)

    def merge(batch: DataFrame, number: int) -> None:
        append(target, number, row=latest_per_key(batch, "rental_id", "last_update"))

    return _writer(rentals, checkpoint, trigger, "rental_merge").foreachBatch(merge).start()


def current_rentals(spark: SparkSession, target: str) -> DataFrame:
    """Each loan's newest row received so far."""
    return newest_rows(spark, target, SCHEMAS["rental"], "rental_id", "last_update")


# Payments passed on once ---------------------------------------------------------------------


def start_payment_dedup(payments: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each payment_id once, at its first arrival, to the Parquet table ``sink``.

    Seen payment ids are kept in the state store with no expiry, so a copy
    is dropped however late it comes; the file sink's commit log makes the
    appends exactly-once across restarts.
    """
    unique = payments.dropDuplicates(["payment_id"])
    return (
        _writer(unique, checkpoint, trigger, "payment_dedup")
        .format("parquet")
        .option("path", sink)
        .outputMode("append")
        .start()
    )


# Daily revenue per store -------------------------------------------------------------------------


def start_store_revenue(
    payments: DataFrame, staff: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Daily revenue and payment count per store, by payment_date, kept in ``target``.

    A payment counts once per payment_id, on its own day and however late it
    arrives, for the store of the employee who took it. Days are calendar dates of the
    zone-less payment_date, so no time zone moves a payment to another day.
    """
    assign = staff.where(F.col("store_id").isNotNull()).select("staff_id", "store_id")
    prepare(payments.sparkSession, target)

    def taken(rows: DataFrame) -> DataFrame:
        return rows.join(assign, "staff_id").select(
            "store_id",
            F.to_date("payment_date").alias("day"),
            F.coalesce("amount", F.lit(0)).cast(MONEY).alias("revenue"),
            F.lit(1).cast("bigint").alias("payments"),
        )

    def apply(batch: DataFrame, number: int) -> None:
        rows = batch.select("payment_id", "staff_id", "payment_date", "amount", "last_update")
        follow(rows, number, target, "payment_id", "last_update", ["store_id", "day"], taken)

    return _writer(payments, checkpoint, trigger, "store_revenue").foreachBatch(apply).start()


def revenue_by_day(spark: SparkSession, target: str) -> DataFrame:
    """Revenue and payments per store and day as of the last micro-batch."""
    schema = f"store_id bigint, day date, revenue {MONEY}, payments bigint"
    return followed(spark, target, schema, ["store_id", "day"]).where("payments > 0")


# Loans per store and hour ---------------------------------------------------------------------------


def start_hourly_rentals(
    rentals: DataFrame, inventory: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Loans per store and one-hour window of rental_date, kept in ``target``.

    Every loan counts once, however late its first row arrives. If a newer
    row names another copy or time, the loan moves to that store and hour. Hours are wall-clock hours of the
    zone-less rental_date.
    """
    copies = inventory.select("inventory_id", "store_id")
    prepare(rentals.sparkSession, target)

    def started(rows: DataFrame) -> DataFrame:
        return rows.join(copies, "inventory_id").select(
            "store_id", hour_of("rental_date").alias("window_start"), F.lit(1).cast("bigint").alias("loans")
        )

    def apply(batch: DataFrame, number: int) -> None:
        rows = batch.select("rental_id", "inventory_id", "rental_date", "last_update")
        follow(rows, number, target, "rental_id", "last_update", ["store_id", "window_start"], started)

    return _writer(rentals, checkpoint, trigger, "hourly_rentals").foreachBatch(apply).start()


def rentals_by_hour(spark: SparkSession, target: str) -> DataFrame:
    """Loans per store and hour as of the last micro-batch."""
    schema = "store_id bigint, window_start timestamp_ntz, loans bigint"
    return followed(spark, target, schema, ["store_id", "window_start"]).where("loans > 0")


# Open loans per store -------------------------------------------------------------------------------


def start_open_loans(
    rentals: DataFrame, inventory: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running number of open loans per store, kept in ``target``; a loan is open while its newest row has no return_date."""
    copies = inventory.select("inventory_id", "store_id")
    prepare(rentals.sparkSession, target)

    def still_out(rows: DataFrame) -> DataFrame:
        return rows.where("return_date is null").join(copies, "inventory_id").select(
            "store_id", F.lit(1).cast("bigint").alias("open_loans")
        )

    def apply(batch: DataFrame, number: int) -> None:
        rows = batch.select("rental_id", "inventory_id", "return_date", "last_update")
        follow(rows, number, target, "rental_id", "last_update", ["store_id"], still_out)

    return _writer(rentals, checkpoint, trigger, "open_loans").foreachBatch(apply).start()


def open_loans_by_store(spark: SparkSession, target: str, inventory: DataFrame) -> DataFrame:
    """Open loans per store holding copies, 0 for stores with none open."""
    counts = followed(spark, target, "store_id bigint, open_loans bigint", ["store_id"])
    return inventory.select("store_id").distinct().join(counts, "store_id", "left").select(
        "store_id", F.coalesce("open_loans", F.lit(0)).cast("bigint").alias("open_loans")
    )


# Overdue alerts ----------------------------------------------------------------------------------------

_ALERT = "rental_id bigint, customer_id bigint, due_date timestamp_ntz, returned_late boolean, alert boolean"
_DUE_LOAN = "rental_id bigint, customer_id bigint, due_date timestamp_ntz, return_date timestamp_ntz, last_update timestamp_ntz"


def _verdicts(loans: DataFrame, now) -> DataFrame:
    """Whether each loan is overdue at stream time ``now``; loans of unknown copies or films have no due date and never are."""
    late = F.col("return_date").isNull() | (F.col("return_date") > F.col("due_date"))
    overdue = F.coalesce((F.col("due_date") < wall_clock(now)) & late, F.lit(False))
    return loans.select("rental_id", "customer_id", "due_date", F.col("return_date").isNotNull().alias("returned_late"), overdue.alias("alert"))


def start_overdue_alerts(
    rentals: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """One alert per loan that passes its due time while out (or is returned after it), kept in ``target``.

    Stream time is the newest last_update received. A micro-batch judges the
    loans it brings a newer row for, and the stored loans not back in time whose due date
    stream time has just passed. The newest verdict on a loan holds, so a
    return that was on time withdraws an earlier alert.
    """
    spark = rentals.sparkSession
    days = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_duration"), "film_id")
    prepare(spark, target)

    def apply(batch: DataFrame, number: int) -> None:
        due = F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration"))
        incoming = materialize(
            latest_per_key(batch, "rental_id", "last_update")
            .join(days, "inventory_id", "left")
            .select("rental_id", "customer_id", due.alias("due_date"), "return_date", "last_update")
        )
        known = stored(spark, target, "row", _DUE_LOAN, number).drop("batch")
        before = known.agg(F.max("last_update")).first()[0]
        now = max((x for x in (before, incoming.agg(F.max("last_update")).first()[0]) if x is not None), default=None)
        if now is None:
            return
        changed = incoming
        if before is not None:
            # The stored rows are dealt out once for both kinds of loans to judge.
            both = known.withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
            both = both.withColumn("_new", F.max("_new").over(Window.partitionBy("rental_id")))
            late = F.col("return_date").isNull() | (F.col("return_date") > F.col("due_date"))
            passes = late & (F.col("due_date") >= wall_clock(before)) & (F.col("due_date") < wall_clock(now))
            changed = latest_per_key(both, "rental_id", "last_update").where(F.col("_new") | passes).drop("_new")
        append(target, number, row=incoming, alert=_verdicts(changed, now))

    return _writer(rentals, checkpoint, trigger, "overdue_alerts").foreachBatch(apply).start()


def current_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The loans that are overdue by their newest verdict."""
    verdicts = latest_per_key(stored(spark, target, "alert", _ALERT), "rental_id", "batch")
    return verdicts.where("alert").select("rental_id", "customer_id", "due_date", "returned_late")
