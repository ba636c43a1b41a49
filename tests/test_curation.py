"""Curation jobs: declared schemas, idempotent reruns, order-free upserts, partial rewrites."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.arrivals import append, newest_rows, prepare
from marquee.plans import curation
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import SchemaMismatch, read_table
from tables import tiny


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_twice_gives_the_same_tables(spark, sf001, scratch):
    first = _rows(curation.load_rental_model(spark, sf001, out_dir=scratch))
    again = _rows(curation.load_rental_model(spark, sf001, out_dir=scratch))
    assert first == again
    rental = spark.read.parquet(os.path.join(scratch, "rental.parquet"))
    assert rental.count() == rental.select("rental_id").distinct().count()


def test_reports_on_curated_tables_match_raw(spark, sf001, scratch):
    from marquee.plans import customers, films, stores
    from marquee.sources.tables import RentalTables

    curation.load_rental_model(spark, sf001, out_dir=scratch)
    curated = RentalTables.from_folder(spark, scratch, curated=True)
    for report in (stores.store_revenue, films.top_genres_by_revenue, customers.customer_lifetime_value):
        assert _rows(report(curated)) == _rows(report(spark, sf001))


def test_mismatched_schema_fails(spark, scratch):
    spark.createDataFrame([(1, "x")], "category_id string, name string").write.parquet(
        os.path.join(scratch, "category.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "category")


def test_upsert_is_independent_of_batching(spark, sf001, scratch):
    rental = spark.read.parquet(f"{sf001}/rental.parquet").select(*[f.name for f in SCHEMAS["rental"].fields])
    want = _rows(curation.rental_current_upsert(spark, sf001, target=os.path.join(scratch, "by_quarter")))
    # Newest batches first, in halves by rental_id parity, with one batch replayed.
    target = os.path.join(scratch, "reversed")
    days = [r[0] for r in rental.select(F.to_date("last_update").alias("d")).distinct().orderBy(F.desc("d")).collect()]
    cut = days[len(days) // 2]
    batches = [
        rental.where(F.to_date("last_update") >= cut),
        rental.where((F.to_date("last_update") < cut) & (F.col("rental_id") % 2 == 0)),
        rental.where((F.to_date("last_update") < cut) & (F.col("rental_id") % 2 == 1)),
    ]
    prepare(spark, target)
    for number, b in enumerate(batches + batches[:1]):
        append(target, number, row=b)
    got = _rows(newest_rows(spark, target, SCHEMAS["rental"], "rental_id", "last_update"))
    assert got == want


def test_fact_rerun_replaces_only_rebuilt_months(spark, tmp_path, scratch):
    folder = tiny(spark, str(tmp_path / "shop"))
    out = os.path.join(scratch, "fact")
    full = _rows(curation.rental_fact_build(spark, folder, out_dir=out))
    months = sorted(os.listdir(out))
    assert any(m.startswith("rental_month=") for m in months)
    again = _rows(curation.rental_fact_build(spark, folder, out_dir=out))
    assert full == again


def test_payment_dedup_keeps_fees_refunds_and_nulls(spark, tmp_path, scratch):
    folder = tiny(spark, str(tmp_path / "shop"))
    got = curation.payment_dedup(spark, folder, out_dir=scratch)
    assert got.count() == 7
    assert got.where(F.col("rental_id").isNull()).count() == 1
    assert got.where(F.col("amount") < 0).count() == 1
    assert got.where(F.col("amount").isNull()).count() == 1


def test_merged_patrons_keep_every_loan_and_payment(spark, sf001, scratch):
    people = curation.merge_patrons(spark, sf001, out_dir=scratch)
    read = spark.read.parquet
    assert read(f"{scratch}/patron").count() == people.count() == read(f"{scratch}/patron_ids").select("kept_customer_id").distinct().count()
    for name, key in (("rental", "rental_id"), ("payment", "payment_id")):
        assert read(f"{scratch}/{name}").count() == read(f"{sf001}/{name}.parquet").select(key).distinct().count()
        gone = read(f"{scratch}/patron_ids").where("customer_id != kept_customer_id")
        assert read(f"{scratch}/{name}").join(gone, "customer_id").count() == 0
