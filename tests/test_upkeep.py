"""What the upkeep jobs write, the film documents, and a report that follows single batches; rows are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog, refresh, upkeep
from marquee.sources.tables import RentalTables
from tables import money, tiny, ts


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return RentalTables.from_folder(spark, tiny(spark, str(tmp_path_factory.mktemp("shop"))))


def test_film_documents(spark, shop, scratch):
    found = {r.film_id: r for r in catalog.film_documents(shop, scratch).collect()}
    assert found[1].genres == ["Comédie", "Drama"] and [a.actor_id for a in found[1].actors] == [1, 2, 3]
    assert [tuple(s) for s in found[1].stock] == [(1, 1, 0), (2, 1, 1)]  # loan 5 still holds copy 1
    assert [tuple(s) for s in found[2].stock] == [(1, 1, 1), (2, 1, 0)]
    assert found[4].actors[0].last_name == "ROY" and found[3].actors == []
    lines = [json.loads(r.value) for r in spark.read.text(scratch).collect()]
    assert {d["film_id"]: len(d["stock"]) for d in lines} == {i: len(r.stock) for i, r in found.items()}


def test_erased_patrons_are_named_nowhere(spark, odd, scratch):
    t = RentalTables.from_folder(spark, odd)
    gone = upkeep.erase_patrons(t, keep_days=100, out_dir=scratch)
    assert gone.count() > 0
    for name in ("patron", "rental", "payment"):
        rows, old = spark.read.parquet(os.path.join(scratch, f"{name}.parquet")), t.table(name)
        assert rows.join(gone, "customer_id", "left_semi").isEmpty()
        if name == "patron":
            assert rows.exceptAll(old).isEmpty()
        else:
            named = old.join(gone, "customer_id", "left_semi").count()
            assert rows.count() == old.count() and gone.agg(F.sum(f"{name}_rows")).first()[0] == named
            assert rows.drop("customer_id").exceptAll(old.drop("customer_id")).isEmpty()


def test_loose_payments_are_written_with_their_loan(spark, odd, scratch):
    t = RentalTables.from_folder(spark, odd)
    found = upkeep.match_loose_payments(t, scratch)
    matched = found.where("matched_rental_id is not null").count()
    written, old = spark.read.parquet(scratch), t.payment.dropDuplicates(["payment_id"])
    assert matched and written.count() == old.count()
    assert old.where("rental_id is null").count() - written.where("rental_id is null").count() == matched


def test_report_follows_batches_in_any_order_and_repeated(spark, shop, scratch):
    want = {tuple(r) for r in refresh.report_refresh(shop, os.path.join(scratch, "whole")).collect()}
    target = os.path.join(scratch, "parts")
    for part in (2, 0, 2, 1):
        refresh.refresh_film_report(
            target, shop.rental.where(F.crc32(F.col("last_update").cast("string")) % 3 == part), shop.payment.where(F.col("payment_id") % 3 == part), shop.inventory
        )
    assert {tuple(r) for r in refresh.film_report(spark, target).collect()} == want
    batches = spark.read.parquet(target).where("kind = 'film'").groupBy("batch").count().collect()
    assert len(batches) == 3


def test_a_batch_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def arriving(rows, schema):
        def seen(row):
            read.add(1)
            return row

        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), schema)

    loan = "rental_id bigint, inventory_id bigint, last_update timestamp_ntz"
    payment = "payment_id bigint, rental_id bigint, amount decimal(5,2)"
    copies = spark.createDataFrame([(1, 10), (2, 20)], "inventory_id bigint, film_id bigint")
    # Loan 1 comes twice and moves to copy 2, loan 3 has no existing copy, loan 4 has no copy at all.
    loans = [(1, 1, ts(1)), (1, 1, ts(1)), (1, 2, ts(2)), (2, 1, ts(1)), (3, 9, ts(1)), (4, None, ts(1))]
    # Payment 2 comes twice, 3 has no amount, 4 no loan, and the loan of 5 is unknown.
    payments = [(1, 1, money("2.50")), (2, 2, money("1.00")), (2, 2, money("1.00")), (3, 2, None), (4, None, money("9.00")), (5, 7, money("9.00"))]
    want = {(10, 1, money("1.00")), (20, 1, money("2.50"))}
    for _ in range(2):
        read.value = 0
        refresh.refresh_film_report(scratch, arriving(loans, loan), arriving(payments, payment), copies)
        assert read.value == len(loans) + len(payments)
        assert {tuple(r) for r in refresh.film_report(spark, scratch).collect()} == want
    refresh.refresh_film_report(scratch, arriving([], loan), arriving([], payment), copies)
    assert {tuple(r) for r in refresh.film_report(spark, scratch).collect()} == want
