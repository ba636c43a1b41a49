"""Streamed counters with late and changed rows, over a restart and a replayed micro-batch; all rows are made up for the tests."""

import os
from collections import Counter
from decimal import Decimal

import pytest

from marquee.sources.schemas import SCHEMAS
from marquee.streaming import jobs
from tables import money, ts

COPIES = "inventory_id long, store_id long"
# (rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update), one list per arriving file
RENTALS = [
    [(1, ts(5, 10, 5), 10, 7, None, 1, ts(5, 11)), (2, ts(5, 10, 50), 10, 7, None, 1, ts(5, 11))],
    [(2, ts(5, 10, 50), 20, 7, ts(9), 1, ts(9)), (1, ts(5, 10, 5), 10, 7, None, 1, ts(5, 11)), (4, ts(8), 99, 7, None, 1, ts(8))],
    [(3, ts(5, 10, 30), 10, 8, None, 1, ts(156)), (2, ts(5, 10, 50), 10, 7, None, 1, ts(6))],
]


def _arrive(spark, folder: str, table: str, number: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(folder, str(number)))


def _replayed(checkpoint: str) -> None:
    """Forget that the last micro-batch was finished, as after a stop at its very end."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _run(spark, scratch: str, table: str, files: list[list[tuple]], start, *tables) -> str:
    """Run a job over one file, then over the others after a restart, then over its last micro-batch again."""
    landing, target, checkpoint = (os.path.join(scratch, name) for name in ("landing", "target", "checkpoint"))

    def run():
        jobs.run_available(start, jobs.read_stream(spark, os.path.join(landing, "*"), table), *tables, target, checkpoint)

    _arrive(spark, landing, table, 0, files[0])
    run()
    for number, rows in enumerate(files[1:], 1):
        _arrive(spark, landing, table, number, rows)
    run()
    _replayed(checkpoint)
    run()
    return target


def test_hourly_rentals_count_late_and_moved_loans(spark, scratch):
    copies = spark.createDataFrame([(10, 1), (20, 2)], COPIES)
    target = _run(spark, scratch, "rental", RENTALS, jobs.start_hourly_rentals, copies)
    assert {tuple(r) for r in jobs.rentals_by_hour(spark, target).collect()} == {(1, ts(5, 10), 2), (2, ts(5, 10), 1)}


def test_open_loans_and_current_rentals(spark, scratch):
    copies = spark.createDataFrame([(10, 1), (20, 2)], COPIES)
    target = _run(spark, os.path.join(scratch, "open"), "rental", RENTALS, jobs.start_open_loans, copies)
    assert {tuple(r) for r in jobs.open_loans_by_store(spark, target, copies).collect()} == {(1, 2), (2, 0)}
    target = _run(spark, os.path.join(scratch, "current"), "rental", RENTALS, jobs.start_rental_merge)
    assert {(r.rental_id, r.inventory_id) for r in jobs.current_rentals(spark, target).collect()} == {(1, 10), (2, 20), (3, 10), (4, 99)}


def test_overdue_alerts_are_raised_once_and_withdrawn(spark, scratch):
    copies = spark.createDataFrame([(10, 1), (20, 1)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(1, 3)], "film_id long, rental_duration int")
    returned = [(5, ts(1), 10, 7, None, 1, ts(1)), (6, ts(1), 20, 7, None, 1, ts(1))]
    files = [returned, [(7, ts(10), 20, 9, None, 1, ts(10))], [(5, ts(1), 10, 7, ts(3), 1, ts(3)), (6, ts(1), 20, 7, ts(11), 1, ts(11))]]
    target = _run(spark, scratch, "rental", files, jobs.start_overdue_alerts, copies, film)
    assert [tuple(r) for r in jobs.current_alerts(spark, target).collect()] == [(6, 7, ts(4), True)]


@pytest.mark.parametrize("late_day", [2, 300])
def test_store_revenue_counts_late_payments_on_their_day(spark, scratch, late_day):
    # (payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update)
    first = [(1, 7, 1, 1, money("2.99"), ts(1, 23), ts(1, 23)), (2, 7, 2, 1, None, ts(1), ts(1)), (5, 7, 3, 1, money("9.00"), ts(1), ts(1))]
    files = [first, first[:1] + [(3, 7, 1, 1, money("-1.00"), ts(1, 2), ts(late_day))], [(4, 7, 1, 1, money("4.00"), ts(2), ts(2))]]
    staff = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "staff_id long, store_id long")
    target = _run(spark, scratch, "payment", files, jobs.start_store_revenue, staff)
    found = Counter((r.store_id, r.day.day, r.revenue, r.payments) for r in jobs.revenue_by_day(spark, target).collect())
    assert found == Counter([(1, 1, Decimal("1.99"), 2), (1, 2, Decimal("4.00"), 1), (2, 1, Decimal("0.00"), 1)])
