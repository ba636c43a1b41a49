"""The transfer plan pairs as many idle copies with short stores as each film allows."""

from collections import Counter

from pyspark.sql import functions as F
from marquee.plans import stock
from marquee.sources.tables import RentalTables


def test_transfer_plan_moves_as_many_copies_as_possible(spark):
    # Made-up shop: film 1 is idle in store 1 (three copies) and short in stores 2 and 3; film 2 is short, but has no idle copy.
    copies = [(10, 1, 1), (11, 1, 1), (12, 1, 1), (20, 1, 2), (30, 1, 3), (31, 1, 3), (40, 2, 1), (41, 2, 2), (50, 1, 4)]
    lent = [(1, 20, "2024-12-30", None), (2, 30, "2024-10-01", None), (3, 31, "2024-12-31", "2025-01-05"),
            (4, 40, "2024-12-31", None), (5, 41, "2024-12-20", "2024-12-22"), (6, 50, "2024-12-20", "2024-12-22"), (7, 10, "2024-11-01", "2024-11-02")]
    t = RentalTables.from_frames(spark, {
        "inventory": spark.createDataFrame(copies, "inventory_id long, film_id long, store_id long").withColumn("last_update", F.lit(None)),
        "rental": spark.createDataFrame(lent, "rental_id long, inventory_id long, rental_date string, return_date string").withColumns(
            {"customer_id": F.lit(1), "staff_id": F.lit(1), "last_update": F.lit("2025-01-06")}),
    })
    moves = stock.stock_transfer_plan(t).collect()
    assert len(moves) == 2 == len({m.inventory_id for m in moves})
    assert {m.inventory_id for m in moves} <= {10, 11, 12} and {m.from_store_id for m in moves} == {1}
    assert {(m.film_id, m.to_store_id) for m in moves} == {(1, 2), (1, 3)}


def test_transfer_plan_on_whole_tables(spark, sf001):
    moves = stock.stock_transfer_plan(spark, sf001).collect()
    assert moves and len({m.inventory_id for m in moves}) == len(moves)
    assert max(Counter((m.film_id, m.to_store_id) for m in moves).values()) == 1
    assert all(m.from_store_id != m.to_store_id for m in moves)
