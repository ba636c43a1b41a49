"""Properties: catalog reads equal folder reads, results do not depend on partitioning, pairs are symmetric."""

import pytest
from pyspark.sql import functions as F

from marquee.plans import cooccurrence, customers, stores
from marquee.sources.schemas import TABLE_NAMES
from marquee.sources.tables import RentalTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tables_read_through_a_catalog_namespace(spark, sf001):
    for name in TABLE_NAMES:
        spark.read.parquet(f"{sf001}/{name}.parquet").createOrReplaceGlobalTempView(name)
    by_catalog = RentalTables.from_catalog(spark, "global_temp")
    assert _rows(stores.store_revenue(by_catalog)) == _rows(stores.store_revenue(spark, sf001))


@pytest.mark.parametrize("report", [customers.rental_sessions, stores.peak_concurrent_loans, cooccurrence.actor_pairs])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, report):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(report(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_customer_pairs_are_symmetric(spark, sf001):
    pairs = cooccurrence.customer_pairs(spark, sf001, more_than=5).select(
        "customer_id_1", "customer_id_2", "films_in_common"
    )
    flipped = pairs.select(
        F.col("customer_id_2").alias("customer_id_1"), F.col("customer_id_1").alias("customer_id_2"), "films_in_common"
    )
    assert _rows(pairs) == _rows(flipped)


@pytest.mark.parametrize("report", [stores.hourly_rental_profile, stores.copies_on_loan_at, customers.overdue_rentals])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, report):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _rows(report(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = _rows(report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted


@pytest.mark.parametrize("width", [1000.0, 1.0, 0.01])
def test_exact_percentiles_do_not_depend_on_segments(spark, width):
    from marquee.operators.sequences import nearest_rank_percentiles

    df = spark.range(1, 201).selectExpr("id % 2 as k", "cast(id div 4 as double) as v")
    found = nearest_rank_percentiles(df, ["k"], "v", {"low": 1, "mid": 50, "top": 100}, width)
    values = {k: sorted(float(i // 4) for i in range(1, 201) if i % 2 == k) for k in (0, 1)}
    assert _rows(found) == sorted((k, 100, v[0], v[49], v[99]) for k, v in values.items())
