"""Approximate and sampled reports: sketches, sampling and similarity search.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
  whose registers merge map-side, so a film or month with many renters
  costs a fixed-size sketch, not a set of ids.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Samples are drawn by hashing the loan id with the seed, so a loan's fate
  does not depend on partitioning or task retries.
* Similar customers are found with MinHash signatures and banding: pairs
  meet only in a band bucket, and only candidates are scored exactly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import month_of
from marquee.operators.pairs import member_pairs
from marquee.operators.ranking import top_k
from marquee.plans.common import genre_links, loans_with_copy, report
from marquee.plans.stores import returned_loans
from marquee.session import materialize
from marquee.sources.tables import RentalTables

HOUSE_ACCOUNT = 1
# Relative standard deviation asked of HyperLogLog++; its error bound at 3 sigma stays under 5%.
DISTINCT_RSD = 0.01
#: A sketch takes about 13 KB, so these take about 50 MB.
SKETCHES_PER_TASK = 4096
#: So many films are hashed at once, 256 KB.
ITEMS_AT_ONCE = 32_768
#: So many buckets are compared by one task, about 40 MB.
BUCKETS_PER_TASK = 2_000_000
XXHASH_PRIMES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)


def _rows_with_copy(t: RentalTables) -> DataFrame:
    """Raw loan rows (every version) with a customer and an existing copy."""
    inv = t.inventory.select("inventory_id", "film_id", "store_id")
    return (
        t.rental.where(F.col("customer_id").isNotNull())
        .select("inventory_id", "customer_id", "rental_date")
        .join(inv, "inventory_id")
    )


def _sketched_apart(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt by ``key`` to enough tasks that the sketches of each fit into memory, if ``groups`` holds all keys.

    Otherwise every task that reads rows would hold a sketch for nearly every key.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(parts, groups.distinct().count() // SKETCHES_PER_TASK + 1), key)


@report
def approx_distinct_renters_per_film(t: RentalTables) -> DataFrame:
    """Estimated distinct customers per film (HyperLogLog++)."""
    return _sketched_apart(_rows_with_copy(t), t.inventory.select("film_id"), "film_id").groupBy("film_id").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("renters_estimate")
    )


@report
def approx_monthly_active_customers(t: RentalTables) -> DataFrame:
    """Estimated distinct customers per store and calendar month (HyperLogLog++)."""
    return _rows_with_copy(t).groupBy("store_id", month_of("rental_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers_estimate")
    )


@report
def approx_rental_duration_quantiles(t: RentalTables, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of hours out per genre, rank error 1/accuracy."""
    back = returned_loans(loans_with_copy(t, ["rental_date", "return_date"])).select("film_id", "hours_out")
    cat = t.category.select("category_id", F.col("name").alias("category"))
    per_genre = back.join(genre_links(t), "film_id").join(cat, "category_id")
    q = F.percentile_approx("hours_out", [0.5, 0.9], accuracy)
    return (
        per_genre.groupBy("category")
        .agg(F.count(F.lit(1)).alias("returned"), q.alias("_q"))
        .select("category", "returned", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
    )


@report
def heavy_hitter_films(t: RentalTables, k: int = 100) -> DataFrame:
    """The k most lent films with their loan counts.

    Counts come from one grouped aggregation with map-side partial counts:
    each task ships at most one row per film, so the exchange is bounded by
    the catalogue size, and the counts are exact (a zero-width bound).
    """
    counts = loans_with_copy(t, ["rental_id"]).groupBy("film_id").agg(F.count(F.lit(1)).alias("est_loans"))
    return top_k(counts, k, F.col("est_loans").desc(), F.col("film_id").asc())


def hash_uniform(key, seed: int) -> F.Column:
    """A number in [0, 1) fixed by ``key`` and ``seed``: the same on every run and layout."""
    h = F.xxhash64(key, F.lit(int(seed)))
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


@report
def sample_rentals_by_store(t: RentalTables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every loan independently with probability ``fraction``: the same share of every store."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    lent = loans_with_copy(t, ["rental_id", "rental_date"])
    return lent.where(hash_uniform(F.col("rental_id"), seed) < F.lit(fraction)).select(
        "rental_id", "store_id", "rental_date"
    )


def _hashed(items: np.ndarray, number: int) -> np.ndarray:
    """The items, hashes themselves, under hash function ``number``: its xxHash seeded with the item."""
    values = items + np.uint64(XXHASH_PRIMES[4] + 4)
    values ^= np.uint64(number * XXHASH_PRIMES[0] % (1 << 64))
    high = values >> np.uint64(41)
    values <<= np.uint64(23)
    values |= high
    values *= np.uint64(XXHASH_PRIMES[1])
    values += np.uint64(XXHASH_PRIMES[2])
    for shift, prime in ((33, 1), (29, 2)):
        values ^= np.right_shift(values, np.uint64(shift), out=high)
        values *= np.uint64(XXHASH_PRIMES[prime])
    values ^= np.right_shift(values, np.uint64(32), out=high)
    return values


def _buckets(bands: int, rows_per_band: int):
    """Per set and band a bucket: the same for two sets whose least hashes agree under all hash functions of the band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = batch.column("items")
            items = sets.flatten().to_numpy().view(np.uint64)
            sizes = sets.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            buckets = np.empty((bands, len(sizes)), dtype=np.uint64)
            # Few sets at a time, so that their hashes stay in the processor's cache.
            cuts = [0, *(np.flatnonzero(np.diff(ends // ITEMS_AT_ONCE)) + 1).tolist(), len(sizes)]
            for first, last in itertools.pairwise(cuts):
                start = ends[first] - sizes[first]
                some, begins = items[start : ends[last - 1]], ends[first:last] - sizes[first:last] - start
                for band in range(bands):
                    bucket = np.full(last - first, band, dtype=np.uint64)
                    for number in range(band * rows_per_band, (band + 1) * rows_per_band):
                        least = np.minimum.reduceat(_hashed(some, number).view(np.int64), begins)
                        bucket = _hashed(bucket ^ least.view(np.uint64), number)
                    buckets[band, first:last] = bucket
            for bucket in buckets:
                columns = [batch.column("customer_id"), pa.array(sizes, pa.int32()), pa.array(bucket.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["customer_id", "size", "bucket"])

    return run


def _dealt_buckets(bands: int, rows_per_band: int, parts: int):
    """The rows of ``_buckets`` as arrays, one row for each of ``parts``, to which buckets are dealt."""
    buckets = _buckets(bands, rows_per_band)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches(buckets(iter([batch])))
            part = (rows["bucket"].to_numpy().view(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts))
            order = np.argsort(part, kind="stable")
            offsets = pa.array(np.searchsorted(part[order], np.arange(parts + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(column.to_numpy()[order])) for column in rows.columns]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *lists], names=["part", *rows.column_names])

    return run


def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per set and bucket, for buckets that hold several sets; all sets of a bucket are in one task."""
    names = ["customer_id", "size", "bucket"]
    dealt = [[batch.column(name).flatten().to_numpy() for name in names] for batch in batches if batch.num_rows]
    if not dealt:
        return
    columns = [np.concatenate(column) for column in zip(*dealt, strict=True)]
    _, at, members = np.unique(columns[2], return_inverse=True, return_counts=True)
    kept = members[at] > 1
    yield pa.RecordBatch.from_arrays([pa.array(column[kept]) for column in columns], names=names)


def banding_for(threshold: float, margin: float = 0.1, miss: float = 0.001, max_bands: int = 128) -> tuple[int, int]:
    """(bands, rows per band) so that a pair with similarity ``threshold + margin`` is missed with chance <= ``miss``.

    A pair with similarity s meets in some band with chance 1 - (1 - s^r)^b.
    The most rows per band (fewest weak candidates) that needs at most
    ``max_bands`` bands is chosen.
    """
    s = min(1.0, threshold + margin)
    for rows in range(5, 0, -1):
        p = s**rows
        if p >= 1.0:
            return 1, rows
        bands = math.ceil(math.log(miss) / math.log(1.0 - p))
        if bands <= max_bands:
            return bands, rows
    return max_bands, 1


@report
def approx_customer_pair_similarity(
    t: RentalTables,
    threshold: float = 0.5,
    bands: int | None = None,
    rows_per_band: int | None = None,
    min_films: int = 5,
) -> DataFrame:
    """Pairs of customers whose film sets have Jaccard similarity at least ``threshold``.

    MinHash with b bands of r hashes each: a pair with similarity s becomes
    a candidate with chance 1 - (1 - s^r)^b. By default b and r are chosen so
    that pairs 0.1 above the threshold are missed with chance under 0.001
    (``banding_for``). Candidates are then scored exactly from the two film
    sets, so every returned similarity is the true one.
    """
    if bands is None or rows_per_band is None:
        bands, rows_per_band = banding_for(threshold)
    edges = (
        _rows_with_copy(t)
        .where(F.col("customer_id") != HOUSE_ACCOUNT)
        .select("customer_id", "film_id")
        .distinct()
    )
    sets = edges.groupBy("customer_id").agg(F.array_sort(F.collect_list("film_id")).alias("films"))
    sets = materialize(sets.where(F.size("films") >= max(min_films, 1)))
    items = sets.select("customer_id", F.transform("films", lambda film: F.xxhash64(film)).alias("items"))
    parts = sets.count() * bands // BUCKETS_PER_TASK + 1
    lists = "part int, customer_id array<bigint>, size array<int>, bucket array<bigint>"
    dealt = items.mapInArrow(_dealt_buckets(bands, rows_per_band, parts), lists).repartitionById(parts, "part")
    # Most buckets hold one customer; only the others are paired.
    buckets = materialize(dealt.select("customer_id", "size", "bucket").mapInArrow(_in_company, "customer_id bigint, size int, bucket bigint"))
    # Two sets are at most as similar as their sizes.
    alike = F.least("size_1", "size_2") / F.greatest("size_1", "size_2") >= F.lit(float(threshold))
    candidates = (
        member_pairs(buckets, "bucket", "customer_id", left_cols=["size"])
        .where(alike)
        .select(F.col("member_1").alias("customer_id_1"), F.col("member_2").alias("customer_id_2"))
        .distinct()
    )
    s1 = sets.select(F.col("customer_id").alias("customer_id_1"), F.col("films").alias("_a"))
    s2 = sets.select(F.col("customer_id").alias("customer_id_2"), F.col("films").alias("_b"))
    inter = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - inter
    scored = candidates.join(s1, "customer_id_1").join(s2, "customer_id_2").select(
        "customer_id_1", "customer_id_2", (inter.cast("double") / union.cast("double")).alias("jaccard_estimate")
    )
    return scored.where(F.col("jaccard_estimate") >= F.lit(float(threshold)))
