"""Approximate reports stay within their stated error of the exact answers."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import oracle
from marquee.plans import approx

LOAN_ROWS = """SELECT r.customer_id, i.film_id, i.store_id, r.rental_date FROM rental r JOIN inventory i USING (inventory_id)
WHERE r.customer_id IS NOT NULL"""


def _within(est: dict, exact: dict, share_tight: float = 0.95):
    assert set(est) == set(exact)
    tight = 0
    for k, v in exact.items():
        err = abs(est[k] - v)
        assert err <= max(2, 0.15 * v), (k, est[k], v)
        tight += err <= max(2, 0.05 * v)
    assert tight >= share_tight * len(exact)


def test_distinct_renters_per_film(spark, sf001):
    con = oracle.duck(sf001)
    exact = dict(con.execute(f"SELECT film_id, count(DISTINCT customer_id) FROM ({LOAN_ROWS}) GROUP BY 1").fetchall())
    est = {r.film_id: r.renters_estimate for r in approx.approx_distinct_renters_per_film(spark, sf001).collect()}
    _within(est, exact)


def test_monthly_active_customers(spark, sf001):
    con = oracle.duck(sf001)
    exact = {
        (s, m.isoformat()): n
        for s, m, n in con.execute(
            f"SELECT store_id, CAST(date_trunc('month', rental_date) AS DATE), count(DISTINCT customer_id) FROM ({LOAN_ROWS}) GROUP BY 1, 2"
        ).fetchall()
    }
    est = {
        (r.store_id, r.month.isoformat()): r.customers_estimate
        for r in approx.approx_monthly_active_customers(spark, sf001).collect()
    }
    _within(est, exact)


def test_duration_quantiles_rank_error(spark, sf001):
    con = oracle.duck(sf001)
    values = con.execute(
        """WITH l AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
        SELECT c.name, datediff('microsecond', l.rental_date, l.return_date) / 3600000000.0
        FROM l JOIN inventory i USING (inventory_id) JOIN (SELECT DISTINCT film_id, category_id FROM film_category) k ON k.film_id = i.film_id
        JOIN category c ON c.category_id = k.category_id WHERE l.return_date >= l.rental_date"""
    ).fetchall()
    by = {}
    for name, v in values:
        by.setdefault(name, []).append(v)
    for r in approx.approx_rental_duration_quantiles(spark, sf001).collect():
        vals = sorted(by[r.category])
        n = len(vals)
        assert r.returned == n
        for p, got in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = sum(1 for v in vals if v < got) + 1
            hi = sum(1 for v in vals if v <= got)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf001):
    con = oracle.duck(sf001)
    exact = dict(
        con.execute(
            """WITH l AS (SELECT DISTINCT r.rental_id, i.film_id FROM rental r JOIN inventory i USING (inventory_id))
            SELECT film_id, count(*) FROM l GROUP BY 1"""
        ).fetchall()
    )
    total = sum(exact.values())
    got = {r.film_id: r.est_loans for r in approx.heavy_hitter_films(spark, sf001, k=20).collect()}
    assert len(got) <= 20
    for f, est in got.items():
        assert exact[f] <= est <= exact[f] + 0.001 * total
    kth = sorted(exact.values(), reverse=True)[19]
    for f, c in exact.items():
        if c > kth + 0.002 * total:
            assert f in got


def test_sample_is_stratified_and_repeatable(spark, sf001):
    con = oracle.duck(sf001)
    per_store = dict(
        con.execute(
            """WITH l AS (SELECT DISTINCT r.rental_id, i.store_id FROM rental r JOIN inventory i USING (inventory_id))
            SELECT store_id, count(*) FROM l GROUP BY 1"""
        ).fetchall()
    )
    frac = 0.05
    a = approx.sample_rentals_by_store(spark, sf001, fraction=frac, seed=3)
    got = dict((r.store_id, r.n) for r in a.groupBy("store_id").count().withColumnRenamed("count", "n").collect())
    for s, n in per_store.items():
        bound = 4 * math.sqrt(n * frac * (1 - frac)) + 1
        assert abs(got.get(s, 0) - n * frac) <= bound
    again = approx.sample_rentals_by_store(spark, sf001, fraction=frac, seed=3)
    assert sorted(r.rental_id for r in a.collect()) == sorted(r.rental_id for r in again.collect())


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_pair_similarity_recall_and_precision(spark, sf001, threshold):
    con = oracle.duck(sf001)
    sets = {}
    for c, f in con.execute(
        "SELECT DISTINCT r.customer_id, i.film_id FROM rental r JOIN inventory i USING (inventory_id) WHERE r.customer_id IS NOT NULL AND r.customer_id <> 1"
    ).fetchall():
        sets.setdefault(c, set()).add(f)
    sets = {c: s for c, s in sets.items() if len(s) >= 5}
    ids = sorted(sets)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            inter = len(sets[a] & sets[b])
            if inter:
                truth[(a, b)] = inter / len(sets[a] | sets[b])
    got = {
        (r.customer_id_1, r.customer_id_2): r.jaccard_estimate
        for r in approx.approx_customer_pair_similarity(spark, sf001, threshold=threshold).collect()
    }
    for pair, est in got.items():
        assert truth[pair] >= threshold - 0.1
        assert abs(est - truth[pair]) <= 0.1
    strong = [p for p, j in truth.items() if j >= threshold + 0.1]
    if strong:
        assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_sketches_of_many_films_are_dealt_to_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(approx, "SKETCHES_PER_TASK", 10, raising=False)
    found = approx.approx_distinct_renters_per_film(spark, sf001)
    films = spark.read.parquet(f"{sf001}/inventory.parquet").select("film_id").distinct().count()
    assert found.rdd.getNumPartitions() == films // 10 + 1 > 8


def test_buckets_agree_where_the_least_hashes_of_a_band_do(spark):
    sets = [(1, [3, 5, 8, 9]), (2, [3, 5, 8, 9]), (3, [3, 5, 8, 10]), (4, [7])]
    df = spark.createDataFrame(sets, "customer_id long, films array<long>")
    number = F.explode(F.sequence(F.lit(0), F.lit(39))).alias("number")
    hashes = df.select("customer_id", F.explode("films").alias("film"), number)
    rows = hashes.groupBy("customer_id", "number").agg(F.min(F.xxhash64("film", "number")).alias("least")).collect()
    least = {(r.customer_id, r.number): r.least for r in rows}
    items = df.select("customer_id", F.transform("films", lambda x: F.xxhash64(x)).alias("items")).toArrow()
    found = pa.Table.from_batches(approx._buckets(20, 2)(iter(items.combine_chunks().to_batches()))).to_pylist()
    buckets = {c: [r["bucket"] for r in found if r["customer_id"] == c] for c, _ in sets}
    assert buckets[1] == buckets[2]
    for a, b in [(1, 3), (1, 4), (3, 4)]:
        same = [all(least[a, n] == least[b, n] for n in (2 * i, 2 * i + 1)) for i in range(20)]
        assert [x == y for x, y in zip(buckets[a], buckets[b], strict=True)] == same
    assert any(x == y for x, y in zip(buckets[1], buckets[3], strict=True))


def test_buckets_are_sent_as_one_row_per_part():
    sets = pa.RecordBatch.from_pydict({"customer_id": [1, 2, 3], "items": [[3, 5, 8], [3, 5, 8], [7]]})
    dealt = list(approx._dealt_buckets(20, 2, 100)(iter([sets])))
    assert sum(batch.num_rows for batch in dealt) == 100
    rows = [row for batch in approx._in_company(iter(dealt)) for row in batch.to_pylist()]
    assert len(rows) == 40 and {(r["customer_id"], r["size"]) for r in rows} == {(1, 3), (2, 3)}


def test_customers_meet_also_when_buckets_are_dealt_to_many_tasks(spark, sf001, monkeypatch):
    def found():
        return sorted(map(tuple, approx.approx_customer_pair_similarity(spark, sf001, threshold=0.2, min_films=1).collect()))

    want = found()
    monkeypatch.setattr(approx, "BUCKETS_PER_TASK", 3000)
    assert want and found() == want
