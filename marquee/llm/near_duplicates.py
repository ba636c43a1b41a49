"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document is the set of its word shingles. A sketch of ``bands * rows``
coordinates is filled in passes: each pass throws every shingle into one
hashed bin and keeps the smallest value of each bin still empty. Long texts
fill the sketch in one or two passes, and after as many passes as there are
bins each bin left over takes the minimum over all shingles, so every
coordinate is filled and two documents agree in a coordinate with a
probability equal to their similarity.

Documents that share a whole band are candidates. Links count only when the
full shingle sets are similar enough:

* documents with equal sets are one class from the start, whatever their number;
* within a band's bucket all classes are first compared with the bucket's
  smallest one, which joins large groups of copies with few comparisons;
* what is still apart after that is compared pair by pair, unless the
  shingles that each side shares with any candidate at all are too few to
  reach the threshold. Large buckets are cut into blocks and two blocks are
  compared in one task, which returns no more links than join its groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import SPACED, hash_words, mix, shingles, slices
from marquee.operators.components import connected_components
from marquee.session import materialize

#: Documents of a bucket whose sets are compared in one task, and the size from which buckets are cut into such blocks.
BLOCK_ROWS = 512
LARGE_BUCKET = 64
SIGNATURE = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def _seeds(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@cache
def _throws(size: int) -> np.ndarray:
    """Odd factors; the top bits of a product are an item's bin in one pass."""
    return _seeds(2 * size) | np.uint64(1)


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """The similarity sketch of a set of distinct 64-bit hashes; ``size`` is a power of two."""
    shift = np.uint64(64 - size.bit_length() + 1)
    out, empty = np.zeros(size, dtype=np.uint64), np.ones(size, dtype=bool)
    throws = _throws(size)
    for factor in throws[:size]:
        thrown = items * factor
        new = np.sort(thrown[empty[thrown >> shift]])[::-1]  # the smallest of a bin is written last
        bins = new >> shift
        out[bins] = new
        empty[bins] = False
        if not empty.any():
            return out
    for i in np.flatnonzero(empty):
        out[i] = (items * throws[size + i]).min()
    return out


def _signatures(size: int, bands: int, rows: int):
    salts = _seeds(bands)
    weights = _seeds(rows) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"), SPACED)
                n, a, b = (np.zeros(part.num_rows, dtype=np.int64) for _ in range(3))
                keys = []
                for i in range(part.num_rows):
                    own = np.unique(shingles(words.hashes[words.offsets[i] : words.offsets[i + 1]], size))
                    if n_own := len(own):
                        n[i] = n_own
                        a[i], b[i] = np.array([own.sum(), mix(own).sum()], dtype=np.uint64).view(np.int64)
                        keys.append(mix((sketch(own, bands * rows).reshape(bands, rows) * weights).sum(axis=1) ^ salts))
                values = np.concatenate(keys).view(np.int64) if keys else np.empty(0, dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum((n > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(a), pa.array(b), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"), SPACED)
                sets = [
                    np.unique(shingles(words.hashes[words.offsets[i] : words.offsets[i + 1]], size)).view(np.int64)
                    for i in range(part.num_rows)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sets, type=pa.list_(pa.int64()))], names=["doc_id", "items"]
                )

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (low, high) pairs whose full shingle sets reach the similarity."""
    both = pairs.join(sets.select(F.col("doc_id").alias("low"), F.col("items").alias("low_items")), "low").join(
        sets.select(F.col("doc_id").alias("high"), F.col("items").alias("high_items")), "high"
    )
    shared = F.size(F.array_intersect("low_items", "high_items"))
    union = F.size("low_items") + F.size("high_items") - shared
    return both.where(shared * 100 >= union * percent).select("low", "high")


def _links_between_blocks(percent: int):
    """Links that join the groups of two blocks of a bucket, or of one block with itself."""

    def run(rows: pa.Table) -> pa.Table:
        ids, groups = rows["doc_id"].to_numpy(), rows["component_id"].to_numpy().copy()
        sets = rows["items"].combine_chunks()
        bounds, items = sets.offsets.to_numpy().astype(np.int64), sets.values.to_numpy()
        sizes = np.diff(bounds)
        names, place = np.unique(items, return_inverse=True)
        blocks = rows["block"].to_numpy()
        left, right = np.flatnonzero(blocks == blocks.min()), blocks == blocks.max()
        found = []
        for a in left:
            if not (right & (groups != groups[a])).any():
                continue
            mark = np.zeros(len(names), dtype=np.int64)
            mark[place[bounds[a] : bounds[a + 1]]] = 1
            shared = np.add.reduceat(mark[place], bounds[:-1])
            linked = right & (groups != groups[a]) & (shared * 100 >= (sizes + sizes[a] - shared) * percent)
            for b in np.flatnonzero(linked):
                if groups[b] != groups[a]:
                    found.append(sorted((int(ids[a]), int(ids[b]))))
                    groups[groups == groups[b]] = groups[a]
        low, high = zip(*found, strict=True) if found else ((), ())
        return pa.table({"low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64())})

    return run


def _block_links(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within large buckets between documents that are still in different groups.

    A bucket's largest group is cut into blocks of its own. Its documents meet
    only those of other groups, so a group of copies is sent on once, however large it is.
    """
    largest = (
        apart.groupBy("band", "component_id")
        .agg(F.count(F.lit(1)).alias("n_main"))
        .groupBy("band")
        .agg(F.max(F.struct("n_main", F.col("component_id").alias("main"))).alias("largest"))
        .select("band", "largest.*")
    )
    n_main = F.ceil(F.col("n_main") / BLOCK_ROWS).cast("int")
    n_blocks = n_main + F.ceil((F.col("n_docs") - F.col("n_main")) / BLOCK_ROWS).cast("int")
    inside = F.col("component_id") == F.col("main")
    dealt = F.xxhash64("doc_id")
    block = F.when(inside, F.pmod(dealt, n_main)).otherwise(n_main + F.pmod(dealt, n_blocks - n_main)).cast("int")
    others = F.sequence(F.when(inside, n_main).otherwise(F.lit(0)), n_blocks - 1)
    placed = apart.join(largest, "band").withColumns({"block": block, "other": F.explode(others)})
    return (
        placed.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
        .select("band", "one", "two", "block", "doc_id", "component_id")
        .join(sets, "doc_id")
        .groupBy("band", "one", "two")
        .applyInArrow(_links_between_blocks(percent), "low bigint, high bigint")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = 32, rows: int = 4
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when ``100 * shared >= percent * union`` of
    their sets of ``shingle``-word shingles (A-Z lower-cased, words split at
    white space; a shorter text is one shingle of all its words).
    ``component_id`` is the smallest doc_id reachable through links, and
    ``kept`` marks the document that has it. With the default bands a linked
    pair of the lowest similarity is overlooked once in about 20 million times.

    Null and wordless texts have no shingles and stay alone. Rows with a
    null doc_id are left out; a repeated doc_id gives a row for each of its
    rows and its texts count as one document's copies. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    signed = materialize(docs.mapInArrow(_signatures(shingle, bands, rows), SIGNATURE))
    classes = materialize(
        signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("rep"))
    )

    reps = classes.select("set_a", "set_b", F.col("rep").alias("doc_id"))
    posts = signed.join(reps, ["doc_id", "set_a", "set_b"], "left_semi").select(
        "doc_id", "n_shingles", F.explode("bands").alias("band")
    )
    shared = posts.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    posts = materialize(posts.join(materialize(shared), "band").select("band", "doc_id", "n_shingles", "first"))

    wanted = posts.select("doc_id").distinct()
    sets = materialize(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_sets(shingle), "doc_id bigint, items array<bigint>"))
    lone = (
        sets.select("doc_id", F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other"))
        .where(F.col("doc_id") == F.col("other"))
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_lone"))
    )
    # A set can share no more than `common` items, so it needs common / (n + other n - common) >= percent / 100.
    posts = materialize(
        posts.join(lone, "doc_id", "left")
        .withColumn("common", F.col("n_shingles") - F.coalesce("n_lone", F.lit(0)))
        .where(F.col("common") * 100 >= F.col("n_shingles") * percent)
        .drop("n_lone", "first")
    )

    def possible(n: str, common: str, other_n: str, other_common: str):
        both = F.col(n) + F.col(other_n)
        return F.least(common, other_common, n, other_n) * (100 + percent) >= both * percent

    firsts = posts.groupBy("band").agg(F.min(F.struct("doc_id", "n_shingles", "common")).alias("first"))
    stars = (
        posts.join(firsts, "band")
        .where(F.col("doc_id") > F.col("first.doc_id"))
        .select(F.col("first.doc_id").alias("low"), F.col("doc_id").alias("high"), "n_shingles", "common", "first")
        .where(possible("n_shingles", "common", "first.n_shingles", "first.common"))
        .select("low", "high")
        .distinct()
    )
    stars = materialize(stars)
    links = materialize(_confirmed(stars, sets, percent))
    groups = connected_components(links, "low", "high")

    labelled = materialize(
        posts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    mixed = (
        labelled.groupBy("band")
        .agg(F.min("component_id").alias("one"), F.max("component_id").alias("two"), F.count(F.lit(1)).alias("n_docs"))
        .where("one < two")
        .select("band", "n_docs")
    )
    mixed = materialize(labelled.join(mixed, "band"))
    apart = mixed.where(F.col("n_docs") < LARGE_BUCKET).drop("n_docs")
    other = apart.select("band", *[F.col(c).alias(f"other_{c}") for c in apart.columns if c != "band"])
    rest = (
        apart.join(other, "band")
        .where((F.col("doc_id") < F.col("other_doc_id")) & (F.col("component_id") != F.col("other_component_id")))
        .where(possible("n_shingles", "common", "other_n_shingles", "other_common"))
        .select(F.col("doc_id").alias("low"), F.col("other_doc_id").alias("high"))
        .distinct()
        .join(stars, ["low", "high"], "left_anti")
    )
    large = _block_links(mixed.where(F.col("n_docs") >= LARGE_BUCKET), sets, percent)
    more = materialize(_confirmed(materialize(rest), sets, percent).unionByName(large))
    if not more.isEmpty():
        known = groups.select(F.col("component_id").alias("low"), F.col("node").alias("high"))
        groups = connected_components(known.unionByName(more), "low", "high")

    merged = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component_id", "rep").alias("component_id")
    )
    return (
        signed.drop("bands")
        .join(merged, ["set_a", "set_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, by four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4)
