"""Text quality scores from supervised subword embeddings.

Every hashed word and every hashed run of three and four bytes has a learned
vector. A document is the average of its vectors, and a softmax over two
classes tells how likely it is of good quality. Vectors and output weights
are trained together by stochastic gradient descent in numpy, in one task on a
bounded sample of labelled documents.

The output is linear in the average, so for scoring each hashed feature
shrinks to one number, and a document's score is the mean of its features'
numbers through the softmax. That table has a fixed size and goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import SPACED, hash_words, slices, text_bytes

#: Hashed features; a word that repeats the one before it counts as the last of them.
BUCKETS = 1 << 17
REPEATED = BUCKETS - 1
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.5
SCORED = "doc_id bigint, held_out boolean, score double, predicted int"


class Model(NamedTuple):
    """One number for each feature and the balance of a document without any."""

    values: np.ndarray
    bias: float


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of several texts in groups, each with the text that every feature is of."""
    data, offsets = text_bytes(texts)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    found = []
    for size, factor in ((3, 0x9E3779B1), (4, 0x85EBCA6B)):
        n = max(0, len(data) - size + 1)
        runs = np.zeros(n, dtype=np.uint32)
        for i in range(size):
            runs |= data[i : n + i].astype(np.uint32) << np.uint32(8 * i)
        runs *= np.uint32(factor)
        found.append((runs >> shift, offsets, size - 1))
    words = hash_words(texts, SPACED)
    tokens = (words.hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.uint32)
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    tokens[again[~np.isin(again, words.offsets)]] = REPEATED
    found.append((tokens, words.offsets, 0))
    return found


def _spans(size: int, offsets: np.ndarray, short: int) -> tuple[np.ndarray, np.ndarray]:
    """From and to which feature each text reaches, without those that run into the next text."""
    return np.minimum(offsets[:-1], size), np.minimum(np.maximum(offsets[1:] - short, offsets[:-1]), size)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct features and their shares."""
    for batch in batches:
        for part in slices(batch):
            groups = [(f, *_spans(len(f), offsets, short)) for f, offsets, short in _features(part.column("text"))]
            features, shares = [], []
            for row in range(part.num_rows):
                own = np.concatenate([f[low[row] : high[row]] for f, low, high in groups])
                names, counts = np.unique(own, return_counts=True)
                features.append(names.astype(np.int32))
                shares.append((counts / max(1, len(own))).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("quality"),
                    pa.array(features, pa.list_(pa.int32())),
                    pa.array(shares, pa.list_(pa.float32())),
                ],
                names=["doc_id", "quality", "features", "shares"],
            )


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> Model:
    """Learn feature vectors and softmax weights from documents given as (features, shares)."""
    if not len(labels):
        return Model(np.zeros(BUCKETS, dtype=np.float32), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.5 / DIMENSIONS, 0.5 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99)
    weights, bias = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.log([1 - share, share])
    steps, done = EPOCHS * len(labels), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(labels)):
            features, shares = bags[i]
            rate = RATE * (1 - done / steps)
            done += 1
            own = vectors[features]
            mean = shares @ own
            out = np.exp((logits := mean @ weights + bias) - logits.max())
            off = out / out.sum() - (np.arange(2) == labels[i])
            # Scaled by the number of distinct features, a step moves the mean alike in short and in long texts.
            vectors[features] = own - np.outer(shares * (rate * len(shares) ** 0.5), weights @ off)
            weights -= rate * np.outer(mean, off)
            bias -= 0.1 * rate * off
    return Model((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _scores(model: Model, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                total, count = np.zeros(part.num_rows), np.zeros(part.num_rows)
                for features, offsets, short in _features(part.column("text")):
                    low, high = _spans(len(features), offsets, short)
                    sums = np.concatenate([[0.0], np.cumsum(model.values[features], dtype=np.float64)])
                    total += sums[high] - sums[low]
                    count += high - low
                score = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"],
                )

    return run


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all rows of the task and give the model as one row."""
    bags, labels, ids = [], [], []
    for batch in batches:
        ids += batch.column("doc_id").to_pylist()
        labels += batch.column("quality").to_pylist()
        bags += [(f.values.to_numpy(), s.values.to_numpy()) for f, s in zip(batch["features"], batch["shares"], strict=True)]
    order = np.argsort(np.array(ids, dtype=np.int64), kind="stable")
    model = train([bags[i] for i in order], np.array(labels, dtype=np.int64)[order])
    yield pa.RecordBatch.from_arrays([pa.array([model.values.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> Model:
    """Learn from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    One document in five (by a checksum of its id) is never learned from.
    Labels other than 0 and 1 are left out, and of several for one document the largest counts.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1) & ~_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    bags = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInArrow(
        _bags, "doc_id bigint, quality int, features array<int>, shares array<float>"
    )
    row = bags.repartition(1).mapInArrow(_trained, "weights binary, bias double").first()
    return Model(np.frombuffer(row.weights, dtype=np.float32), row.bias) if row else train([], np.empty(0))


def _held_out(doc_id):
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Only the text counts. Null and empty texts get the score that the
    training labels' balance gives. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(_scores(model, threshold), SCORED)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every whole text of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
