"""Removal of repeated runs of lines by winnowing over line hashes.

A window is a shortest run of lines with at least ``min_words`` words, taken
once from each line downwards and once upwards. The smallest line hash of a
window is its fingerprint: a copied window has the same one wherever it
stands, and a long line is a window of its own. So only windows whose
fingerprint occurs at two places are looked at further. Each of them is
joined with the first place of its whole content, and every later copy is
deleted. Windows reach from each line in both directions and overlap, so
together they cover a repeated run from its first line to its last.

Boilerplate is often a short line between others that differ. So a line with
fewer words is a window of its own too, if many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.words import hash_spans, hash_words, mix, slices, text_bytes
from marquee.session import materialize

_BLANK = np.uint64(2**64 - 1)


def _line_windows(texts: pa.Array, min_words: int, short_words: int) -> tuple[np.ndarray, ...]:
    """The text, first and last line, content hash and fingerprint of every window, and whether it is a short line."""
    words = hash_words(texts)
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    firsts = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    low = np.searchsorted(words.starts, begins)
    high = np.append(low[1:], len(words.hashes))
    lines = hash_spans(np.arange(len(words.hashes)), words.hashes | np.uint64(1), low, high)
    marks = np.append(np.where(high > low, lines, _BLANK), _BLANK)
    down = np.searchsorted(high, low + min_words)
    up = np.searchsorted(low, high - min_words, side="right") - 1
    at = np.arange(len(low))
    fits = (down < firsts[text + 1]) & (high > low)
    back = (up >= firsts[text]) & (up < at) & (high > low)
    found = []
    for first, last in ((at[fits], down[fits]), (up[back], at[back])):
        keys = hash_spans(np.arange(len(lines)), lines | np.uint64(1), first, last + 1)
        prints = np.minimum.reduceat(marks, np.ravel([first, last + 1], order="F"))[::2] if len(first) else keys
        found.append((text[first], first - firsts[text[first]], last - firsts[text[first]], keys, prints, np.zeros(len(first), dtype=bool)))
    short = at[(high - low >= short_words) & (high - low < min_words)]
    keys, place = mix(lines[short]), short - firsts[text[short]]
    found.append((text[short], place, place, keys, keys, np.ones(len(short), dtype=bool)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _windows(min_words: int, short_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, first, last, keys, prints, short = _line_windows(part.column("text"), min_words, short_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(text)),
                        pa.array(first.astype(np.int64)),
                        pa.array(last.astype(np.int64)),
                        pa.array(keys.view(np.int64)),
                        pa.array(prints.view(np.int64)),
                        pa.array(short),
                    ],
                    names=["doc_id", "first", "last", "content", "fingerprint", "short"],
                )

    return run


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_removed", LongType())]))
def _without_lines(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    left, removed = [], []
    for text, first, last in zip(texts, firsts, lasts, strict=True):
        if not text.is_valid or not first.is_valid:
            left.append(None)
            removed.append(0)
            continue
        lines = text.as_py().split("\n")
        steps = np.zeros(len(lines) + 1, dtype=np.int64)
        np.add.at(steps, first.values.to_numpy(), 1)
        np.add.at(steps, last.values.to_numpy() + 1, -1)
        kept, cut = [], 0
        for line, covered in zip(lines, np.cumsum(steps).tolist(), strict=False):
            cut = covered if line.strip() else cut
            if not cut:
                kept.append(line)
        left.append("\n".join(kept))
        removed.append(len(lines) - len(kept))
    return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, pa.int64())], names=["text", "n_removed"])


def remove_repeated_lines(docs: DataFrame, min_words: int = 8, short_words: int = 4, common: int = 10) -> DataFrame:
    """``docs`` without lines that an earlier place already has, with the column ``n_removed`` added or replaced.

    A line goes if it lies in a run of whole lines with at least
    ``min_words`` words that stands in the same order at an earlier place: in
    a document with a smaller doc_id, or further up in the same one. A line with ``short_words`` words or more also
    goes on its own if at least ``common`` documents have it. So the
    first copy of everything stays. Lines are compared by their words, with
    A-Z read as a-z and white space ignored. Blank lines go with the line above them.

    Rows keep their number and their other columns. Null texts stay null,
    a text whose lines all go becomes empty, and rows with a null doc_id are
    left as they are. Rows that repeat a doc_id are treated alike.
    """
    windows = materialize(
        docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .mapInArrow(_windows(min_words, short_words), "doc_id bigint, first bigint, last bigint, content bigint, fingerprint bigint, short boolean")
    )
    place = F.struct("doc_id", "first")
    shared = materialize(
        windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("fingerprint")
    )
    likely = materialize(windows.join(shared, "fingerprint", "left_semi").select("doc_id", "first", "last", "content", "short"))
    holders = likely.where("short").select("content", "doc_id").distinct().groupBy("content").agg(F.count(F.lit(1)).alias("n"))
    frequent = likely.where("short").join(holders.where(F.col("n") >= common), "content", "left_semi")
    likely = materialize(likely.where("not short").unionByName(frequent.select(likely.columns)))
    origins = materialize(
        likely.groupBy("content").agg(F.min(place).alias("origin"), F.max(place).alias("b")).where("origin < b").drop("b")
    )
    cuts = (
        likely.join(origins, "content")
        .where(place > F.col("origin"))
        .select("doc_id", "first", "last")
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("_cuts"))
        .withColumnRenamed("doc_id", "_doc_id")
    )
    joined = docs.join(materialize(cuts), F.col("doc_id") == F.col("_doc_id"), "left")
    text = F.when(F.col("_cuts").isNotNull(), F.col("text"))
    joined = joined.withColumn("_left", _without_lines(text, F.col("_cuts.first"), F.col("_cuts.last")))
    return joined.withColumns({"n_removed": F.col("_left.n_removed"), "text": F.coalesce("_left.text", "text")}).select(
        *[name for name in docs.columns if name != "n_removed"], "n_removed"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated runs of lines, and how many lines went."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "text", "n_removed")
