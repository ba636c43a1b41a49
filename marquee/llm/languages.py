"""The language of web pages from four kinds of evidence, joined by Bayes' rule.

1. The text: likelihoods of its byte trigrams, learned from documents of known language.
2. The language that the markup declares.
3. The last part of the host name.
4. The host: how its other pages are spread over languages.

What the last three say about a language is counted over all pages, using
the text's own verdict on each. A host with few pages leans on its domain,
a domain on all pages together, so that a prior is as sharp as its counts allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import slices, text_bytes
from marquee.session import materialize

BUCKETS = 1 << 15
#: Trigrams overlap and repeat; a long text counts as this many independent ones.
EFFECTIVE_TRIGRAMS = 60
#: Pages' worth of trust in the wider group: all pages for a domain, the domain for a host.
TRUST = 5.0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of several texts, and from and to which of them each text reaches."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data].astype(np.uint32)
    n = max(0, len(data) - 2)
    runs = (data[:n] | data[1 : n + 1] << np.uint32(8) | data[2 : n + 2] << np.uint32(16)) * np.uint32(0x9E3779B1)
    low = np.minimum(offsets[:-1], n)
    return runs >> np.uint32(32 - BUCKETS.bit_length() + 1), low, np.maximum(np.minimum(offsets[1:] - 2, n), low)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch):
            found, low, high = _trigrams(part.column("text"))
            for lang, a, b in zip(part.column("lang").to_pylist(), low, high, strict=True):
                sums.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                sums[lang] += np.bincount(found[a:b], minlength=BUCKETS)
    for lang, counts in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([counts], pa.list_(pa.int64()))], names=["lang", "counts"])


def learn_trigrams(docs: DataFrame, max_rows: int = 4000) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram likelihoods, from at most ``max_rows`` documents chosen by a hash of their id."""
    known = docs.where(F.col("lang").isNotNull() & (F.col("lang") != "") & F.col("doc_id").isNotNull())
    sample = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).distinct()
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(sample), "doc_id").select("lang", "text")
    counted = rows.repartition(8, "lang").mapInArrow(_counted, "lang string, counts array<bigint>")
    sums = {lang: np.array(counts) for lang, counts in counted.toLocalIterator()}
    langs = sorted(sums)
    counts = np.array([sums[lang] for lang in langs]).reshape(len(langs), BUCKETS) + 0.5
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _likelihoods(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, low, high = _trigrams(part.column("text"))
                n = high - low
                scale = np.minimum(n, EFFECTIVE_TRIGRAMS) / np.maximum(n, 1)
                logs = np.empty((part.num_rows, len(table)))
                for i, values in enumerate(table):
                    sums = np.concatenate([[0.0], np.cumsum(values[found], dtype=np.float64)])
                    logs[:, i] = (sums[high] - sums[low]) * scale
                kept = [part.column(c) for c in part.schema.names if c != "text"]
                names = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(n), pa.array(list(logs), pa.list_(pa.float64()))], names=[*names, "n_trigrams", "text_logs"]
                )

    return run


def page_text(html: Column) -> Column:
    """The readable text of a page: without scripts, styles, navigation, footers, advertisements, comments and tags.

    A comment, script or style that is never closed hides the rest of the page. Other
    parts are hidden up to their end if none of the same name begins before it. So each
    character is looked at a few times at most, however broken the markup.
    """
    hidden = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b[^<>]*>.*?(?:</\1\s*>|\z)"
        r"|<(nav|title|footer|aside)\b[^<>]*>(?:(?!<\2\b).)*?</\2\s*>"
        r"|<div\b[^<>]*\bclass=[\"']?(?:ads?|advert\w*|banner)\b[^<>]*>(?:(?!<div\b).)*?</div\s*>|<[^<>]*>|&#?\w+;"
    )
    return F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " ")


def _spread(pages: DataFrame, keys: list[str], n: int, name: str) -> DataFrame:
    """For each value of ``keys`` the pages whose text is in each language."""
    counts = [F.sum((F.col("text_lang") == i).cast("bigint")) for i in range(n)]
    return pages.groupBy(*keys).agg(F.array(*counts).alias(name))


def _smoothed(counts: str, wider: Column) -> Column:
    """Shares of the counts, leaning on the wider group's shares."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return F.zip_with(counts, wider, lambda x, share: (x + share * TRUST) / (total + TRUST))


def identify_languages(pages: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """One row per page: page_id, lang, probability, text_lang, declared_lang and host.

    ``lang`` is the most probable of ``langs`` given all evidence, ``text_lang`` the one by text alone
    (null for pages with next to no text). Missing evidence counts as a value of its own: a null url has
    the empty host, a page without a declared language the empty declaration. A page with neither text nor
    anything else gets the language that most pages have. Repeated rows each count; other columns are ignored.
    """
    n = len(langs)
    if not n:
        return pages.selectExpr(
            "page_id", "string(null) as lang", "double(null) as probability", "string(null) as text_lang",
            "string(null) as declared_lang", "string(null) as host",
        )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^<>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    rows = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        declared.alias("declared"),
        page_text(F.col("html")).alias("text"),
    )
    kinds = ", ".join(f"{c} {t}" for c, t in rows.dtypes if c != "text")
    read = rows.mapInArrow(_likelihoods(table), f"{kinds}, n_trigrams bigint, text_logs array<double>")
    clear = F.when(F.col("n_trigrams") >= 10, F.array_position("text_logs", F.array_max("text_logs")).cast("int") - 1)
    read = materialize(read.withColumn("text_lang", clear))

    even = F.array_repeat(F.lit(1.0 / n), n)
    everywhere = _spread(read, [], n, "all_pages").select(_smoothed("all_pages", even).alias("all_shares"))
    shares = F.array(*map(F.lit, everywhere.first()[0]))
    domains = _spread(read, ["domain"], n, "of_domain").select("domain", _smoothed("of_domain", shares).alias("domain_shares"))
    hosts = _spread(read, ["host", "domain"], n, "of_host").join(materialize(domains), "domain")
    hosts = materialize(hosts.select("host", _smoothed("of_host", F.col("domain_shares")).alias("host_shares")))
    # How much more often a sign goes with a language than the language itself occurs.
    signs = [
        materialize(_spread(read, [sign], n, "counts").select(sign, _smoothed("counts", shares).alias(f"{sign}_shares")))
        for sign in ("declared", "suffix")
    ]
    joined = read.join(hosts, "host").join(signs[0], "declared").join(signs[1], "suffix")
    logs = F.transform(
        "text_logs",
        lambda x, i: x
        + F.log(F.get("host_shares", i))
        + F.log(F.get("declared_shares", i) / F.get(shares, i))
        + F.log(F.get("suffix_shares", i) / F.get(shares, i)),
    )
    best = F.array_max("logs")
    names = F.array(*map(F.lit, langs))
    return joined.withColumn("logs", logs).select(
        "page_id",
        F.get(names, F.array_position("logs", best).cast("int") - 1).alias("lang"),
        (1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
        F.get(names, F.col("text_lang")).alias("text_lang"),
        F.when(F.col("declared") != "", F.col("declared")).alias("declared_lang"),
        F.when(F.col("host") != "", F.col("host")).alias("host"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page of ``pages``, with trigrams learned from ``documents``."""
    langs, table = learn_trigrams(spark.read.parquet(f"{folder}/documents.parquet"))
    return identify_languages(spark.read.parquet(f"{folder}/pages.parquet"), langs, table)
