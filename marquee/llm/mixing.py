"""Mixing of document sources to target weights.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (their natural shares) and normalised. A search by
repeated section finds the exponent at which the mix reaches a wanted
entropy or stays within a limit on repetition.

The weights become a reading order. A source's documents are dealt into
blocks of about equal size by a hash, and each pass reads its blocks in a new
order. A source that needs 1.6 passes is read once whole, and then every
block gives the first documents of its own order until it has used 0.6 of
its tokens. So nothing has to be summed over a whole source in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize

#: Exponents tried together; each search step narrows the range by this factor.
SECTIONS = 32
PRECISION = 1e-6
#: Parts into which every source's rows are dealt when they meet the source's weight, so that a large source fills many tasks.
PARTS = 256


def _mixes(sizes: DataFrame, total: float, exponents: list[float], budget: float | None) -> list:
    """For each exponent the entropy (in nats) of the mix and the most passes over any source."""
    exponent = F.explode(F.array(*map(F.lit, exponents))).alias("exponent")
    share = F.col("tokens") / F.lit(total)
    powers = sizes.where("tokens > 0").select(share.alias("share"), exponent).withColumn("power", F.pow("share", "exponent"))
    mixed = powers.groupBy("exponent").agg(
        F.sum("power").alias("norm"),
        F.sum(F.col("power") * F.log("power")).alias("spread"),
        F.max(F.col("power") / F.col("share")).alias("most"),
        F.min(F.col("power") / F.col("share")).alias("least"),
    )
    passes = F.col("most") / (F.col("least") if budget is None else F.col("norm") * total / budget)
    entropy = F.log("norm") - F.col("spread") / F.col("norm")
    return mixed.select("exponent", "norm", "least", entropy.alias("entropy"), passes.alias("passes")).orderBy("exponent").collect()


def _search(mixes: Callable[[list[float]], list], fits: Callable[[object], bool]) -> float:
    """The smallest exponent from which on ``fits`` holds, or 1."""
    low, high = 0.0, 1.0
    if fits(mixes([low])[0]):
        return low
    while high - low > PRECISION:
        step = (high - low) / SECTIONS
        tried = mixes([low + step * i for i in range(1, SECTIONS)])
        good = [m.exponent for m in tried if fits(m)]
        high = min(good, default=high)
        low = max((m.exponent for m in tried if m.exponent < high), default=low)
    return high


ADDED = ("weight", "pass", "turn", "slot")


def mix_sources(
    docs: DataFrame,
    max_passes: float | None = 2.0,
    entropy: float | None = None,
    budget: float | None = None,
    tokens: Column | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """``docs`` in the mix's order: a row for each time a document is read.

    Args:
        max_passes: Limit on how often any source is read. The flattest mix within it is taken.
        entropy: Wanted entropy of the weights in nats. The mix nearest to the natural shares that
            reaches it is taken, or the flattest within ``max_passes`` if that is not flat enough.
        budget: Tokens to read in all. Without one, the smallest budget that reads every document at least once.
        tokens: How many tokens a row has; by default the words of ``text``.
        block_tokens: Tokens of a block, about.
        seed: Another seed gives another order.

    Adds these columns, or replaces those of the same names: ``weight`` (the source's share of the mix), ``pass`` (from 0),
    ``turn`` and ``slot``: reading by (turn, slot) goes block by block through
    a random order of all sources' blocks. A null source and an empty one are one
    source. Rows without text have no tokens; they are read in whole passes, and a source
    that has no tokens at all is read once, with weight 0. Repeated rows each count.
    """
    tokens = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    kept = [name for name in docs.columns if name not in ADDED]
    rows = docs.withColumns(
        {"_source": F.coalesce("source", F.lit("")), "_tokens": F.coalesce(tokens, F.lit(0)).cast("bigint")}
    ).drop(*ADDED)
    sizes = materialize(rows.groupBy("_source").agg(F.sum("_tokens").alias("tokens")))
    total = float(sizes.agg(F.sum("tokens")).first()[0] or 0)
    exponent, norm, least = 1.0, 1.0, 1.0
    if total:

        def mixes(exponents: list[float]) -> list:
            return _mixes(sizes, total, exponents, budget)

        flat = 0.0 if max_passes is None else _search(mixes, lambda m: m.passes <= max_passes * (1 + 1e-9))
        if entropy is not None:
            flat = max(flat, _search(mixes, lambda m: m.entropy < entropy))
        exponent = flat
        mix = mixes([exponent])[0]
        norm, least = mix.norm, mix.least
    share = F.col("tokens") / F.lit(total or 1.0)
    weight = F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent)) / norm).otherwise(0.0)
    wanted = F.lit(budget / total if budget and total else norm / least)
    plan = sizes.select(
        "_source",
        weight.alias("weight"),
        F.when(F.col("tokens") > 0, F.round(weight / share * wanted, 9)).otherwise(1.0).alias("_passes"),
        F.ceil(F.col("tokens") / block_tokens).alias("_blocks"),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"),
    )
    deal = F.xxhash64(F.lit(seed), "doc_id")
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed + 3), "doc_id"), F.lit(PARTS)).cast("int"))
    placed = dealt.join(plan, ["_source", "_part"]).withColumns(
        {"_deal": F.xxhash64(F.lit(seed + 1), "doc_id"), "_block": F.pmod(deal, F.greatest("_blocks", F.lit(1)))}
    )
    block = Window.partitionBy("_source", "_block")
    order = block.orderBy("_deal", "doc_id")
    used = F.sum("_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_tokens")
    part = F.col("_passes") - F.floor("_passes")
    placed = placed.withColumns({"slot": F.row_number().over(order), "_more": used < part * F.sum("_tokens").over(block)})
    passes = F.floor("_passes").cast("int") + F.col("_more").cast("int")
    return (
        placed.where(passes > 0)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
        .withColumn("turn", F.xxhash64(F.lit(seed + 2), "pass", "_source", "_block"))
        .select(*kept, *ADDED)
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The reading order of all ``documents``: every one at least once and small sources up to twice."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    words = F.regexp_count("text", F.lit(r"\S+"))
    sized = docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).alias("n_words"))
    return mix_sources(sized, tokens=F.col("n_words"))
