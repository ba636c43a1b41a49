"""Benchmark questions in training text, also with other numbers, names and units.

Texts become templates: numbers, units behind numbers and capitalised names
inside a sentence turn into typed placeholders, everything else into
lower-case words. Items and documents give a window of template words from each
of their words on, so every shared run of that many words is met. The windows
meet in a hash join. Each hit lines a document up with an item, and the item
counts as leaked when enough of its template words agree there and its slots
are filled consistently: the same value in the item stands for the same value in the document.

Items shorter than a window say too little as templates and must stand in the document word
for word, with their own values; those of one or two words as a whole line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import materialize

NUMBER, NAME, UNIT = "#", "@", "%"
#: Measures and currencies that count as a unit behind a number.
UNITS = (
    "km|m|cm|mm|nm|miles?|mi|yards?|yd|feet|foot|ft|inch(?:es)?|in|kg|g|mg|tons?|lbs?|pounds?|ounces?|oz|l|ml|lit(?:er|re)s?|gallons?"
    "|met(?:er|re)s?|kilomet(?:er|re)s?|centimet(?:er|re)s?|kilograms?|grams?|seconds?|sec|s|minutes?|min|hours?|hrs?|h|days?|weeks?"
    "|months?|years?|percent|degrees?|dollars?|usd|euros?|eur|cents?|mph|kmh|kw|kwh|mb|gb|tb"
)
#: Benchmark windows that are sent to every task at most; more are joined by a shuffle.
MAX_SENT = 1_000_000
#: Items with fewer words must be a whole line.
LINE_WORDS = 3


def template_words(text: Column, values: bool = False) -> Column:
    """A text's template words; with ``values`` each placeholder is followed by what it stands for."""
    own = "$0" if values else ""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{NUMBER}{NAME}{UNIT}]", " ")
    text = F.regexp_replace(text, r"(?<=[\p{Ll},;:] )\p{Lu}\p{L}+", NAME + own)
    if values:
        text = F.regexp_replace(text, "(?<=[0-9])[.,](?=[0-9])", "_")
    text = F.lower(F.regexp_replace(text, "[0-9]+(?:[.,_][0-9]+)*", NUMBER + own))
    unit = rf"({NUMBER}[0-9_]*) ?({UNITS})(?!\p{{L}})"
    text = F.regexp_replace(text, unit, f"$1 {UNIT}" + ("$2" if values else ""))
    return F.filter(F.split(text, rf"[^\p{{L}}\p{{M}}0-9_{NUMBER}{NAME}{UNIT}]+"), lambda word: word != "")


def _plain_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}0-9]+"), lambda word: word != "")


def _windows(rows: DataFrame, key: str, lengths: list[int], at: str) -> DataFrame:
    """(key, at, window) for the windows of each of the ``lengths`` that start at every word."""

    def starting(length: int) -> Column:
        found = F.transform(
            F.sequence(F.lit(0), F.size("words") - length),
            lambda i: F.struct(i.alias(at), F.xxhash64(F.slice("words", i + 1, length)).alias("window")),
        )
        return F.when(F.size("words") >= length, found).otherwise(F.array())

    return rows.select(key, F.inline(F.concat(*[starting(n) for n in lengths])))


def _is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(NUMBER, NAME, UNIT)


def _template(word: Column) -> Column:
    """The placeholder of a word with its value, or the word itself."""
    return F.when(_is_slot(word), F.substring(word, 1, 1)).otherwise(word)


def _sent(probes: DataFrame) -> DataFrame:
    """Stored probes, sent to every task if they are few enough."""
    probes = materialize(probes)
    return F.broadcast(probes) if probes.count() <= MAX_SENT else probes


def _verbatim(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id) where an item's words stand in a row; one or two words must be a whole line."""
    items = materialize(items.select("item_id", _plain_words(F.col("item_text")).alias("words")).where(F.size("words") > 0))
    sizes = sorted(row[0] for row in items.select(F.size("words")).distinct().collect())
    if not sizes:
        return items.select(F.lit(0).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "item_id").limit(0)
    probes = _sent(items.select("item_id", (F.size("words") < LINE_WORDS).alias("line"), F.xxhash64("words").alias("window")))
    lines = docs.select("doc_id", F.explode(F.split("doc_text", "\n")).alias("line")).select("doc_id", _plain_words(F.col("line")).alias("words"))
    found = lines.where(F.size("words").between(1, LINE_WORDS - 1)).select("doc_id", F.xxhash64("words").alias("window"), F.lit(True).alias("line"))
    inside = [size for size in sizes if size >= LINE_WORDS]
    if inside:
        words = docs.select("doc_id", _plain_words(F.col("doc_text")).alias("words"))
        found = found.unionByName(_windows(words, "doc_id", inside, "at").select("doc_id", "window", F.lit(False).alias("line")))
    return found.join(probes, ["window", "line"]).select("doc_id", "item_id").distinct()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 6, coverage: float = 0.6
) -> DataFrame:
    """(doc_id, item_id, coverage, n_slots) for each benchmark item that a document holds.

    ``coverage`` is the share of the item's template words that the document
    has at their places; words may be missing or added in between.
    ``n_slots`` counts the item's distinct numbers, names and units among them.

    A document is compared with an item when they share ``window`` template
    words in a row, not all of them placeholders. Items without such a window
    must stand in the document word for word (case and punctuation don't count), those of one or two
    words as a whole line; they have coverage 1 and no slots.

    Documents and items with null ids or without words have no leaks. Rows that repeat an id are looked at one by
    one and reported once; other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").alias("doc_text"))
    items = benchmark.where("item_id is not null").select("item_id", F.col("text").alias("item_text")).distinct()
    templates = items.select("item_id", "item_text", template_words(F.col("item_text")).alias("words"))
    told = F.exists("words", lambda word: ~_is_slot(word)) & (F.size("words") >= window)
    templates = materialize(templates.withColumn("told", told))
    slots_alone = F.xxhash64(F.array_repeat(F.lit(NUMBER), window))
    probes = _sent(_windows(templates.where("told"), "item_id", [window], "item_at").where(F.col("window") != slots_alone))
    hits = materialize(
        _windows(docs.select("doc_id", template_words(F.col("doc_text")).alias("words")), "doc_id", [window], "doc_at")
        .join(probes, "window")
        .groupBy("doc_id", "item_id")
        .agg(F.collect_set(F.col("doc_at") - F.col("item_at")).alias("shifts"))
    )
    wanted = hits.select("doc_id").distinct()
    doc_words = docs.join(wanted, "doc_id", "left_semi").select("doc_id", template_words(F.col("doc_text"), True).alias("doc_words"))
    item_words = items.select("item_id", template_words(F.col("item_text"), True).alias("item_words"))

    def same(shift: Column) -> Column:
        """The item's words that agree with the document's at a shift."""
        pairs = F.transform(
            "item_words",
            lambda word, i: F.struct(i.alias("at"), word.alias("item"), F.when(i + shift >= 0, F.get("doc_words", i + shift)).alias("doc")),
        )
        return F.filter(pairs, lambda p: _template(p["item"]) == _template(p["doc"]))

    def slots(pairs: Column) -> Column:
        filled = F.filter(pairs, lambda p: _is_slot(p["item"]))
        return F.array_distinct(F.transform(filled, lambda p: F.struct(p["item"].alias("item"), p["doc"].alias("doc"))))

    aligned = F.transform("shifts", lambda shift: F.struct(same(shift).alias("same")))
    aligned = F.transform(aligned, lambda x: F.struct(F.transform(x["same"], lambda p: p["at"]).alias("at"), slots(x["same"]).alias("slots")))
    consistent = F.filter(aligned, lambda x: F.size(F.array_distinct(x["slots"]["item"])) == F.size(x["slots"]))
    alike = (
        hits.join(item_words, "item_id")
        .join(doc_words, "doc_id")
        .select("doc_id", "item_id", F.size("item_words").alias("n_words"), consistent.alias("found"))
        .select(
            "doc_id",
            "item_id",
            (F.size(F.array_distinct(F.flatten("found.at"))) / F.col("n_words")).alias("coverage"),
            F.array_max(F.transform("found", lambda x: F.size(x["slots"]))).alias("n_slots"),
        )
        .where(F.col("coverage") >= coverage)
    )
    verbatim = _verbatim(docs, templates.where("not told")).select("doc_id", "item_id", F.lit(1.0).alias("coverage"), F.lit(0).alias("n_slots"))
    return alike.unionByName(verbatim).groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("n_slots").alias("n_slots"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which items of ``benchmark`` stand in which of all ``documents``."""
    read = spark.read.parquet
    return find_leaks(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
