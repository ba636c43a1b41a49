"""Looking up films by titles that may be mistyped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.keys import title_key
from marquee.plans.common import report
from marquee.sources.tables import RentalTables


def _piece(length: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and size of one of the even ``pieces`` of a text."""
    start = F.floor(length * number / pieces)
    return start, F.floor(length * (number + 1) / pieces) - start


def similar_keys(typed: DataFrame, titles: DataFrame, max_edits: int) -> DataFrame:
    """(typed, title, edits): the pairs of texts at most ``max_edits`` edits apart.

    ``typed`` and ``titles`` have one column of that name without repeats. A title is cut into one piece more than
    edits are allowed, so one piece stands unchanged in any text that close to it, moved
    by no more than the edits. The join looks pieces up by title length, number and
    text; only pairs with a common piece are compared letter by letter.

    A text has dozens of pieces to look up, which Spark's size estimate does not see.
    So both sides are sorted and merged, as a copy of one for every machine could be too large.
    """
    pieces = max_edits + 1
    number = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("number")
    start, size = _piece(F.col("length"), F.col("number"), pieces)
    indexed = titles.select("title", F.length("title").alias("length"), number).select(
        "title", "length", "number", F.substring("title", (start + 1).cast("int"), size.cast("int")).alias("piece")
    )
    n = F.length("typed")
    # Few bytes become many rows, so the number of tasks is fixed instead of left to the size of the input.
    parts = int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lengths = F.explode(F.sequence(F.greatest(n - max_edits, F.lit(0)), n + max_edits)).alias("length")
    moved = F.col("start") + F.col("move")
    sought = (
        typed.repartition(parts, "typed")
        .select("typed", lengths)
        .select("typed", "length", number)
        .select("typed", "length", "number", start.alias("start"), size.alias("size"), F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("move"))
        .where((moved >= 0) & (moved + F.col("size") <= n))
        .select("typed", "length", "number", F.substring("typed", (moved + 1).cast("int"), F.col("size").cast("int")).alias("piece"))
    )
    pairs = indexed.join(sought.hint("merge"), ["length", "number", "piece"]).select("typed", "title").distinct()
    return pairs.withColumn("edits", F.levenshtein("typed", "title", max_edits)).where("edits >= 0")


@report
def fuzzy_title_lookup(t: RentalTables, titles: DataFrame | Sequence[str | None], store_id: int = 1, max_edits: int = 2) -> DataFrame:
    """The films of which a store has copies, for each typed title that comes close to theirs.

    ``titles`` is a list of texts, or a DataFrame whose first column holds them. Padding and
    case don't count, accents and inner spaces do. ``edits`` is the number of
    characters to insert, delete or replace, at most ``max_edits``. A repeated
    text gives its rows once, a null none; films that share a title have a row each.
    """
    if not isinstance(titles, DataFrame):
        titles = t.spark.createDataFrame([(title,) for title in titles], "typed_title string")
    asked = titles.select(F.col(titles.columns[0]).alias("typed_title")).where("typed_title is not null").distinct()
    asked = asked.withColumn("typed", title_key("typed_title"))
    copies = t.inventory.where(F.col("store_id") == store_id).groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    films = t.film.select("film_id", F.col("title").alias("_stored"), title_key("title").alias("title")).join(copies, "film_id")
    close = similar_keys(asked.select("typed").distinct(), films.select("title").distinct(), max_edits)
    return asked.join(close.hint("merge"), "typed").join(films.hint("merge"), "title").select("typed_title", "film_id", F.col("_stored").alias("title"), "edits", "copies")
