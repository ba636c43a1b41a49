"""Tables that follow arriving rows: every batch is appended, and the newest row of a key holds.

Such a table is plain Parquet, partitioned by kind of row and by batch. Nothing in
it is ever changed, so a stop loses nothing. A batch that is
written again after a stop, whole or in part, only repeats rows, and repeated rows don't count.
Batches are known by their number, so a stream's table belongs to one streaming checkpoint.

Figures kept beside the rows (counts, sums) follow by corrections: what the keys of a batch
stood for before it is taken back, and what they stand for now is added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.versions import latest_per_key
from marquee.session import materialize

_PARTITIONS = "kind string, batch bigint"


def prepare(spark: SparkSession, target: str) -> None:
    """Make sure that the table can be read, even before its first batch."""
    spark.createDataFrame([], f"{_PARTITIONS}, nothing int").write.partitionBy("kind", "batch").mode("append").parquet(target)


def stored(spark: SparkSession, target: str, kind: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """The rows of one kind with the columns of ``schema`` and their batch; those of earlier batches only, if ``before`` is given."""
    found = spark.read.schema(_with_partitions(schema)).parquet(target)
    found = found.where(F.col("kind") == kind).drop("kind")
    return found if before is None else found.where(F.col("batch") < before)


def _with_partitions(schema: StructType | str) -> StructType:
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([*columns.fields, *StructType.fromDDL(_PARTITIONS).fields])


def append(target: str, batch: int, **kinds: DataFrame) -> None:
    """Add rows of one or more kinds as one write."""
    parts = [rows.withColumn("kind", F.lit(kind)) for kind, rows in kinds.items()]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    whole.withColumn("batch", F.lit(batch).cast("bigint")).write.partitionBy("kind", "batch").mode("append").parquet(target)


def newest_rows(spark: SparkSession, target: str, schema: StructType | str, key: str, version: str) -> DataFrame:
    """Per key the row with the greatest version that has arrived."""
    return latest_per_key(stored(spark, target, "row", schema).drop("batch"), key, version)


def matching(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Those of ``others`` whose key is among ``rows``; the range of keys lets the scan skip files of other times."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    return others.where(F.col(key).between(low, high)).join(rows.select(key).distinct(), key, "left_semi")


def follow(batch: DataFrame, number: int, target: str, key: str, version: str, by: list[str], figures: Callable[[DataFrame], DataFrame]) -> None:
    """Store a batch of rows and correct the figures that its keys change.

    ``figures`` turns rows, one per key, into the columns ``by`` and numbers to add up. It
    must give the same for the same rows.
    """
    incoming = materialize(latest_per_key(batch, key, version))
    known = stored(batch.sparkSession, target, "row", incoming.schema, number).drop("batch")
    known = materialize(latest_per_key(matching(incoming, known, key), key, version))
    now = latest_per_key(known.unionByName(incoming), key, version)
    then, now = figures(known), figures(now)
    numbers = [name for name in now.columns if name not in by]
    taken = then.select(*by, *[(-F.col(name)).alias(name) for name in numbers])
    sums = now.unionByName(taken).groupBy(*by).agg(*[F.sum(name).cast(now.schema[name].dataType).alias(name) for name in numbers])
    changed = sums.where(" or ".join(f"{name} != 0" for name in numbers))
    append(target, number, row=incoming, change=changed)


def followed(spark: SparkSession, target: str, schema: str, by: list[str]) -> DataFrame:
    """The figures as of the last batch, from the corrections of all batches."""
    changes = stored(spark, target, "change", schema).distinct()
    numbers = [field for field in StructType.fromDDL(schema).fields if field.name not in by]
    return changes.groupBy(*by).agg(*[F.sum(x.name).cast(x.dataType).alias(x.name) for x in numbers])
