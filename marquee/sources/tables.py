"""The rental tables as one bundle of lazily read DataFrames.

A ``RentalTables`` is what every report takes. It is built either from a
folder holding one Parquet dataset per table (``<name>.parquet``), from a
catalog namespace, or from DataFrames already in hand (tests, streams).
Tables are read on first use only, so a report touching three tables never
opens the other nine, and Parquet scans keep their column pruning and filter
pushdown because nothing is materialised here.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column types."""


def _type_map(schema: StructType) -> dict[str, str]:
    return {f.name.lower(): f.dataType.simpleString() for f in schema.fields}


def check_schema(name: str, found: StructType, declared: StructType | None = None) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has every declared column with its type."""
    declared = declared if declared is not None else SCHEMAS[name]
    have = _type_map(found)
    problems = []
    for field in declared.fields:
        want = field.dataType.simpleString()
        got = have.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name} ({want})")
        elif got != want:
            problems.append(f"column {field.name} is {got}, declared {want}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str, verify: bool = True) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    With ``verify`` the file's own schema (from the Parquet footers) is
    compared with the declaration first, so a type change fails here rather
    than as nulls or a conversion error deep inside a job.
    """
    declared = SCHEMAS[name]
    path = os.path.join(folder, f"{name}.parquet")
    if verify:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class RentalTables:
    """Named DataFrames of the rental model, read lazily and cached per bundle."""

    def __init__(self, spark: SparkSession, loader, verify: bool = True, curated: bool = False):
        self.spark = spark
        self._loader = loader
        self._verify = verify
        self._frames: dict[str, DataFrame] = {}
        # Curated tables (written by load_rental_model) hold one row per loan, payment and link,
        # so reports skip their own deduplication and its shuffle.
        self.curated = curated

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, verify: bool = True, curated: bool = False) -> "RentalTables":
        """Tables stored as ``<folder>/<name>.parquet``; ``curated`` for the output of ``load_rental_model``."""
        return cls(spark, lambda name: read_table(spark, folder, name, verify), verify, curated)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, verify: bool = True, curated: bool = False
    ) -> "RentalTables":
        """Tables registered in a catalog namespace, e.g. ``rental``; ``curated`` for the output of ``load_rental_model``."""

        def load(name: str) -> DataFrame:
            df = spark.table(f"{namespace}.{name}")
            if verify:
                check_schema(name, df.schema)
            return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])

        return cls(spark, load, verify, curated)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "RentalTables":
        """Tables given as DataFrames; columns are cast to the declared types."""

        def load(name: str) -> DataFrame:
            if name not in frames:
                raise KeyError(f"table {name} was not given")
            df = frames[name]
            return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])

        return cls(spark, load, verify=False)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
