"""From raw documents to a training corpus, in five stages.

Each stage takes the documents that the one before it has kept and returns
them with the same columns; the last one returns the order in which to read
them. ``run`` writes every stage's result as Parquet to the shared checkpoint
folder and reads it again, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import find_leaks
from marquee.llm.mixing import mix_sources
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.quality import fit_quality, score_quality
from marquee.llm.repeated_lines import remove_repeated_lines
from marquee.session import checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from ``labels``. Rows without a doc_id stay."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = score_quality(docs, model).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; those that lose all their lines go."""
    named = docs.withColumnRenamed("n_removed", "_n_removed")
    left = remove_repeated_lines(named).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return left.select(named.columns).withColumnRenamed("_n_removed", "n_removed")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates by five-word shingles, the one with the smallest id."""
    dropped = near_duplicates(docs, shingle=5).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def order_by_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The reading order of the corpus: every document at least once, small sources up to twice."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", order_by_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the last one's result."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
