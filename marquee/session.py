"""Spark session settings for the rental jobs.

On a cluster the session comes from the platform and the jobs change none
of its settings. ``local_session`` makes one for tests and single machines,
with adaptive execution on (runtime coalescing, skew-join splitting,
size-checked broadcast).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def _ship_package_to_local_workers() -> None:
    """Let local Python workers import this package (on a cluster, install it on executors instead)."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root, *paths])


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    _ship_package_to_local_workers()
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in ADAPTIVE_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster names the folder. Only a local session may go without: it
    then gets a fresh folder under the system temporary directory, which
    all of its threads can read.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored rows.

    Used where one derived input feeds several branches of a plan: the
    branches then read the stored rows instead of each recomputing the
    input (Spark does not share work between branches that differ after
    column pruning), and a lost executor repeats only the step after it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
