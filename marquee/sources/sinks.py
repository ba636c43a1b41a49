"""Where jobs write their tables.

Jobs take an output folder. When none is given they write under the shared
checkpoint folder of the session (``spark.checkpoint.dir``), in a fresh
sub-folder per run, so a default run never touches data it did not make.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.session import checkpoint_dir


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a new folder for this run of ``job`` in the shared checkpoint folder."""
    if out_dir:
        return out_dir
    return os.path.join(checkpoint_dir(spark), "tables", f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and read it back.

    With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return df.sparkSession.read.parquet(path)
