"""Publishing the standing reports as tables of a named database, from tables cleaned once."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalog, cooccurrence, customers, films, stores
from marquee.plans.common import report
from marquee.plans.curation import load_rental_model
from marquee.sources.schemas import TABLE_NAMES
from marquee.sources.sinks import run_folder, write_table
from marquee.sources.tables import RentalTables

STANDING_REPORTS = [
    catalog.duplicate_titles,
    stores.store_locations,
    stores.store_revenue,
    catalog.category_avg_length,
    catalog.category_total_length,
    catalog.category_name_length,
    films.most_rented_films,
    films.top_genres_by_revenue,
    films.film_availability,
    cooccurrence.actor_pairs,
    customers.repeat_copy_rentals,
    customers.repeat_title_rentals,
    cooccurrence.repeat_renter_pairs,
    cooccurrence.customer_pairs,
    cooccurrence.multi_film_actors,
    cooccurrence.top_actor_per_film,
]


def point_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Let ``database.name`` show the Parquet files at ``path``; files it showed before stay where they are."""
    table = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=spark.read.parquet(path).schema)


@report
def publish_reports(t: RentalTables, database: str = "rental_reports", out_dir: str | None = None) -> DataFrame:
    """Clean the raw tables into ``database``, answer every standing question from there, and publish each answer.

    The cleaned tables and the reports are tables of ``database`` under their
    own names. Each run writes new folders and then points the tables at
    them, so a rerun replaces every table and a stopped run spoils none.
    Returns each report's name and number of rows.
    """
    spark = t.spark
    out = os.path.join(run_folder(spark, "reports", out_dir), f"run-{uuid.uuid4().hex[:12]}")
    load_rental_model(t, out_dir=out)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{out}'")
    for name in TABLE_NAMES:
        point_table(spark, database, name, os.path.join(out, f"{name}.parquet"))
    clean = RentalTables.from_catalog(spark, database, curated=True)
    rows = []
    for answer in STANDING_REPORTS:
        path = os.path.join(out, answer.__name__)
        rows.append((answer.__name__, write_table(answer(clean), path).count()))
        point_table(spark, database, answer.__name__, path)
    return spark.createDataFrame(rows, "report string, rows bigint")
