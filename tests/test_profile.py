"""The column profile equals plain counts."""

import os

import duckdb
import pytest

from marquee.plans import quality
from marquee.sources.schemas import SCHEMAS


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_profile_matches_plain_counts(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.table_profile(spark, folder).collect()}
    assert len(got) == sum(len(s.fields) for s in SCHEMAS.values())
    for (table, column), counts in got.items():
        text = SCHEMAS[table][column].dataType.simpleString() == "string"
        blanks = f"count(*) FILTER (WHERE regexp_matches({column}, '^\\s*$'))" if text else "0"
        sql = f"SELECT count(*), count(*) - count({column}), {blanks}, count(DISTINCT {column}) FROM '{folder}/{table}.parquet'"
        assert duckdb.sql(sql).fetchall() == [counts], (table, column)


def test_no_task_keeps_the_values_of_several_columns(spark, sf001):
    plan = quality.table_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
