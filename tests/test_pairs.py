"""Members that share groups, counted against trying all pairs; the edges are made up."""

import itertools
import random

import pytest
from marquee.plans import cooccurrence


def test_customer_pairs_become_rows_only_when_frequent(spark, sf001):
    plan = cooccurrence.customer_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "posexplode" not in plan


def test_similar_films_are_ranked_where_they_are_counted(spark, sf001):
    plan = cooccurrence.film_similarity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    last = plan[: plan.index("Exchange")]
    assert "Window" in last and "Generate posexplode" in last and "Join" not in last
