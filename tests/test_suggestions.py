"""Companions of recipes with and without long plans; all rows are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from larder.operators import console as C
from larder.operators.suggestions import recipe_companions


@pytest.mark.parametrize("short_plan, block_recipes", [(1000, 2048), (6, 2048), (6, 20), (0, 7)])
def test_companions_equal_all_pairs(spark, short_plan, block_recipes):
    rng = random.Random(3)
    plans = {p: set(rng.sample(range(60), rng.choice([1, 2, 5, 9, 20]))) for p in range(120)}
    plans[500] = set(range(61))  # every recipe
    counts, sizes = Counter(), Counter(r for recipes in plans.values() for r in recipes)
    for recipes in plans.values():
        counts.update(permutations(recipes, 2))
    want = []
    for recipe in sizes:
        best = sorted((-n, s) for (r, s), n in counts.items() if r == recipe)[:5]
        want += [(recipe, i, s, -n, -n / sizes[recipe]) for i, (n, s) in enumerate(best, 1)]
    rows = [(p, r) for p, recipes in plans.items() for r in recipes] * 2
    found = recipe_companions(spark.createDataFrame(rows, "plan_id long, recipe_seq long"), 5, short_plan, block_recipes)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_a_recipe_that_all_ask_for_is_matched_by_several_tasks(spark):
    book = spark.range(100_001).select(F.col("id").alias("recipe_seq"), F.format_string("dish %d", "id").alias("name"))
    asked = spark.range(400_000).select(
        F.col("id").alias("plan_id"), F.col("id").alias("seq"), F.format_string("dish %d", F.when(F.col("id") % 3 > 0, F.col("id") % 90_000).otherwise(7)).alias("clean")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = C.resolve_plan(asked.repartition(16), book)
        assert found.where("matched").count() == 400_000
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
