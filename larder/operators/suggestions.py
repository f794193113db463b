"""What to suggest while planning: recipes that go together, and similar names."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import lookup_side, stored

# Pairs are counted one by one within plans of up to so many recipes.
SHORT_PLAN = 128
# Recipes of long plans that one task compares with as many others.
BLOCK_RECIPES = 2048


def _best(counts: np.ndarray, companions: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` highest positive counts of each row; of
    equal ones, those with the smallest companion."""
    # A column's place breaks ties, so no two keys of a row are equal.
    place = np.argsort(np.argsort(-companions, kind="stable"), kind="stable")
    keys = counts * len(companions) + place
    top = np.argpartition(-keys, min(most, keys.shape[1]) - 1, axis=1)[:, :most]
    rows = np.repeat(np.arange(len(counts)), top.shape[1])
    kept = counts[rows, top.ravel()] > 0
    return rows[kept], top.ravel()[kept]


def _together(most: int):
    def compare(key: tuple, held: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        """The best companions in one block for the recipes of another."""
        own, others = (held[held["side"] == side].drop_duplicates("recipe_seq") for side in (0, 1))
        rows = np.union1d(own["recipe_seq"], pairs["recipe_seq"]).astype(np.int64)
        columns = np.union1d(others["recipe_seq"], pairs["companion_seq"]).astype(np.int64)
        if not len(rows) or not len(columns):
            return pd.DataFrame({"recipe_seq": [], "companion_seq": [], "plans_together": []})
        counts = np.zeros((len(rows), len(columns)), np.int64)
        counts[np.searchsorted(rows, pairs["recipe_seq"]), np.searchsorted(columns, pairs["companion_seq"])] = pairs["n"]
        sides = []
        for side, ids in ((own, rows), (others, columns)):
            sizes = side["plans"].str.len().to_numpy(np.int64) if len(side) else np.empty(0, np.int64)
            recipe = np.repeat(np.searchsorted(ids, side["recipe_seq"]), sizes)
            sides.append((recipe, np.concatenate([*side["plans"], np.empty(0, np.int64)]).astype(np.int64)))
        plans = np.intersect1d(sides[0][1], sides[1][1])
        # A slice of the plans at a time, as a product of 0-1 tables.
        for low in range(0, len(plans), 4096):
            some, tables = plans[low : low + 4096], []
            for (recipe, plan), n in zip(sides, counts.shape):
                at = np.minimum(np.searchsorted(some, plan), len(some) - 1)
                has = some[at] == plan
                tables.append(np.zeros((n, len(some)), np.float32))
                tables[-1][recipe[has], at[has]] = 1
            counts += (tables[0] @ tables[1].T).astype(np.int64)
        counts[rows[:, None] == columns] = 0
        i, j = _best(counts, columns, most)
        return pd.DataFrame({"recipe_seq": rows[i], "companion_seq": columns[j], "plans_together": counts[i, j]})

    return compare


def recipe_companions(planned: DataFrame, most: int = 5, short_plan: int = SHORT_PLAN, block_recipes: int = BLOCK_RECIPES) -> DataFrame:
    """For each recipe, the ``most`` others that share the most plans with it.

    planned: plan_id, recipe_seq, repeats allowed.  Pairs within short plans are
    counted one by one.  A long plan would give too many: for the few there are,
    each recipe keeps the list of its long plans, blocks of recipes are compared
    with blocks, and only each recipe's best leave a block.

    Output: recipe_seq, rank (from 1; ties by companion_seq), companion_seq,
    plans_together and share, the part of the recipe's plans."""
    planned = stored(planned.select("plan_id", "recipe_seq").distinct(), "planned-recipes")
    sizes = planned.groupBy("plan_id").agg(F.count(F.lit(1)).alias("n"))
    long = lookup_side(sizes.where(F.col("n") > short_plan).select("plan_id"))
    recipes = planned.join(long, "plan_id", "left_anti").groupBy("plan_id").agg(F.collect_list("recipe_seq").alias("all"))
    each = recipes.select("all", F.explode("all").alias("recipe_seq")).select("recipe_seq", F.explode("all").alias("companion_seq"))
    counts = each.where("recipe_seq != companion_seq").groupBy("recipe_seq", "companion_seq").agg(F.count(F.lit(1)).alias("n"))
    if long.isEmpty():
        found = counts.withColumnRenamed("n", "plans_together")
    else:
        held = planned.join(long, "plan_id", "left_semi").groupBy("recipe_seq").agg(F.collect_list("plan_id").alias("plans"))
        held = stored(held, "long-plans")
        blocks = max(1, math.ceil(held.count() / block_recipes))
        block = lambda recipe: F.pmod(F.xxhash64(recipe), F.lit(blocks))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        sides = held.select(block("recipe_seq").alias("i"), every.alias("j"), F.lit(0).alias("side"), "*").unionByName(
            held.select(every.alias("i"), block("recipe_seq").alias("j"), F.lit(1).alias("side"), "*")
        )
        pairs = counts.select(block("recipe_seq").alias("i"), block("companion_seq").alias("j"), "*")
        schema = "recipe_seq long, companion_seq long, plans_together long"
        found = sides.groupBy("i", "j").cogroup(pairs.groupBy("i", "j")).applyInPandas(_together(most), schema)
    best = Window.partitionBy("recipe_seq").orderBy(F.desc("plans_together"), "companion_seq")
    totals = planned.groupBy("recipe_seq").agg(F.count(F.lit(1)).alias("__plans"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "recipe_seq")
    return ranked.select("recipe_seq", "rank", "companion_seq", "plans_together", (F.col("plans_together") / F.col("__plans")).alias("share"))


def _words(name: str) -> Column:
    return F.array_distinct(F.filter(F.split(name, r"\s+"), lambda w: w != ""))


def similar_names(asked: DataFrame, names: DataFrame, most: int = 3) -> DataFrame:
    """For each asked name (clean), up to ``most`` names (name, recipe_seq) that
    share at least half of the words the two have together.

    Names that similar share one of each one's rarest words: of n words, one of
    the n - ceil(n / 2) + 1 rarest.  So only names with such a word in common are
    compared, and very common words bring none together."""
    names = stored(names.select("name", "recipe_seq", _words("name").alias("words")), "name-words")
    asked = stored(asked.select("clean", _words("clean").alias("words")).distinct(), "asked-words")
    each = names.select(F.explode("words").alias("word")).unionByName(asked.select(F.explode("words").alias("word")))
    common = stored(each.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")

    # A fixed number: words are few and their pairs many, so Spark would join all in one task.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def by_rarest(df: DataFrame, key: list[str], words: str) -> DataFrame:
        listed = df.select(*key, F.explode("words").alias("word")).join(common, "word")
        ordered = listed.groupBy(*key).agg(F.sort_array(F.collect_set(F.struct("n", "word")))["word"].alias(words))
        kept = F.size(words) - F.ceil(F.size(words) / 2) + 1
        ordered = ordered.withColumn(f"{words}_rare", F.slice(words, 1, kept.cast("int")))
        return ordered.withColumn("word", F.explode(f"{words}_rare")).repartition(tasks, "word")

    pairs = by_rarest(asked, ["clean"], "wanted").join(by_rarest(names, ["name", "recipe_seq"], "offered"), "word")
    # Names that share several of these words are compared once, at the first.
    pairs = pairs.where(F.array_intersect("wanted_rare", "offered_rare")[0] == F.col("word"))
    shared = F.size(F.array_intersect("wanted", "offered"))
    pairs = pairs.withColumn("similarity", shared / (F.size("wanted") + F.size("offered") - shared)).where("similarity >= 0.5")
    best = Window.partitionBy("clean").orderBy(F.desc("similarity"), "recipe_seq")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "clean", "rank", "recipe_seq", F.col("name").alias("suggestion"), "similarity"
    )
