"""Meal-plan jobs: from raw console commands and the cook book to final plans,
shopping lists and reports.

The console log is replayed as a whole: redelivered copies are dropped by
(plan_id, seq), ``add`` requests are cleaned and matched to the book, and the
order-dependent rules are evaluated with windows and aggregations that stay
bounded on busy plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import scan
from larder.functions.text import clean_name
from larder.operators import console as C
from larder.operators import suggestions as S
from larder.operators.recipes import explode_ingredients, first_by_name
from larder.session import stored
from larder.sources.tables import Tables

# How many recipes the popularity report keeps.
TOP_RECIPES = 20


def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_commands(C.dedupe_commands(Tables(spark, data_dir).plan_commands))


def normalize_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every add request (copies included) with its raw and cleaned name."""
    return C.add_requests(Tables(spark, data_dir).plan_commands)


def resolved_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    requests = C.add_requests(C.dedupe_commands(t.plan_commands))
    return C.resolve_plan(requests, t.recipe_book)


def resolve_plan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved_adds(spark, data_dir)


def _matched_adds(resolved: DataFrame) -> DataFrame:
    """Matched adds as plan entries; the stored name equals the cleaned one."""
    return resolved.where("matched").select(
        "plan_id", "seq", "recipe_seq", F.col("clean").alias("name")
    )


def _recipe_removals(commands: DataFrame) -> DataFrame:
    return commands.where(F.col("kind") == "rm").select("plan_id", "seq", F.col("rest").alias("name"))


def final_plans(spark: SparkSession, data_dir: str, before: DataFrame | None = None) -> DataFrame:
    """Final plan entries after replaying every plan's commands in seq order.

    With ``before`` (plan_id, upto), only commands with seq < upto count."""
    t = Tables(spark, data_dir)
    cmds = C.parse_commands(C.dedupe_commands(t.plan_commands))
    if before is not None:
        cmds = cmds.join(before, "plan_id").where(F.col("seq") < F.col("upto")).drop("upto")
    return C.replay_plan(C.plan_events(cmds, t.recipe_book))


def replay_plan_commands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_plans(spark, data_dir)


def run_replay_plan_commands(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the final plan table.  The result depends only on the stored
    commands, so a restart overwrites it with the same rows."""
    final_plans(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def remove_first_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans of every matched add, minus rm NAME removals taken as a bag."""
    cmds = _commands(spark, data_dir)
    plan = _matched_adds(resolved_adds(spark, data_dir)).withColumnRenamed("seq", "entry_seq")
    return C.remove_first(plan, _recipe_removals(cmds))


def shopping_list(spark: SparkSession, data_dir: str, plan: DataFrame | None = None) -> DataFrame:
    if plan is None:
        plan = final_plans(spark, data_dir)
    items = explode_ingredients(Tables(spark, data_dir).recipe_book)
    return C.generate_shopping_list(plan, items)


def generate_shopping_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: stored commands and book to each final plan's shopping list."""
    return shopping_list(spark, data_dir)


def list_plan_entries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = final_plans(spark, data_dir)
    book = Tables(spark, data_dir).recipe_book.select("recipe_seq", "name", "ingredients")
    numbered = scan.ordinal(plan.drop("name"), ["plan_id"], "entry_seq", "line_no")
    return numbered.join(book, "recipe_seq").select(
        "plan_id", F.col("line_no").cast("int"), "entry_seq", "name", "ingredients"
    )


def _pieces_of(plan: DataFrame, items: DataFrame) -> DataFrame:
    return plan.select("plan_id", "entry_seq", "recipe_seq").join(items.where("valid"), "recipe_seq")


def merge_into_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the later half of each plan's entries into the roll-up of the
    earlier half; the result equals the roll-up of the whole plan."""
    plan = final_plans(spark, data_dir)
    items = explode_ingredients(Tables(spark, data_dir).recipe_book)
    ranked = scan.prefix_scan(
        plan.drop("name"), ["plan_id"], "entry_seq", {"rank": F.lit(1).cast("long")}, totals=True
    ).withColumn("__early", F.col("rank") <= F.ceil(F.col("rank_total") / 2))
    totals = C.generate_shopping_list(ranked.where("__early"), items)
    additions = _pieces_of(ranked.where(~F.col("__early")), items).select(
        "plan_id", "ingredient", "amount", "measure", "entry_seq", "pos"
    )
    return C.merge_into_list(totals, additions)


def _next_list(lists: DataFrame, list_dir: str, out_dir: str) -> DataFrame:
    if out_dir.rstrip("/") == list_dir.rstrip("/"):
        raise ValueError("a list table is not changed in place; give another out_dir")
    lists.write.mode("overwrite").parquet(out_dir)
    return lists.sparkSession.read.parquet(out_dir)


def run_merge_into_list(spark: SparkSession, list_dir: str, additions: DataFrame, out_dir: str) -> DataFrame:
    """Upsert ``additions`` (plan_id, ingredient, amount, measure, entry_seq,
    pos) into the stored list table at ``list_dir``: known rows get the
    added amount, new rows are inserted, other rows stay as they were.

    The merged table goes to ``out_dir`` and the stored one stays, so a rerun,
    also after a stop half-way, adds nothing twice and gives the same table."""
    stored_list = spark.read.parquet(list_dir).select("plan_id", "ingredient", "amount", "measure")
    return _next_list(C.merge_into_list(stored_list, additions), list_dir, out_dir)


def _ingredient_removals(cmds: DataFrame) -> DataFrame:
    return cmds.where((F.col("kind") == "rm_i") & F.col("rm_amount").isNotNull()).select(
        "plan_id", "seq", F.col("rm_ingredient").alias("ingredient"), F.col("rm_amount").alias("amount")
    )


def deduct_from_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract every plan's summed non-negative rm -i amounts at once."""
    totals = shopping_list(spark, data_dir)
    ded = _ingredient_removals(_commands(spark, data_dir)).where(F.col("amount") >= 0)
    return C.deduct_from_list(totals, ded)


def run_deduct_from_list(spark: SparkSession, data_dir: str, list_dir: str, out_dir: str) -> DataFrame:
    """Write the list table at ``list_dir`` with its deductions to ``out_dir``;
    the stored one stays, so a rerun deducts nothing twice."""
    ded = _ingredient_removals(_commands(spark, data_dir)).where(F.col("amount") >= 0)
    return _next_list(C.deduct_from_list(spark.read.parquet(list_dir), ded), list_dir, out_dir)


def shopping_list_session_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list each plan's console shows at the end.

    Only the last regeneration ('g') matters: it rolls up the plan as it was
    then, and the rm -i commands after it are applied one by one.  Commands
    are parsed once and stored; each plan's last regeneration is attached with
    one join and splits them into the commands before it and the removals
    after it."""
    t = Tables(spark, data_dir)
    typed = _commands(spark, data_dir).where(F.col("kind").isNotNull())
    cmds = stored(typed.select("plan_id", "seq", "kind", "rest", "rm_ingredient", "rm_amount"), "typed-commands")
    last_g = cmds.where(F.col("kind") == "g").groupBy("plan_id").agg(F.max("seq").alias("upto"))
    timed = cmds.join(last_g, "plan_id")
    plan_then = C.replay_plan(C.plan_events(timed.where(F.col("seq") < F.col("upto")), t.recipe_book))
    items = explode_ingredients(t.recipe_book)
    listed = C.generate_shopping_list(plan_then, items).select("plan_id", "ingredient", "amount", "measure")
    later = _ingredient_removals(timed.where(F.col("seq") > F.col("upto")))
    return C.apply_removals_in_order(listed, later)


def run_shopping_list_session(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Raw commands to the final list per plan, stored partitioned by nothing
    but overwritten as a whole so a rerun gives the same table."""
    shopping_list_session_query(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def column_widths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.column_widths(shopping_list(spark, data_dir))


def sort_ingredients_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sort_ingredients(shopping_list(spark, data_dir))


def fixed_width_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.report_lines(shopping_list(spark, data_dir))


def run_fixed_width_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one text file per plan (folder ``plan_id=N``), lines in order.

    Each plan's lines are hash-partitioned to one task and sorted within it,
    so every plan folder receives exactly one file."""
    report = fixed_width_report_query(spark, data_dir)
    (
        report.repartition("plan_id")
        .sortWithinPartitions("plan_id", "line_no")
        .select("plan_id", "text")
        .write.mode("overwrite")
        .partitionBy("plan_id")
        .text(out_dir)
    )
    return report


def measure_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    items = explode_ingredients(Tables(spark, data_dir).recipe_book)
    return C.measure_conflicts(final_plans(spark, data_dir), items)


def ingredient_demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per ingredient and measure across all lists, plus a subtotal
    per ingredient over all measures (no grand total)."""
    lists = shopping_list(spark, data_dir)
    return (
        lists.rollup("ingredient", "measure")
        .agg(
            F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("plans"),
            F.grouping_id().alias("__g"),
        )
        .where(F.col("__g") < 3)
        .select("ingredient", "measure", "amount", "plans")
    )


def recipe_popularity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top recipes by distinct plans that added them (ties: more adds, then
    the smaller recipe_seq).  The top-k runs as a per-partition take."""
    adds = resolved_adds(spark, data_dir).where("matched")
    per_recipe = adds.groupBy("recipe_seq").agg(
        F.count_distinct("plan_id").alias("plans"), F.count(F.lit(1)).alias("adds")
    )
    top = per_recipe.orderBy(F.desc("plans"), F.desc("adds"), F.asc("recipe_seq")).limit(TOP_RECIPES)
    w = Window.orderBy(F.desc("plans"), F.desc("adds"), F.asc("recipe_seq"))
    book = Tables(spark, data_dir).recipe_book.select("recipe_seq", "name")
    return (
        F.broadcast(top)
        .join(book, "recipe_seq")
        .select(F.row_number().over(w).cast("int").alias("rank"), "recipe_seq", "name", "plans", "adds")
    )


def unmatched_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    misses = resolved_adds(spark, data_dir).where(~F.col("matched"))
    per_name = misses.groupBy("clean").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("plan_id").alias("plans")
    )
    cleaned_book = (
        Tables(spark, data_dir)
        .recipe_book.select(clean_name("name").alias("clean"))
        .distinct()
        .withColumn("near_match", F.lit(True))
    )
    return per_name.join(cleaned_book, "clean", "left").select(
        "clean", "requests", "plans", F.coalesce("near_match", F.lit(False)).alias("near_match")
    )


def command_mix_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands by UTC day and verb with daily and overall subtotals."""
    cmds = C.dedupe_commands(Tables(spark, data_dir).plan_commands)
    base_verb = clean_name(F.substring_index("entry", " ", 1))
    verb = (
        F.when(F.col("entry").isin("ls -a", "ls -s"), F.col("entry"))
        .when((base_verb == "rm") & (F.get(F.split("entry", " ", -1), 1) == "-i"), F.lit("rm -i"))
        .otherwise(base_verb)
    )
    return (
        cmds.select("plan_id", C.utc_date("ts").alias("day"), verb.alias("verb"))
        .rollup("day", "verb")
        .agg(F.count(F.lit(1)).alias("commands"), F.count_distinct("plan_id").alias("plans"))
    )


def plan_cost_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each plan's shopping list costs, line by line and in total (the row
    without an ingredient).

    A line is priced by its own ingredient and measure only; ``priced`` of a
    total says whether all its lines are.  Both kinds of row come from one
    aggregation, so the lists are made once."""
    prices = Tables(spark, data_dir).ingredient_prices.where("unit_price is not null").distinct()
    priced = shopping_list(spark, data_dir).join(prices, ["ingredient", "measure"], "left").withColumns(
        {"cost": F.col("amount") * F.col("unit_price"), "priced": F.col("unit_price").isNotNull()}
    )
    line = ["plan_id", "ingredient", "measure", "amount", "unit_price"]
    costs = priced.groupingSets([line, ["plan_id"]], *line).agg(
        F.sum("cost").alias("cost"), F.bool_and("priced").alias("priced"), F.grouping("ingredient").alias("is_total")
    )
    cost = F.when(F.col("is_total") == 1, F.coalesce("cost", F.lit(0.0))).otherwise(F.col("cost"))
    return costs.select(*line, cost.alias("cost"), "priced")


def recipe_companions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each planned recipe, the five recipes most often planned with it."""
    planned = resolved_adds(spark, data_dir).where("matched")
    book = Tables(spark, data_dir).recipe_book.select(F.col("recipe_seq").alias("companion_seq"), F.col("name").alias("companion"))
    return S.recipe_companions(planned).join(book, "companion_seq").select(
        "recipe_seq", "rank", "companion_seq", "companion", "plans_together", "share"
    )


def suggest_recipes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name that adds asked for but the book lacks, up to three similar
    names that an add does match."""
    asked = resolved_adds(spark, data_dir).where("not matched").select("clean").distinct()
    names = first_by_name(Tables(spark, data_dir).recipe_book).where(clean_name("name") == F.col("name"))
    return S.similar_names(asked, names)
