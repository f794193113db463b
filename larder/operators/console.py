"""Meal-plan operators: typed commands, plan replay and shopping lists.

A plan is an ordered bag of recipes built by console commands (``add NAME``,
``rm NAME``); its shopping list sums every ingredient of every planned recipe
by exact name, keeping the measure of the first contribution.  Replaying a
plan is order-dependent, but removals always take the earliest remaining
entry of a name, so the final plan has a closed form: per plan and name, the
number of surviving entries is a counter floored at zero (see
``larder.functions.scan``), and the survivors are the latest adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import scan
from larder.functions.render import centre, decimal_text, pad_left, pad_right
from larder.functions.text import after_first_space, clean_name, first_token, is_plain_number
from larder.operators.recipes import first_by_name
from larder.session import lookup_side


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def dedupe_commands(commands: DataFrame) -> DataFrame:
    """Drop redelivered copies.  Rows equal in (plan_id, seq) are exact copies,
    so a hash aggregation over the four columns removes them; it combines
    map-side, so a hot plan's copies are merged before the shuffle."""
    return commands.select("plan_id", "seq", "ts", "entry").distinct()


def parse_commands(commands: DataFrame) -> DataFrame:
    """Add verb, rest and the parsed forms of the commands that change state.

    kind is 'add', 'rm' (remove a recipe by raw name), 'rm_i' (remove an
    amount of an ingredient from the list), 'g' (regenerate) or NULL."""
    tokens = F.split("entry", " ", -1)
    verb = clean_name(first_token("entry"))
    rest = after_first_space("entry")
    is_rm_i = (verb == "rm") & (F.get(tokens, 1) == "-i")
    after_i = F.slice(tokens, 3, F.greatest(F.size(tokens) - 2, F.lit(0)))
    n_after = F.size(after_i)
    ing = F.array_join(F.slice(after_i, 1, F.greatest(n_after - 1, F.lit(0))), " ")
    amt_text = F.get(after_i, n_after - 1)
    kind = (
        F.when(verb == "add", "add")
        .when(is_rm_i & (n_after >= 1), "rm_i")
        .when((verb == "rm") & (rest != "") & ~rest.startswith("-i"), "rm")
        .when(verb == "g", "g")
    )
    return commands.select(
        *commands.columns,
        verb.alias("verb"),
        rest.alias("rest"),
        kind.alias("kind"),
        F.when(is_rm_i & (n_after >= 1), ing).alias("rm_ingredient"),
        F.when(is_rm_i & (n_after >= 1) & is_plain_number(amt_text), amt_text.cast("double")).alias(
            "rm_amount"
        ),
    )


def add_requests(commands: DataFrame) -> DataFrame:
    """Rows whose first token cleans to 'add': raw is the text after the first
    space and clean its cleaned form (copies are kept)."""
    raw = after_first_space("entry")
    return (
        commands.where(clean_name(first_token("entry")) == "add")
        .select("plan_id", "seq", raw.alias("raw"))
        .withColumn("clean", clean_name("raw"))
    )


def resolve_plan(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Match cleaned request names exactly to stored names (stored names are
    not cleaned).  Output: plan_id, seq, clean, recipe_seq, matched.

    The requests of a name that very many plans ask for meet the book in several
    tasks, however long the book is."""
    firsts = lookup_side(first_by_name(recipes).withColumnRenamed("name", "clean"))
    return requests.join(firsts, "clean", "left").select(
        "plan_id", "seq", "clean", "recipe_seq", F.col("recipe_seq").isNotNull().alias("matched")
    )


def with_recipes(commands: DataFrame, recipes: DataFrame) -> DataFrame:
    """Parsed commands with ``clean``, the name an add asks for, and its
    ``recipe_seq``; both are NULL for other commands.

    Commands without a name would all have one join key, NULL, and meet in one
    task.  Each gets one of many keys that no recipe has instead."""
    is_add = F.coalesce(F.col("kind") == "add", F.lit(False))
    key = F.when(is_add, F.concat(F.lit("+"), "clean")).otherwise(F.pmod("seq", F.lit(1 << 12)).cast("string"))
    firsts = lookup_side(first_by_name(recipes).select(F.concat(F.lit("+"), "name").alias("__key"), "recipe_seq"))
    return (
        commands.withColumn("clean", F.when(is_add, clean_name("rest")))
        .withColumn("__key", key)
        .join(firsts, "__key", "left")
        .drop("__key")
    )


def plan_events(commands: DataFrame, recipes: DataFrame) -> DataFrame:
    """The commands that change a plan, typed in one pass.

    commands: parsed commands (see ``parse_commands``).  Adds are matched to
    the book by cleaned name; only matched adds are kept.  Output: plan_id,
    seq, name (the stored name for adds, the raw name for removals),
    recipe_seq (NULL for removals) and is_add."""
    is_add = F.col("kind") == "add"
    ev = (
        with_recipes(commands.where(F.col("kind").isin("add", "rm")), recipes)
        .where(~is_add | F.col("recipe_seq").isNotNull())
    )
    return ev.select(
        "plan_id",
        "seq",
        F.when(is_add, F.col("clean")).otherwise(F.col("rest")).alias("name"),
        "recipe_seq",
        is_add.alias("is_add"),
    )


def replay_plan(events: DataFrame) -> DataFrame:
    """Final plan entries after applying adds and removals in seq order.

    events: plan_id, seq, name, recipe_seq, is_add (see ``plan_events``).  A
    removal takes the earliest entry of that exact name still in the plan
    when it runs; a miss does nothing.  Removals always take the front, so
    the entries removed from a (plan, name) are its first R adds, where
    R = adds - (live entries at the end) and the live count is a counter
    floored at zero.  One chunked scan gives each add's rank and the floored
    counter.  Output: plan_id, entry_seq, recipe_seq, name.
    """
    keys = ["plan_id", "name"]
    step = F.when(F.col("is_add"), 1).otherwise(-1).cast("long")
    scanned = scan.prefix_scan(
        events, keys, "seq", {"add_no": F.col("is_add").cast("long"), "p": step}, ["p"], totals=True
    )
    left = scan.floored("p_total", "p_total_min", F.lit(0))
    return scanned.where(F.col("is_add") & (F.col("add_no") > F.col("add_no_total") - left)).select(
        "plan_id", F.col("seq").alias("entry_seq"), "recipe_seq", "name"
    )


def remove_first(plan: DataFrame, removals: DataFrame) -> DataFrame:
    """Order-free removal: per plan and exact name, n removals delete the n
    entries with the smallest entry_seq.  A name with no entry is a miss."""
    keys = ["plan_id", "name"]
    n = removals.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    ranked = scan.ordinal(plan, keys, "entry_seq", "__rank")
    return (
        ranked.join(n, keys, "left")
        .where(F.col("__rank") > F.coalesce("__n", F.lit(0)))
        .select("plan_id", "entry_seq", "recipe_seq", "name")
    )


def recipe_contributions(items: DataFrame) -> DataFrame:
    """Pre-aggregate the parsed pieces per recipe before they meet the plans.

    One row per recipe and ingredient with the amount sum and the first
    (pos, measure); invalid pieces of a recipe collapse into one row with a
    NULL ingredient that carries their count in ``invalid``."""
    return items.groupBy("recipe_seq", "ingredient").agg(
        F.sum("amount").alias("amount"),
        F.min(F.struct("pos", "measure")).alias("first"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
    )


def contribution_order(entry_seq: Column, pos: Column) -> Column:
    """(entry_seq, pos) as one number that sorts the same way, so the first
    contribution can be found by a hash aggregation (a min over a decimal)
    instead of a sort.  pos is below 2**31; any long fits as entry_seq."""
    return (entry_seq.cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + pos).cast("decimal(38,0)")


def generate_shopping_list(plan: DataFrame, items: DataFrame) -> DataFrame:
    """Roll plans up into shopping lists.

    plan: plan_id, entry_seq, recipe_seq.  items: parsed pieces.  One row per
    plan and exact ingredient: amount summed over every entry (a recipe
    planned twice counts twice), measure of the first contribution by
    (entry_seq, pos), skipped_pieces the plan's invalid pieces.

    Pieces are aggregated per recipe, ingredient and measure before the
    join, so the join output grows with entries times distinct ingredients,
    not with raw pieces, and both aggregations are hash aggregations.  The
    final step works on a plan's few rows per ingredient (one per measure)
    with windows partitioned by plan, which share one shuffle."""
    per_measure = items.groupBy("recipe_seq", "ingredient", "measure").agg(
        F.sum("amount").alias("amount"),
        F.min("pos").alias("pos"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
    )
    by_measure = (
        plan.select("plan_id", "entry_seq", "recipe_seq")
        .join(per_measure, "recipe_seq")
        .groupBy("plan_id", "ingredient", "measure")
        .agg(
            F.sum("amount").alias("amount"),
            F.min(contribution_order(F.col("entry_seq"), F.col("pos"))).alias("first"),
            F.sum("invalid").alias("invalid"),
        )
    )
    per_plan = Window.partitionBy("plan_id")
    per_ingredient = Window.partitionBy("plan_id", "ingredient")
    return (
        by_measure.withColumn(
            "skipped_pieces", F.sum(F.when(F.col("ingredient").isNull(), F.col("invalid"))).over(per_plan)
        )
        .withColumn("total", F.sum("amount").over(per_ingredient))
        .withColumn("first_of_all", F.min("first").over(per_ingredient))
        .where(F.col("ingredient").isNotNull() & (F.col("first") == F.col("first_of_all")))
        .select(
            "plan_id",
            "ingredient",
            F.col("total").alias("amount"),
            "measure",
            F.coalesce("skipped_pieces", F.lit(0)).cast("long").alias("skipped_pieces"),
        )
    )


def measure_conflicts(plan: DataFrame, items: DataFrame) -> DataFrame:
    """Plan rows whose contributions use two or more distinct measures, with
    the sorted measures and the measure the roll-up keeps.  The per-measure
    steps are hash aggregations; only the last step, over a plan's few
    measures per ingredient, picks the kept measure."""
    per_measure = (
        items.where("valid")
        .groupBy("recipe_seq", "ingredient", "measure")
        .agg(F.min("pos").alias("pos"))
    )
    by_plan = (
        plan.select("plan_id", "entry_seq", "recipe_seq")
        .join(per_measure, "recipe_seq")
        .groupBy("plan_id", "ingredient", "measure")
        .agg(F.min(contribution_order(F.col("entry_seq"), F.col("pos"))).alias("first"))
    )
    return (
        by_plan.groupBy("plan_id", "ingredient")
        .agg(
            F.array_sort(F.collect_list("measure")).alias("measures"),
            F.min_by("measure", "first").alias("kept"),
        )
        .where(F.size("measures") >= 2)
        .select("plan_id", "ingredient", "measures", "kept")
    )


def merge_into_list(totals: DataFrame, additions: DataFrame) -> DataFrame:
    """Additive upsert.  totals: plan_id, ingredient, amount, measure.
    additions: plan_id, ingredient, amount, measure, entry_seq, pos.  A known
    ingredient adds to its amount and keeps its measure; a new one takes the
    measure of its first addition."""
    adds = additions.groupBy("plan_id", "ingredient").agg(
        F.sum("amount").alias("__add"),
        F.min(F.struct("entry_seq", "pos", "measure")).alias("__first"),
    )
    t = totals.select("plan_id", "ingredient", "amount", "measure")
    return t.join(adds, ["plan_id", "ingredient"], "full").select(
        "plan_id",
        "ingredient",
        F.when(F.col("amount").isNull(), F.col("__add"))
        .when(F.col("__add").isNull(), F.col("amount"))
        .otherwise(F.col("amount") + F.col("__add"))
        .alias("amount"),
        F.coalesce("measure", F.col("__first.measure")).alias("measure"),
    )


def deduct_from_list(totals: DataFrame, deductions: DataFrame) -> DataFrame:
    """Subtract summed deductions (plan_id, ingredient, amount) from lists.
    A row goes when the result is below zero; an exact zero stays; names not
    on the list are ignored."""
    d = deductions.groupBy("plan_id", "ingredient").agg(F.sum("amount").alias("__ded"))
    return (
        totals.join(d, ["plan_id", "ingredient"], "left")
        .where(F.col("__ded").isNull() | (F.col("amount") - F.col("__ded") >= 0))
        .select(
            "plan_id",
            "ingredient",
            (F.col("amount") - F.coalesce("__ded", F.lit(0.0))).alias("amount"),
            "measure",
        )
    )


def apply_removals_in_order(totals: DataFrame, ops: DataFrame) -> DataFrame:
    """Apply ingredient removals one at a time in seq order, as the console
    does: each subtracts from the current amount, a result below zero drops
    the row for good, an exact zero stays, a negative amount adds.  Removals
    of names not on the list do nothing.

    ops: plan_id, ingredient, seq, amount.  The list amount and the negated
    removals form one sequence per (plan, ingredient); a running sum over it
    in seq order adds term by term, so it equals step-by-step subtraction
    exactly, and the row is gone once a running value after a removal falls
    below zero.  The window spills to disk rather than holding a group in
    memory."""
    keys = ["plan_id", "ingredient"]
    start = totals.select(*keys, F.lit(None).cast("long").alias("seq"), F.col("amount").alias("v"))
    steps = ops.join(totals.select(*keys), keys, "left_semi").select(*keys, "seq", (-F.col("amount")).alias("v"))
    w = Window.partitionBy(*keys).orderBy(F.col("seq").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    walked = start.unionByName(steps).withColumn("run", F.sum("v").over(w))
    final = walked.groupBy(*keys).agg(
        F.max_by("run", F.coalesce("seq", F.lit(-(2**63)))).alias("amount"),
        F.min(F.when(F.col("seq").isNotNull(), F.col("run"))).alias("low"),
    )
    return (
        final.where(F.col("low").isNull() | (F.col("low") >= 0))
        .join(totals.select(*keys, "measure"), keys)
        .select(*keys, "amount", "measure")
    )


def column_widths(totals: DataFrame) -> DataFrame:
    """Per plan, the longest rendered amount, measure and ingredient."""
    return totals.groupBy("plan_id").agg(
        F.max(F.length(decimal_text("amount"))).cast("int").alias("amount_width"),
        F.max(F.length("measure")).cast("int").alias("measure_width"),
        F.max(F.length("ingredient")).cast("int").alias("name_width"),
    )


def sort_ingredients(totals: DataFrame) -> DataFrame:
    """Number each plan's rows from 1 in code-point order of ingredient.

    A plan's list has one row per distinct ingredient, so each window
    partition is bounded by the ingredient vocabulary, not by the log."""
    w = Window.partitionBy("plan_id").orderBy("ingredient")
    return totals.select(
        "plan_id",
        F.row_number().over(w).cast("int").alias("line_no"),
        "ingredient",
        "amount",
        "measure",
    )


def report_lines(totals: DataFrame) -> DataFrame:
    """Each plan's list as aligned text lines in code-point order of
    ingredient, in one pass: the line numbers and the column widths are
    window functions over the same per-plan partition (a plan's distinct
    ingredients), so the list is computed and shuffled once."""
    per_plan = Window.partitionBy("plan_id")
    ordered = per_plan.orderBy("ingredient")
    amount_text = decimal_text("amount")
    j = totals.select(
        "plan_id",
        F.row_number().over(ordered).cast("int").alias("line_no"),
        amount_text.alias("amount_text"),
        "measure",
        "ingredient",
        F.max(F.length(amount_text)).over(per_plan).alias("amount_width"),
        F.max(F.length("measure")).over(per_plan).alias("measure_width"),
        F.max(F.length("ingredient")).over(per_plan).alias("name_width"),
    )
    return j.select("plan_id", "line_no", _line("amount_text").alias("text"))


def _line(amount_text: str) -> Column:
    return F.concat(
        F.lit("| "),
        pad_left(F.col(amount_text), F.col("amount_width")),
        F.lit(" | "),
        centre(F.col("measure"), F.col("measure_width")),
        F.lit("  | "),
        pad_right(F.col("ingredient"), F.col("name_width")),
        F.lit("  |"),
    )


def fixed_width_report(sorted_list: DataFrame, widths: DataFrame) -> DataFrame:
    """Aligned text lines from a numbered list and its column widths: amount
    right-aligned, measure centred (odd space on the left), ingredient
    left-aligned."""
    j = sorted_list.join(widths, "plan_id").withColumn("amount_text", decimal_text("amount"))
    return j.select("plan_id", "line_no", _line("amount_text").alias("text"))
