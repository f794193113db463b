"""Cook-book operators: parse ingredient text, assemble drafts, look recipes up.

Recipes store their ingredients as one comma-joined string of pieces
``AMOUNT MEASURE NAME``.  Parsing is a pure per-row projection (no shuffle);
look-ups are aggregations keyed by name or recipe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import scan
from larder.functions.text import clean_name, parse_piece, single_spaced


def explode_ingredients(recipes: DataFrame) -> DataFrame:
    """One typed row per comma-separated piece of ``ingredients``.

    Every comma splits (empty pieces are kept; an empty string is one empty
    piece), ``pos`` counts pieces from 0 and repeats stay separate rows.
    Output: recipe_seq, pos, amount, measure, ingredient, valid, piece."""
    pieces = recipes.select(
        "recipe_seq", F.posexplode(F.split("ingredients", ",", -1)).alias("pos", "piece")
    )
    return pieces.select(
        "recipe_seq",
        F.col("pos").cast("int").alias("pos"),
        parse_piece("piece").alias("p"),
        "piece",
    ).select("recipe_seq", "pos", "p.amount", "p.measure", "p.ingredient", "p.valid", "piece")


def parse_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse a column of single ingredient lines in bulk, keeping other columns."""
    return df.withColumn("__p", parse_piece(line_col)).select(
        *[c for c in df.columns if c != line_col],
        "__p.amount",
        "__p.measure",
        "__p.ingredient",
        "__p.valid",
    )


def assemble_recipes(lines: DataFrame) -> DataFrame:
    """Join each draft's lines with commas in ``pos`` order, stopping at the
    first empty line.  Input: draft_id, name, pos, line.  Output: draft_id,
    name, ingredients, n_lines.  Lines are passed through untouched.

    One aggregation per draft; a draft is as long as what was typed into it."""
    grouped = lines.groupBy("draft_id").agg(
        F.min("name").alias("name"),
        F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("ls"),
    )
    stop = F.array_min(F.transform(F.filter("ls", lambda x: x["line"] == ""), lambda x: x["pos"]))
    kept = F.filter("ls", lambda x: stop.isNull() | (x["pos"] < stop))
    return grouped.select(
        "draft_id",
        "name",
        F.array_join(F.transform(kept, lambda x: x["line"]), ",").alias("ingredients"),
        F.size(kept).cast("int").alias("n_lines"),
    )


def list_recipes(recipes: DataFrame) -> DataFrame:
    """The book's names in entry order with a global line number, repeats kept.

    Numbering uses the chunked scan, so no single task sorts the whole book."""
    numbered = scan.ordinal(recipes.select("recipe_seq", "name"), [], "recipe_seq", "line_no")
    return numbered.select(F.col("line_no").cast("long"), "recipe_seq", "name")


def find_recipes(recipes: DataFrame) -> DataFrame:
    """For each exact name, the stored recipe with the smallest recipe_seq."""
    return recipes.groupBy("name").agg(
        F.min(F.struct("recipe_seq", "ingredients")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).select("name", "first.recipe_seq", "first.ingredients", "copies")


def first_by_name(recipes: DataFrame) -> DataFrame:
    """name -> smallest recipe_seq with exactly that name."""
    return recipes.groupBy("name").agg(F.min("recipe_seq").alias("recipe_seq"))


def ingredient_amounts(items: DataFrame) -> DataFrame:
    """Amount and measure of each ingredient's first valid occurrence in a
    recipe (no summing), with how often it occurs."""
    return (
        items.where("valid")
        .groupBy("recipe_seq", "ingredient")
        .agg(F.min(F.struct("pos", "amount", "measure")).alias("f"), F.count(F.lit(1)).alias("occurrences"))
        .select("recipe_seq", "ingredient", "f.amount", "f.measure", "occurrences")
    )


def append_rows(base: DataFrame, new: DataFrame, order: str, seq: str) -> DataFrame:
    """Append ``new`` after every row of ``base``: new rows get ``seq`` values
    above the largest existing one, assigned in ``order`` order.  Duplicate
    names are kept.  Output adds ``source`` ('book' or 'new')."""
    top = base.agg(F.coalesce(F.max(seq), F.lit(0))).first()[0]
    numbered = scan.ordinal(new, [], order, "__n")
    appended = numbered.withColumn(seq, F.lit(top) + F.col("__n")).drop("__n")
    return base.withColumn("source", F.lit("book")).unionByName(
        appended.withColumn("source", F.lit("new")), allowMissingColumns=True
    )


def duplicate_recipes(recipes: DataFrame) -> DataFrame:
    """Groups of rows with exactly the same name and ingredients text."""
    return (
        recipes.groupBy("name", "ingredients")
        .agg(
            F.min("recipe_seq").alias("first_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("recipe_seq")).alias("seqs"),
        )
        .where("copies >= 2")
        .select("name", "first_seq", "copies", "seqs")
    )


def cleaned_recipes(recipes: DataFrame) -> DataFrame:
    """Recipes as a cleaned book would hold them, one row for each given row.

    Names are cleaned as requests for them are; ``pieces`` are the ingredients
    that parse once their white space is in order, and ``dropped`` the others
    as they were, with their position."""
    pieces = F.split("ingredients", ",", -1)
    valid = lambda piece: parse_piece(single_spaced(piece))["valid"]
    placed = F.transform(pieces, lambda piece, pos: F.struct(pos.alias("pos"), piece.alias("piece")))
    return recipes.select(
        "recipe_seq",
        clean_name("name").alias("name"),
        F.transform(F.filter(pieces, valid), single_spaced).alias("pieces"),
        F.filter(placed, lambda p: ~valid(p["piece"])).alias("dropped"),
    )


def clean_book(cleaned: DataFrame) -> DataFrame:
    """The cleaned book: recipes with a name and an ingredient, and those equal
    in both as one, the first; ``merged`` counts them."""
    usable = cleaned.where((F.col("name") != "") & (F.size("pieces") > 0))
    return (
        usable.groupBy("name", F.array_join("pieces", ",").alias("ingredients"))
        .agg(F.min("recipe_seq").alias("recipe_seq"), F.count(F.lit(1)).alias("merged"))
        .select("recipe_seq", "name", "ingredients", "merged")
    )


def recipe_quality(items: DataFrame) -> DataFrame:
    """Per recipe: pieces, invalid pieces, repeated ingredients, mixed measures
    and the longest piece.  Pre-aggregates per (recipe, ingredient) first."""
    per_ing = items.groupBy("recipe_seq", "ingredient").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).alias("bad"),
        F.count_distinct("measure").alias("measures"),
        F.max(F.length("piece")).alias("longest"),
    )
    return per_ing.groupBy("recipe_seq").agg(
        F.sum("n").cast("int").alias("pieces"),
        F.sum("bad").cast("int").alias("invalid"),
        F.sum(F.when(F.col("ingredient").isNotNull(), F.col("n") - 1).otherwise(0)).cast("int").alias(
            "repeated"
        ),
        F.max(F.col("measures") >= 2).alias("mixed"),
        F.max("longest").cast("int").alias("longest"),
    )


def ingredient_index(items: DataFrame) -> DataFrame:
    """Inverted index: ingredient -> number of recipes, first recipe, measures."""
    return (
        items.where("valid")
        .groupBy("ingredient")
        .agg(
            F.count_distinct("recipe_seq").alias("recipes"),
            F.min("recipe_seq").alias("first_seq"),
            F.count_distinct("measure").alias("measures"),
        )
    )


def approx_distinct_ingredients(items: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per measure, a HyperLogLog estimate of distinct ingredient names.

    The DataSketches sketch keeps exact coupon lists for small groups, so
    counts up to a few hundred are exact; larger ones have about 0.8%
    standard error at the default size."""
    return (
        items.where("valid")
        .groupBy("measure")
        .agg(
            # The sketch skips empty strings, so every name gets a one-character
            # prefix: still one distinct input per distinct name, '' included.
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), "ingredient"), lg_config_k)).alias(
                "distinct_ingredients"
            ),
            F.count(F.lit(1)).alias("pieces"),
        )
    )


def approx_amount_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ingredient and measure: exact count and approximate p50 and p90
    amounts (values that occur, with rank error below 1/accuracy)."""
    return (
        items.where("valid")
        .groupBy("ingredient", "measure")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("ingredient", "measure", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
