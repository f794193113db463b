"""Cook-book jobs: load and parse the book, assemble and publish drafts,
profile recipes and ingredients.

Each ``*_query(spark, data_dir)`` reads the stored tables of ``data_dir`` and
returns a DataFrame; each ``run_*`` job also writes its tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import recipes as R
from larder.sources.tables import Tables

ITEM_COLUMNS = ["recipe_seq", "pos", "amount", "measure", "ingredient", "valid"]


def parsed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every stored recipe, typed (with the raw piece)."""
    return R.explode_ingredients(Tables(spark, data_dir).recipe_book)


def explode_ingredients_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per comma-separated piece; nothing dropped."""
    return parsed_items(spark, data_dir).select(*ITEM_COLUMNS)


def load_cook_book_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed item table of the cook book (bad pieces flagged, not dropped)."""
    return explode_ingredients_query(spark, data_dir)


def run_load_cook_book(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the book with its declared schema, write the parsed item table to
    ``out_dir/items`` and the invalid pieces, with their recipe, to
    ``out_dir/items_quarantine``.  A bad piece never stops the job.  Both
    tables are overwritten, so a rerun gives the same result."""
    book = Tables(spark, data_dir).recipe_book
    items = R.explode_ingredients(book)
    items.select(*ITEM_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/items")
    bad = items.where(~F.col("valid")).join(book.select("recipe_seq", "name", "ingredients"), "recipe_seq")
    bad.select("recipe_seq", "pos", "piece", "name", "ingredients").write.mode("overwrite").parquet(
        f"{out_dir}/items_quarantine"
    )
    return spark.read.parquet(f"{out_dir}/items")


def parse_draft_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    drafts = Tables(spark, data_dir).recipe_drafts
    return R.parse_lines(drafts.select("draft_id", "pos", "line")).select(
        "draft_id", "pos", "amount", "measure", "ingredient", "valid"
    )


def assemble_recipes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.assemble_recipes(Tables(spark, data_dir).recipe_drafts)


def publish_drafts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole new book: stored rows, then assembled drafts in draft_id order
    with new recipe_seq values above every stored one."""
    t = Tables(spark, data_dir)
    drafts = R.assemble_recipes(t.recipe_drafts).select("draft_id", "name", "ingredients")
    book = t.recipe_book.select("recipe_seq", "name", "ingredients")
    out = R.append_rows(book, drafts, order="draft_id", seq="recipe_seq")
    return out.select(
        "recipe_seq", "name", "ingredients", F.when(F.col("source") == "new", "draft").otherwise("book").alias("source")
    )


def run_publish_drafts(spark: SparkSession, data_dir: str, book_dir: str) -> DataFrame:
    """Append assembled drafts to a stored cook book at ``book_dir``.

    The drafts already appended (tracked by draft_id in ``book_dir`` itself)
    are skipped, so a rerun after a stop appends each draft once.  The book is
    only created where there is nothing at ``book_dir``; if it can't be read,
    the job fails and leaves it as it is."""
    t = Tables(spark, data_dir)
    drafts = R.assemble_recipes(t.recipe_drafts)
    try:
        stored = spark.read.parquet(book_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        base = t.recipe_book.select(
            "recipe_seq", "name", "ingredients", F.lit(None).cast("long").alias("draft_id")
        )
        base.write.parquet(book_dir)
        stored = spark.read.parquet(book_dir)
    done = stored.where(F.col("draft_id").isNotNull()).select("draft_id")
    todo = drafts.join(done, "draft_id", "left_anti").select("draft_id", "name", "ingredients")
    appended = R.append_rows(stored.drop("draft_id").select("recipe_seq", "name", "ingredients"), todo, "draft_id", "recipe_seq")
    new_rows = appended.where(F.col("source") == "new").select("recipe_seq", "name", "ingredients", "draft_id")
    new_rows.write.mode("append").parquet(book_dir)
    return spark.read.parquet(book_dir)


def list_recipes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.list_recipes(Tables(spark, data_dir).recipe_book)


def find_recipes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.find_recipes(Tables(spark, data_dir).recipe_book)


def ingredient_amounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ingredient_amounts(parsed_items(spark, data_dir))


def duplicate_recipes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_recipes(Tables(spark, data_dir).recipe_book)


def recipe_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recipe_quality(parsed_items(spark, data_dir))


def ingredient_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ingredient_index(parsed_items(spark, data_dir))


def approx_distinct_ingredients_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_ingredients(parsed_items(spark, data_dir))


def approx_amount_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_amount_quantiles(parsed_items(spark, data_dir))


def clean_cook_book_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cook book with names that requests match and ingredients that parse."""
    return R.clean_book(R.cleaned_recipes(Tables(spark, data_dir).recipe_book))


def run_clean_cook_book(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the cleaned book to ``out_dir/book``, and what it leaves out to
    ``out_dir/quarantine``: each ingredient that doesn't parse, and each recipe
    without a name or an ingredient (``pos`` and ``piece`` are then NULL).

    The stored book stays as it is, and a rerun writes the same tables."""
    cleaned = R.cleaned_recipes(Tables(spark, data_dir).recipe_book)
    R.clean_book(cleaned).write.mode("overwrite").parquet(f"{out_dir}/book")
    pieces = cleaned.select("recipe_seq", F.inline("dropped"), F.lit("unparsed_ingredient").alias("reason"))
    reason = F.when(F.col("name") == "", "no_name").when(F.size("pieces") == 0, "no_ingredient")
    recipes = cleaned.select("recipe_seq", reason.alias("reason")).where("reason is not null")
    pieces.unionByName(recipes, allowMissingColumns=True).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/book")
