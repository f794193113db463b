"""From raw documents to a tokenised training mixture, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  It is written
as Parquet and read again before the next stage, so a stage never repeats the
work of those before it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.contamination import contaminated_documents
from larder.llm.mixture import mixed_documents
from larder.llm.near_duplicates import near_duplicates
from larder.llm.quality import good_documents, learnable_labels
from larder.llm.tables import placed, table, written
from larder.llm.token_files import store_tokens
from larder.session import lookup_side

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Placed documents but for the given rows, without moving them if these are few."""
    return docs.join(lookup_side(rows.select("row").distinct()), "row", "left_anti").select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines are mostly good; each row is judged by itself.  A
    null text is judged as an empty one."""
    labels = learnable_labels(table(spark, data_dir, "labels"))
    return good_documents(docs.select(*COLUMNS), table(spark, data_dir, "documents"), labels)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row: that with the smallest id, null
    last.  Texts that are null or have no words are one group."""
    docs = placed(docs.select(*COLUMNS))
    # Orders rows by doc_id, null last, and tells apart those that share one.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "row")
    groups = near_duplicates(docs.select(place.alias("doc_id"), "text"), shingle_words=4, max_distance=4)
    return without(docs, groups.where("doc_id.row != component_id.row").select("doc_id.row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no test item; each row is judged by itself, and null
    texts stay."""
    docs = placed(docs.select(*COLUMNS))
    found = contaminated_documents(docs.select(F.col("row").alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    return without(docs, found.withColumnRenamed("doc_id", "row"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What the mixture of sources takes of each row; rows of which it takes
    nothing, like those without words, go."""
    return mixed_documents(docs.select(*COLUMNS))


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files; one row per document describes where
    its ids are."""
    return store_tokens(docs)


STAGES = [
    ("keep_good", keep_good),
    ("keep_one_of_each", keep_one_of_each),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
    ("write_token_files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace("_", "-"))
    return docs
