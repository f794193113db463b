"""Stored tables by name, and written intermediate tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared work folder and read it back.

    Later steps that use it several times then neither repeat its work nor
    depend on an executor that may be lost."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(docs: DataFrame) -> DataFrame:
    """Documents with the column ``row``, which tells all rows apart, as a doc_id
    may be null or stand in several rows.

    A row read from a file has its place there; no text is copied for it.  Rows
    that come from elsewhere are written and numbered."""
    try:
        return docs.select("*", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("row"))
    except AnalysisException:
        return written(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def sampled(df: DataFrame, rows: int, group: str) -> DataFrame:
    """About ``rows`` rows of each value of ``group``, which has few values,
    chosen by the hash of their doc_id: all of a value that has no more.

    The share to keep follows from the counts, so no rows are sorted or sent
    anywhere to choose them."""
    counts = {r[group]: r["count"] for r in df.groupBy(group).count().collect()}
    space = 1 << 40
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(space))
    keep = F.lit(False)
    for value, count in counts.items():
        keep |= (F.col(group) == value) & (place < F.lit(space * min(rows, count) // count))
    return df.where(keep)
