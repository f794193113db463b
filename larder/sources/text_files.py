"""Whole-file text sources.

Record files and character grids are read one file per row, keeping the
file's path, so the parsers in ``larder.operators`` see (path, text).  A file
is read by one task and must fit in its memory; many files are read in
parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_files(spark: SparkSession, path: str, id_col: str = "file", text_col: str = "content") -> DataFrame:
    """One row per file under ``path``: (id_col = full path, text_col = text).
    Empty files give no row."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias(id_col), F.col("value").alias(text_col)
    )
