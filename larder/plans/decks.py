"""Encounter-file jobs: load sectioned record files, number and summarise
monsters per file and section."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import records as REC
from larder.sources.tables import Tables
from larder.sources.text_files import read_whole_files


def deck_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return REC.parse_sections(Tables(spark, data_dir).deck_files)


def load_deck_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed record rows per section, with empty sections and bad lines."""
    return deck_records(spark, data_dir).select(*REC.RECORD_COLUMNS)


def run_load_deck_files(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Store the record table and put error rows, with their file, line
    number and text, in a quarantine table.  ``files`` is (file, content),
    for example from ``read_deck_folder``.  Both tables are overwritten."""
    recs = REC.parse_sections(files)
    recs.select(*REC.RECORD_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/records")
    recs.where(F.col("status") == "error").select("file", "line_no", "line").write.mode("overwrite").parquet(
        f"{out_dir}/records_quarantine"
    )
    return spark.read.parquet(f"{out_dir}/records")


def read_deck_folder(spark: SparkSession, path: str) -> DataFrame:
    """Encounter files from a folder, one row per file with its path."""
    return read_whole_files(spark, path, "file", "content")


def read_sectioned_text(spark: SparkSession, path: str, header: str = "Encounter") -> DataFrame:
    """Typed records of every sectioned text file under ``path``."""
    return REC.parse_sections(read_whole_files(spark, path, "file", "content"), header).select(*REC.RECORD_COLUMNS)


def number_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return REC.number_records(deck_records(spark, data_dir))


def encounter_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return REC.encounter_summary(deck_records(spark, data_dir))


def monster_kind_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return REC.kind_stats(deck_records(spark, data_dir))
