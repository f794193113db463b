"""Farm jobs: load grids, overlay plantings, apply logged tile updates,
stage crops by age and close the farming period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import grids as G
from larder.operators.ledger import dedupe_log
from larder.sources.tables import Tables
from larder.sources.text_files import read_whole_files

# Last day of the logged period, and how far the forecast looks ahead.
CLOSE_DAY = 84
FORECAST_DAYS = 7


def read_char_grid(spark: SparkSession, path: str) -> DataFrame:
    """Cells of every character-grid file under ``path``; the file path is
    the grid id."""
    return G.grid_cells(read_whole_files(spark, path, "grid_id", "content"))


def farm_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.grid_cells(Tables(spark, data_dir).farm_maps)


def load_farm_maps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return farm_cells(spark, data_dir)


def run_load_farm_maps(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the cell table partitioned by farm (overwritten as a whole)."""
    farm_cells(spark, data_dir).repartition("grid_id").write.mode("overwrite").partitionBy("grid_id").parquet(
        out_dir
    )
    return spark.read.parquet(out_dir)


def grid_dimensions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.grid_dimensions(farm_cells(spark, data_dir))


def overlay_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.overlay_grid(farm_cells(spark, data_dir), Tables(spark, data_dir).plantings)


def free_cells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.free_cells(farm_cells(spark, data_dir), Tables(spark, data_dir).plantings)


def tile_updates(log: DataFrame) -> DataFrame:
    """Logged till and untill actions on a cell, copies dropped."""
    return (
        dedupe_log(log.where(F.col("action").isin("till", "untill")), "grid_id", "row", "col", "ts", "action")
        .where(F.col("grid_id").isNotNull() & F.col("row").isNotNull() & F.col("col").isNotNull())
        .select("grid_id", "row", "col", "ts", "account_id", "seq", F.col("action").alias("op"))
    )


def updated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return G.apply_cell_updates(farm_cells(spark, data_dir), tile_updates(t.player_log), t.plantings)


def apply_cell_updates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return updated_cells(spark, data_dir)


def harvests(log: DataFrame) -> DataFrame:
    return log.where((F.col("action") == "harvest") & F.col("occupant_id").isNotNull()).select(
        "occupant_id", "day"
    )


def staged_plantings(spark: SparkSession, data_dir: str, as_of_day: int = CLOSE_DAY) -> DataFrame:
    t = Tables(spark, data_dir)
    last = G.latest_harvests(harvests(t.player_log), as_of_day)
    return G.stage_by_age(t.plantings, t.crop_kinds, last, F.lit(as_of_day).cast("long"))


def stage_by_age_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_plantings(spark, data_dir).select(
        "occupant_id", "grid_id", "kind", "age", "stage", "last_harvest_day"
    )


def ready_yield_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.ready_yield(staged_plantings(spark, data_dir))


def harvest_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units becoming ready on each of the next days if nothing is harvested:
    every planting is staged once per forecast day (a fixed fan-out of
    FORECAST_DAYS rows per planting), using harvests up to the close day."""
    t = Tables(spark, data_dir)
    last = G.latest_harvests(harvests(t.player_log), CLOSE_DAY)
    days = F.sequence(F.lit(CLOSE_DAY + 1).cast("long"), F.lit(CLOSE_DAY + FORECAST_DAYS).cast("long"))
    fanned = t.plantings.withColumn("day", F.explode(days))
    staged = G.stage_by_age(fanned, t.crop_kinds, last, F.col("day"), keep=("day",))
    return (
        staged.where(F.col("stage") == F.col("ready_stage"))
        .groupBy("grid_id", "day", "product")
        .agg(F.count(F.lit(1)).alias("ready"), F.sum("qty").cast("long").alias("units"))
    )


def farm_day_close_query(spark: SparkSession, data_dir: str, as_of_day: int = CLOSE_DAY) -> DataFrame:
    """Per-cell snapshot at the close of the period: final tile and its label,
    and the staged planting standing on the cell, if any."""
    tiles = updated_cells(spark, data_dir)
    staged = staged_plantings(spark, data_dir, as_of_day).select(
        *G.CELL, "occupant_id", "kind", "stage", "ready_stage"
    )
    return tiles.join(staged, G.CELL, "left").select(
        *G.CELL,
        "tile",
        G.tile_label("tile").alias("label"),
        "occupant_id",
        "kind",
        "stage",
        F.coalesce(F.col("stage") == F.col("ready_stage"), F.lit(False)).alias("ready"),
    )


def run_farm_day_close(spark: SparkSession, data_dir: str, out_dir: str, as_of_day: int = CLOSE_DAY) -> DataFrame:
    """Store the snapshot under ``close_day=<day>``, overwriting only that
    day's partition; a rerun after a stop rewrites the same partition."""
    snap = farm_day_close_query(spark, data_dir, as_of_day).withColumn("close_day", F.lit(as_of_day).cast("long"))
    (
        snap.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("close_day")
        .parquet(out_dir)
    )
    return spark.read.parquet(out_dir).where(F.col("close_day") == as_of_day)


def tile_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.tile_mix(farm_cells(spark, data_dir), Tables(spark, data_dir).plantings)


def planting_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return G.planting_summary(t.plantings, t.crop_kinds)
