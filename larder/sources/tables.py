"""Declared schemas and readers for the stored tables.

Every job reads its inputs with a declared schema, so a changed or damaged
file fails at the scan instead of being silently re-typed.  Tables are one
Parquet dataset each, named ``<table>.parquet`` inside a data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "recipe_book": "recipe_seq bigint, name string, ingredients string, added_at timestamp",
    "recipe_drafts": "draft_id bigint, name string, pos int, line string",
    "plan_commands": "plan_id bigint, seq bigint, ts timestamp, entry string",
    "deck_files": "file string, content string",
    "farm_maps": "grid_id string, content string",
    "plantings": "occupant_id bigint, grid_id string, row int, col int, kind string, start_day bigint",
    "accounts": (
        "account_id bigint, opened_at timestamp, money bigint, daily_quota bigint, block bigint, "
        "hp bigint, stock array<struct<item: string, qty: bigint>>"
    ),
    "player_log": (
        "account_id bigint, seq bigint, ts timestamp, day bigint, action string, item string, "
        "delta bigint, cost bigint, grid_id string, row int, col int, occupant_id bigint, "
        "damage bigint"
    ),
    "card_piles": "player_id bigint, pile string, pos bigint, card_id bigint, card string",
    "price_list": "item string, item_order int, buy_price bigint, sell_price bigint",
    "ingredient_prices": "ingredient string, measure string, unit_price double",
    "crop_kinds": (
        "kind string, seed_item string, "
        "bands array<struct<from_age: bigint, to_age: bigint, stage: int>>, "
        "ready_stage int, product string, qty bigint, regrow_days bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).player_log``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
