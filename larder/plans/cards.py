"""Card-pile jobs: reproducible draws, top-up deals, pile moves and mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import cards as CARDS
from larder.sources.tables import Tables


def _piles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).card_piles


def sample_per_group_query(spark: SparkSession, data_dir: str, seed: int = CARDS.DEFAULT_SEED) -> DataFrame:
    deck = _piles(spark, data_dir).where(F.col("pile") == "deck")
    return CARDS.sample_per_group(deck, CARDS.HAND_SIZE, seed)


def sample_with_topup_query(spark: SparkSession, data_dir: str, seed: int = CARDS.DEFAULT_SEED) -> DataFrame:
    return CARDS.sample_with_topup(_piles(spark, data_dir), CARDS.HAND_SIZE, seed)


def transfer_pool_query(spark: SparkSession, data_dir: str) -> DataFrame:
    piles = _piles(spark, data_dir)
    return CARDS.transfer_pool(piles, "discard", "deck", "hand").select("player_id", "card_id", "pile", "pos", "card")


def end_turn_and_deal_query(spark: SparkSession, data_dir: str, seed: int = CARDS.DEFAULT_SEED) -> DataFrame:
    return CARDS.end_turn_and_deal(_piles(spark, data_dir), CARDS.HAND_SIZE, seed)


def run_end_turn_and_deal(
    spark: SparkSession, data_dir: str, out_dir: str, seed: int = CARDS.DEFAULT_SEED
) -> DataFrame:
    """Write the new pile table (overwritten; the same seed gives the same
    piles, so a rerun is harmless)."""
    piles = _piles(spark, data_dir)
    dealt = CARDS.end_turn_and_deal(piles, CARDS.HAND_SIZE, seed).join(
        piles.select("card_id", "card"), "card_id"
    )
    dealt.select("player_id", "pile", "pos", "card_id", "card").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def card_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return CARDS.card_mix(_piles(spark, data_dir))
