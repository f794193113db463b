"""Card-pile operators: reproducible sampling, top-up deals and pile moves.

Piles are rows (player_id, pile, pos, card_id).  A draw ranks a player's
cards by a seeded 64-bit hash of card_id, so the choice depends only on the
seed and the data, never on partitioning.  Top-k per player runs as a
window with a group limit, which Spark applies before the shuffle, so at
most k rows per player and map task travel.  Renumbering the cards that stay
uses the chunked scan, so a huge pile never sits in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import scan
from larder.session import stored

DEFAULT_SEED = 20260105
HAND_SIZE = 5


def _draw_rank(seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), F.col("card_id"))


def pick_top(rows: DataFrame, k: int, seed: int, quota: Column | None = None) -> DataFrame:
    """Per player, the (at most) ``k`` cards with the smallest seeded hash, or
    fewer where ``quota`` (a per-row column, at most k) asks for fewer.
    Returns player_id, card_id, pos of the picked cards."""
    w = Window.partitionBy("player_id").orderBy(_draw_rank(seed), F.col("card_id"))
    ranked = rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k)
    if quota is not None:
        ranked = ranked.where(F.col("__rn") <= quota)
    return ranked.select("player_id", "card_id", "pos")


def mark_picked(rows: DataFrame, picked: DataFrame) -> DataFrame:
    """Flag picked rows and give the others ``rest_pos``: their rank from 0
    by pos among the unpicked rows of the player.

    The picked positions travel as one short array per player (at most k
    entries), so no row-level join on card_id is needed."""
    per_player = picked.groupBy("player_id").agg(F.collect_list("pos").alias("__picked"))
    ranked = scan.ordinal(rows, ["player_id"], "pos", "__r")
    j = ranked.join(per_player, "player_id", "left").withColumn(
        "__picked", F.coalesce("__picked", F.array().cast("array<bigint>"))
    )
    is_picked = F.array_contains("__picked", F.col("pos"))
    before = F.size(F.filter("__picked", lambda p: p < F.col("pos")))
    return j.withColumn("picked", is_picked).withColumn(
        "rest_pos", F.when(~is_picked, F.col("__r") - 1 - before).cast("long")
    ).drop("__picked", "__r")


def sample_per_group(deck: DataFrame, k: int = HAND_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pick min(k, deck size) cards per player; the rest keep their order.
    Output: player_id, card_id, picked, rest_pos."""
    deck = deck.select("player_id", "card_id", "pos")
    out = mark_picked(deck, pick_top(deck, k, seed))
    return out.select("player_id", "card_id", "picked", "rest_pos")


def _ranked(piles: DataFrame) -> DataFrame:
    """Deck, discard and hand cards as deck and discard pile: player_id, card_id,
    pile, pos (from 0 without gaps) and n_deck, the size of the deck.

    Hand cards go to the end of the discard pile, in order.  One scan in pos
    order gives all ranks and sizes, and is stored, so the piles are read once."""
    piles = piles.where(F.col("pile").isin("deck", "discard", "hand"))
    count = {f"__{p}": (F.col("pile") == p).cast("long") for p in ("deck", "discard", "hand")}
    # Cards of two piles may have one pos; that doesn't change ranks within a pile.
    scanned = scan.prefix_scan(piles.select("player_id", "card_id", "pile", "pos"), ["player_id"], "pos", count, totals=True)
    in_hand = F.col("pile") == "hand"
    rank = F.when(F.col("pile") == "deck", F.col("__deck")).when(in_hand, F.col("__discard_total") + F.col("__hand"))
    return stored(
        scanned.select(
            "player_id",
            "card_id",
            F.when(in_hand, "discard").otherwise(F.col("pile")).alias("pile"),
            (rank.otherwise(F.col("__discard")) - 1).alias("pos"),
            F.col("__deck_total").alias("n_deck"),
        ),
        "ranked-cards",
    )


def sample_with_topup(piles: DataFrame, k: int = HAND_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Deal k cards per player from the deck, topping up from the discard pile.

    With at least k deck cards, k are picked from the deck and the discard
    pile stays.  With fewer, the whole deck goes to the hand, min(k - D, R)
    discard cards are picked, the unpicked discard cards become the deck in
    order and the discard pile empties.  Existing hand cards are not output.
    Output: player_id, card_id, pile, pos.  Deck and discard are renumbered
    from 0 in original order; the hand (at most k cards) is numbered deck
    cards first, then by original pos."""
    return _dealt(_ranked(piles.where(F.col("pile") != "hand")), k, seed)


def _dealt(rows: DataFrame, k: int, seed: int) -> DataFrame:
    """Deal from ranked piles (see ``_ranked``).

    The pile a player draws from is the deck when it holds k cards and the
    discard pile otherwise; the draw is a top-k by seeded hash; every kept card's
    new pos is its old one minus the picked cards before it."""
    rich = F.col("n_deck") >= k
    source = F.when(rich, F.lit("deck")).otherwise(F.lit("discard"))
    candidates = rows.where(F.col("pile") == source)
    picked = pick_top(candidates, k, seed, quota=F.when(rich, F.lit(k)).otherwise(F.lit(k) - F.col("n_deck")))
    per_player = picked.groupBy("player_id").agg(F.collect_list("pos").alias("__picked"))
    ranked = rows.join(per_player, "player_id", "left")
    from_source = F.col("pile") == source
    is_picked = from_source & F.coalesce(F.array_contains("__picked", F.col("pos")), F.lit(False))
    picked_before = F.when(
        from_source, F.coalesce(F.size(F.filter("__picked", lambda p: p < F.col("pos"))), F.lit(0))
    ).otherwise(F.lit(0))
    new_pile = (
        F.when(is_picked, "hand")
        .when(~rich & (F.col("pile") == "deck"), "hand")
        .when(~rich & (F.col("pile") == "discard"), "deck")
        .otherwise(F.col("pile"))
    )
    # The hand holds the short deck, if any, and then the picked cards in order.
    new_pos = F.when(is_picked, picked_before + F.when(rich, 0).otherwise(F.col("n_deck"))).otherwise(F.col("pos") - picked_before)
    return ranked.select("player_id", "card_id", new_pile.alias("pile"), new_pos.cast("long").alias("pos"))


def transfer_pool(
    piles: DataFrame, src: str = "discard", dst: str = "deck", unless_held: str | None = "hand"
) -> DataFrame:
    """Move every ``src`` card to the end of ``dst`` in pos order.

    Players holding any ``unless_held`` card are left unchanged.  Moved
    cards get pos = (largest dst pos + 1, or 0) + their rank from 0 by pos.
    Idempotent: a second run finds nothing to move.

    One scan in pos order ranks the moved cards and tells, from its chunk totals,
    what the player holds and where ``dst`` ends, so the piles are read once."""
    pile, moves = F.col("pile"), F.col("pile") == src
    # Cards of two piles may have one pos; their order doesn't matter here.
    scanned = scan.prefix_scan(
        piles,
        ["player_id"],
        "pos",
        {"__r": moves.cast("long"), "__h": (pile == unless_held).cast("long") if unless_held else F.lit(0)},
        totals=True,
        largest={"__top": F.when(pile == dst, F.col("pos"))},
    )
    moved = moves & (F.col("__h_total") == 0)
    end = F.coalesce(F.col("__top") + 1, F.lit(0)) + F.col("__r") - 1
    new = {"pile": F.when(moved, dst).otherwise(pile), "pos": F.when(moved, end).otherwise(F.col("pos")).cast("long")}
    return scanned.select(*[new[c].alias(c) if c in new else c for c in piles.columns])


def end_turn_and_deal(piles: DataFrame, k: int = HAND_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Discard every hand (to the end of the discard pile, in hand order),
    then deal a new hand of k with top-up.  One row per input card."""
    return _dealt(_ranked(piles), k, seed)


def card_mix(piles: DataFrame) -> DataFrame:
    """Per player and card name: counts in deck, hand and discard, and total."""
    wide = (
        piles.groupBy("player_id", "card")
        .pivot("pile", ["deck", "hand", "discard"])
        .agg(F.count(F.lit(1)))
        .na.fill(0, ["deck", "hand", "discard"])
    )
    return wide.select(
        "player_id",
        "card",
        F.col("deck").cast("long"),
        F.col("hand").cast("long"),
        F.col("discard").cast("long"),
        (F.col("deck") + F.col("hand") + F.col("discard")).cast("long").alias("total"),
    )
