"""Accounts that hold much of the log, cut into parts; all rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from larder.functions import scan
from larder.operators import ledger as L


def _settled_in_turn(trades, accounts, prices):
    """Each trade after the one before it."""
    out = {}
    for account, (money, stock) in accounts.items():
        stock = dict(stock)
        for seq, side, item in sorted((s, x, i) for a, s, x, i in trades if a == account):
            buy, sell = prices.get(item, (None, None))
            accepted = money >= buy if side == "buy" and buy is not None else side == "sell" and sell is not None and stock.get(item, 0) > 0
            if accepted:
                money += -buy if side == "buy" else sell
                stock[item] = stock.get(item, 0) + (1 if side == "buy" else -1)
            out[account, seq] = (accepted, money, stock.get(item, 0))
    return out


@pytest.mark.parametrize("money", [0, 300, 1_000_000])
@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_parts_of_an_account_settle_like_the_whole(spark, money, ranges):
    rng = random.Random(money + ranges)
    prices = {"seed": (10, None), "corn": (7, 5), "egg": (None, 3), "ring": (90, 80)}
    trades = [(1 if rng.random() < 0.8 else rng.randint(2, 9), s * s, rng.choice(["buy", "sell"]), rng.choice([*prices, "unknown"])) for s in range(3000)]
    accounts = {a: (money, {"corn": 4, "egg": 2} if a % 2 else {}) for a in range(1, 9)}
    found = L.settle_trades(
        spark.createDataFrame([(a, s, 1, x, i) for a, s, x, i in trades], "account_id long, seq long, day long, side string, item string"),
        spark.createDataFrame([(a, m or None) for a, (m, _) in accounts.items()], "account_id long, money long"),
        spark.createDataFrame([(a, i, q) for a, (_, s) in accounts.items() for i, q in s.items()], "account_id long, item string, qty long"),
        spark.createDataFrame([(i, *p) for i, p in prices.items()], "item string, buy_price long, sell_price long"),
        ranges,
    )
    assert {(r.account_id, r.seq): (r.accepted, r.money, r.qty) for r in found.collect()} == _settled_in_turn(trades, accounts, prices)


def test_ranges_follow_the_rows_and_not_their_times(spark):
    # A third of the rows belong to one key, a second or more apart in milliseconds.
    rows = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) as key", "id * id * 1000 as at", "id % 7 - 3 as change")
    cut = scan.stored_ranges(rows, ["key"], "at", 8)
    assert cut.select("key", scan.RANGE).distinct().where("key = 0").count() <= 4
    sums = scan.prefix_scan(cut, ["key"], "at", {"total": "change"}, ["total"]).where("key = 0").orderBy("at").collect()
    total, lowest = 0, 0
    for i, row in enumerate(sums):
        total += row["change"]
        lowest = total if i == 0 else min(lowest, total)
        assert (row["total"], row["total_min"]) == (total, lowest)
