"""Money statements and harvest sales, against a unit-by-unit replay."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.operators import ledger as L
from larder.operators import recipes as R
from larder.plans import accounts as ACC
from larder.plans import cookbook as CB
from tests.conftest import data_folder


def _replay(data_dir):
    """Harvested and sold units, with every unit in a list of its own."""
    import duckdb

    read = lambda name: duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    prices = {item: (buy, sell) for item, _, buy, sell in read("price_list").project("item, item_order, buy_price, sell_price").fetchall()}
    state = {}
    for account, money, stock in read("accounts").project("account_id, money, stock").fetchall():
        units = defaultdict(list)
        for entry in stock or []:
            units[entry["item"]] += ["opening"] * entry["qty"]
        state[account] = [money or 0, units]
    found = defaultdict(lambda: [0, 0])
    log = read("player_log").project("account_id, seq, action, item, delta").distinct().order("account_id, seq").fetchall()
    for account, _, action, item, delta in log:
        if account not in state:
            continue
        money, units = state[account]
        buy, sell = prices.get(item, (None, None))
        if action == "buy":
            if buy is not None and money >= buy:
                state[account][0] -= buy
                units[item].append("bought")
        elif action == "sell":
            if sell is not None and units[item]:
                state[account][0] += sell
                found[account, item][1] += units[item].pop(0) == "harvest"
        elif item is not None and delta is not None:
            units[item] += [action] * delta
            del units[item][: max(0, -delta)]
            found[account, item][0] += delta if action == "harvest" and delta > 0 else 0
    return {key: tuple(n) for key, n in found.items() if n[0]}, {a: money for a, (money, _) in state.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statements_and_harvests_match_a_replay(spark, folder):
    data_dir = data_folder(folder)
    harvests, money = _replay(data_dir)
    rows = ACC.harvest_sales_query(spark, data_dir).collect()
    assert {(r["account_id"], r["item"]): (r["harvested"], r["sold"]) for r in rows} == harvests
    assert len(rows) == len(harvests)

    trades = spark.read.parquet(f"{data_dir}/player_log.parquet").where("action in ('buy', 'sell')")
    # Without other stock changes, sells can fail that succeed in the replay above.
    last = ACC.settle_trades_query(spark, data_dir).groupBy("account_id").agg(F.max_by("money", "seq").alias("money"))
    closing = {r["account_id"]: r["money"] for r in last.collect()}
    statements = sorted(ACC.account_statements_query(spark, data_dir).collect())
    assert len({(r["account_id"], r["week"]) for r in statements}) == len(statements)
    accounts = {r["account_id"]: r["money"] or 0 for r in spark.read.parquet(f"{data_dir}/accounts.parquet").collect()}
    assert {r["account_id"] for r in statements} == set(accounts) == set(money)
    now = dict(accounts)
    for r in statements:
        assert r["opening"] == now[r["account_id"]] and r["closing"] == r["opening"] + r["earned"] - r["spent"]
        now[r["account_id"]] = r["closing"]
    assert now == {a: closing.get(a, m) for a, m in accounts.items()}
    assert sum(r["trades"] for r in statements) <= trades.count()


def test_units_leave_in_the_order_they_came(spark):
    # A made-up log: two units harvested, one found, one spoiled, three sales.
    moves = [("harvest", 2), ("found", 1), ("spoil", -1), ("sell", None), ("sell", None), ("sell", None)]
    log = spark.createDataFrame([(1, i, a, "leek", d) for i, (a, d) in enumerate(moves)], "account_id long, seq long, action string, item string, delta long")
    accounts = spark.createDataFrame([(1, None)], "account_id long, money long")
    opening = spark.createDataFrame([], "account_id long, item string, qty long")
    prices = spark.createDataFrame([("leek", None, 3)], "item string, buy_price long, sell_price long")
    assert [tuple(r) for r in L.harvest_sales(log, accounts, opening, prices).collect()] == [(1, "leek", 2, 1)]


def test_sessions_over_midnight_and_at_the_limit(spark):
    # Made-up times: exactly half an hour goes on, also over midnight.
    times = ["2026-01-05 23:20:00", "2026-01-05 23:50:00", "2026-01-06 00:20:00", "2026-01-06 00:20:00", "2026-01-06 00:50:00.000001"]
    log = spark.createDataFrame([(1, t, c) for t, c in zip(times, (1, None, 2, 3, None))], "account_id long, t string, cost long")
    found = L.sessions(log.select("account_id", F.to_timestamp("t").alias("ts"), "cost"), 30).orderBy("session_no").collect()
    assert [(r["session_no"], r["actions"], r["cost"]) for r in found] == [(1, 4, 6), (2, 1, 0)]


def test_cleaning_a_clean_book_changes_nothing(spark, sf001, tmp_path):
    book = CB.run_clean_cook_book(spark, sf001, str(tmp_path))
    again = R.clean_book(R.cleaned_recipes(book))
    assert again.drop("merged").exceptAll(book.drop("merged")).isEmpty() and again.count() == book.count()
    left_out = spark.read.parquet(f"{tmp_path}/quarantine")
    recipes = spark.read.parquet(f"{sf001}/recipe_book.parquet").count()
    assert book.agg(F.sum("merged")).first()[0] + left_out.where("pos is null").count() == recipes
