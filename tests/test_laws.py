"""Laws and brute-force checks for the queries plain SQL cannot state:
seeded draws, approximate statistics, trade settlement and text rendering."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.operators import cards as CARDS
from larder.plans import accounts as ACC
from larder.plans import cards as CP
from larder.plans import console as CON
from larder.plans import cookbook as CB
from larder.plans.farms import farm_cells
from larder.session import stored
from larder.sources.tables import Tables
from tests.conftest import data_folder


def test_sample_per_group_laws(spark, sf001):
    deck = Tables(spark, sf001).card_piles.where("pile = 'deck'").toPandas()
    a = CP.sample_per_group_query(spark, sf001, seed=1).toPandas()
    b = CP.sample_per_group_query(spark, sf001, seed=2).toPandas()
    again = CARDS.sample_per_group(
        Tables(spark, sf001).card_piles.where("pile = 'deck'").repartition(3, "card_id"), seed=1
    ).toPandas()
    assert sorted(a.card_id) == sorted(deck.card_id)
    size = deck.groupby("player_id").size()
    picked = a[a.picked].groupby("player_id").size().reindex(size.index, fill_value=0)
    assert (picked == size.clip(upper=5)).all()
    merged = a.merge(deck, on=["player_id", "card_id"])
    for _, g in merged[~merged.picked].groupby("player_id"):
        assert list(g.sort_values("pos").rest_pos) == list(range(len(g)))

    def key(df):
        return set(df[df.picked].card_id)

    assert key(a) == key(again)
    assert key(a) != key(b)


def test_sample_with_topup_and_end_turn_laws(spark, sf001):
    piles = Tables(spark, sf001).card_piles.toPandas()
    for dealt in (CP.sample_with_topup_query(spark, sf001).toPandas(), CP.end_turn_and_deal_query(spark, sf001).toPandas()):
        owners = piles if len(dealt) == len(piles) else piles[piles.pile != "hand"]
        assert sorted(dealt.card_id) == sorted(owners.card_id)
        for pid, g in dealt.groupby("player_id"):
            total = len(owners[owners.player_id == pid])
            assert (g.pile == "hand").sum() == min(5, total)
            for pile in ("deck", "discard"):
                assert sorted(g[g.pile == pile].pos) == list(range((g.pile == pile).sum()))
    again = CP.end_turn_and_deal_query(spark, sf001).toPandas()
    first = CP.end_turn_and_deal_query(spark, sf001).toPandas()
    assert first.sort_values("card_id").reset_index(drop=True).equals(again.sort_values("card_id").reset_index(drop=True))


def test_transfer_pool_laws(spark, sf001):
    piles = Tables(spark, sf001).card_piles
    once = CARDS.transfer_pool(piles).toPandas()
    twice = CARDS.transfer_pool(CARDS.transfer_pool(piles)).toPandas()
    assert len(once) == piles.count()
    cols = ["card_id", "pile", "pos"]
    assert once.sort_values("card_id")[cols].reset_index(drop=True).equals(
        twice.sort_values("card_id")[cols].reset_index(drop=True)
    )
    p = piles.toPandas()
    holders = set(p[p.pile == "hand"].player_id)
    moved = once[~once.player_id.isin(holders)]
    assert (moved.pile != "discard").all()


def _rank_ok(values, got, q, n):
    s = np.sort(np.asarray(values, dtype=float))
    want = math.ceil(q * n)
    ranks = np.nonzero(s == got)[0] + 1
    tol = max(1, 0.01 * n)
    return len(ranks) > 0 and (abs(ranks - want) <= tol).any()


def test_approx_amount_quantiles(spark, sf001):
    got = CB.approx_amount_quantiles_query(spark, sf001).toPandas()
    items = CB.explode_ingredients_query(spark, sf001).where("valid").toPandas()
    groups = {k: g.amount.values for k, g in items.groupby(["ingredient", "measure"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.ingredient, r.measure)]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, r.n) and _rank_ok(vals, r.p90, 0.9, r.n)


def test_approx_damage_quantiles(spark, sf001):
    got = ACC.approx_damage_quantiles_query(spark, sf001).toPandas()
    log = Tables(spark, sf001).player_log.where("action = 'hit' and damage is not null")
    hits = log.select("account_id", "seq", "day", "damage").distinct().toPandas()
    for r in got.itertuples():
        vals = hits[hits.day == r.day].damage.values
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, r.n) and _rank_ok(vals, r.p95, 0.95, r.n)


def _within(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_approx_distinct_counts(spark, sf001):
    got = CB.approx_distinct_ingredients_query(spark, sf001).toPandas()
    items = CB.explode_ingredients_query(spark, sf001).where("valid").toPandas()
    exact = items.groupby("measure").agg(d=("ingredient", "nunique"), p=("ingredient", "size"))
    for r in got.itertuples():
        assert _within(r.distinct_ingredients, exact.loc[r.measure, "d"]) and r.pieces == exact.loc[r.measure, "p"]
    act = ACC.approx_daily_active_accounts_query(spark, sf001).toPandas()
    log = Tables(spark, sf001).player_log.toPandas()
    ex = log.groupby(["day", "action"]).agg(a=("account_id", "nunique"), n=("account_id", "size"))
    assert len(act) == len(ex)
    for r in act.itertuples():
        assert _within(r.active, ex.loc[(r.day, r.action), "a"]) and r.rows == ex.loc[(r.day, r.action), "n"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settle_trades_brute_force(spark, folder):
    sf001 = data_folder(folder)
    t = Tables(spark, sf001)
    got = ACC.settle_trades_query(spark, sf001).toPandas().set_index(["account_id", "seq"])
    log = t.player_log.where("action in ('buy','sell')").select("account_id", "seq", "action", "item").distinct().toPandas()
    accounts = t.accounts.toPandas()
    prices = {r.item: r for r in t.price_list.toPandas().itertuples()}
    checked = 0
    for acc in accounts.itertuples():
        money = 0 if pd.isna(acc.money) else int(acc.money)
        stock = defaultdict(int)
        for e in acc.stock if acc.stock is not None else []:
            stock[e["item"]] += e["qty"]
        for tr in log[log.account_id == acc.account_id].sort_values("seq").itertuples():
            p = prices.get(tr.item)
            ok = False
            if tr.action == "buy" and p is not None and not pd.isna(p.buy_price) and money >= p.buy_price:
                money -= int(p.buy_price)
                stock[tr.item] += 1
                ok = True
            elif tr.action == "sell" and p is not None and not pd.isna(p.sell_price) and stock[tr.item] > 0:
                money += int(p.sell_price)
                stock[tr.item] -= 1
                ok = True
            row = got.loc[(acc.account_id, tr.seq)]
            assert (row.accepted, row.money, row.qty) == (ok, money, stock[tr.item])
            checked += 1
    assert checked == len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rendered_widths_and_lines(spark, folder):
    sf001 = data_folder(folder)
    lists = CON.shopping_list(spark, sf001).toPandas()

    def text(x):
        return np.format_float_positional(x, unique=True, trim="0")

    widths = CON.column_widths_query(spark, sf001).toPandas().set_index("plan_id")
    report = CON.fixed_width_report_query(spark, sf001).toPandas()
    for pid, g in lists.groupby("plan_id"):
        a = max(len(text(x)) for x in g.amount)
        m = max(len(x) for x in g.measure)
        n = max(len(x) for x in g.ingredient)
        assert tuple(widths.loc[pid]) == (a, m, n)
        lines = report[report.plan_id == pid].sort_values("line_no").text.tolist()
        want = []
        for r in g.sort_values("ingredient", key=lambda s: s.map(lambda v: [ord(c) for c in v])).itertuples():
            gap = m - len(r.measure)
            centred = " " * (gap - gap // 2) + r.measure + " " * (gap // 2)
            want.append(f"| {text(r.amount).rjust(a)} | {centred}  | {r.ingredient.ljust(n)}  |")
        assert lines == want


def test_replay_farm_log_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    state = stored(ACC.replay_farm_log_query(spark, sf001), "end-state")
    got = state.where("part = 'account'").toPandas().set_index("account_id")
    log = (
        t.player_log.select("account_id", "seq", "day", "action", "item", "delta", "cost").distinct().toPandas()
    )
    refused = set()
    prices = {r.item: r for r in t.price_list.toPandas().itertuples()}
    for acc in t.accounts.toPandas().itertuples():
        rows = log[log.account_id == acc.account_id].sort_values("seq")
        if rows.empty:
            assert acc.account_id not in got.index
            continue
        money = 0 if pd.isna(acc.money) else int(acc.money)
        stock = defaultdict(int)
        for e in acc.stock if acc.stock is not None else []:
            stock[e["item"]] += e["qty"]
        day, energy, admitted, rejected, trades = None, None, 0, 0, 0
        for r in rows.itertuples():
            if r.day != day:
                day, energy = r.day, acc.daily_quota
            if not pd.isna(r.cost):
                if r.cost > energy:
                    rejected += 1
                    refused.add((r.account_id, r.seq))
                    continue
                energy -= int(r.cost)
                admitted += 1
            p = prices.get(r.item)
            if r.action == "buy":
                if p is not None and not pd.isna(p.buy_price) and money >= p.buy_price:
                    money -= int(p.buy_price)
                    stock[r.item] += 1
                    trades += 1
            elif r.action == "sell":
                if p is not None and not pd.isna(p.sell_price) and stock[r.item] > 0:
                    money += int(p.sell_price)
                    stock[r.item] -= 1
                    trades += 1
            elif r.item is not None and not pd.isna(r.delta):
                stock[r.item] = max(0, stock[r.item] + int(r.delta))
        row = got.loc[acc.account_id]
        assert (row.money, row.last_day, row.energy_left, row.admitted, row.rejected, row.trades) == (
            money, day, energy, admitted, rejected, trades
        )
        assert dict(row.stock) == {k: v for k, v in stock.items() if v > 0 and k is not None}

    # Tiles and crops change in time order over all accounts.
    tiles = {(c.grid_id, c.row, c.col): c.tile for c in farm_cells(spark, sf001).collect()}
    crops = {p.occupant_id: p for p in t.plantings.collect()}
    planted_cells = {(p.grid_id, p.row, p.col) for p in crops.values()}
    regrow = {k.kind: k.regrow_days for k in t.crop_kinds.collect()}
    want, gone, changes, harvested = defaultdict(lambda: [0, 0, 0]), set(), defaultdict(int), {}
    columns = ["ts", "account_id", "seq", "action", "grid_id", "row", "col", "occupant_id", "day"]
    for _, account, seq, action, *cell, occupant, day in sorted(t.player_log.where("grid_id is not null").select(columns).distinct().collect(), key=lambda r: r[:3]):
        cell = tuple(cell)
        if (account, seq) in refused:
            continue
        if action == "till" and tiles.get(cell) == "U":
            tiles[cell] = "S"
            want[account][0] += 1
            changes[cell] += 1
        elif action == "untill" and tiles.get(cell) == "S" and cell not in planted_cells:
            tiles[cell] = "U"
            want[account][0] += 1
            changes[cell] += 1
        elif action == "plant":
            want[account][1] += 1
        elif action in ("harvest", "remove") and occupant in crops and occupant not in gone:
            if action == "harvest":
                harvested[occupant] = max(day, harvested.get(occupant, 0))
            if action == "remove" or regrow.get(crops[occupant].kind, "unknown") is None:
                gone.add(occupant)
                want[account][2] += 1
    assert gone and refused
    for account, row in got.iterrows():
        assert [row.tiles_changed, row.crops_planted, row.crops_ended] == want[account]

    kinds = {k.kind: k for k in t.crop_kinds.collect()}
    standing = {}
    for occupant, p in crops.items():
        age, kind, stage = 84 - p.start_day, kinds.get(p.kind), None
        if occupant in gone or age < 0:
            continue
        if kind:
            stage = next(b.stage for b in kind.bands if b.from_age <= age <= b.to_age)
            if stage >= kind.ready_stage and 84 - harvested.get(occupant, -99) < (kind.regrow_days or 0):
                stage = kind.ready_stage - 1
        standing[p.grid_id, p.row, p.col] = (occupant, p.kind, stage)
    cells = {
        (c.grid_id, c.row, c.col): (c.tile, c.changes, c.occupant_id, c.kind, c.stage)
        for c in state.where("part = 'cell'").collect()
    }
    assert cells == {
        cell: (tiles.get(cell), changes[cell] if cell in tiles else None, *standing.get(cell, (None, None, None)))
        for cell in tiles.keys() | standing.keys()
    }


def test_deals_do_not_depend_on_partitioning(spark, sf001):
    piles = Tables(spark, sf001).card_piles
    cols = ["card_id", "pile", "pos"]
    for deal in (CARDS.sample_with_topup, CARDS.end_turn_and_deal):
        a = deal(piles).toPandas().sort_values("card_id")[cols].reset_index(drop=True)
        b = deal(piles.repartition(11, "card")).toPandas().sort_values("card_id")[cols].reset_index(drop=True)
        assert a.equals(b)
        c = deal(piles, seed=99).toPandas().sort_values("card_id")[cols].reset_index(drop=True)
        assert not a.equals(c)
