"""Worked examples on small rows built here, one or more per operator.

Recipe names, amounts, piles and grids below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from larder.functions.text import clean_name
from larder.operators import cards as CARDS
from larder.operators import console as C
from larder.operators import grids as G
from larder.operators import ledger as L
from larder.operators import records as REC
from larder.operators import recipes as R

SOUP = (1, "lentil soup", "250 g red lentils,1.5 l stock,1 large onion,0.25 tsp cumin")


def _key(t):
    return tuple((v is None, 0 if v is None else v) for v in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_parse_piece_examples(spark):
    df = spark.createDataFrame(
        [(0, "0.75 jar plum jam"), (1, "2 eggs"), (2, "1  g x"), (3, ""), (4, "5"), (5, " 1 g x"),
         (6, "1/2 cup x"), (7, "nan cup x"), (8, "1d g x"), (9, "1_000 g x"), (10, ".5 cup milk"),
         (11, "-2 tbsp oil"), (12, "1e2 ml water"), (13, "inf g x")],
        "draft_id long, line string",
    )
    out = {r["draft_id"]: r for r in R.parse_lines(df).collect()}
    assert (out[0]["amount"], out[0]["measure"], out[0]["ingredient"]) == (0.75, "jar", "plum jam")
    assert (out[1]["amount"], out[1]["measure"], out[1]["ingredient"]) == (2.0, "eggs", "")
    assert (out[2]["amount"], out[2]["measure"], out[2]["ingredient"]) == (1.0, "", "g x")
    for bad in (3, 4, 5, 6, 7, 8, 9, 13):
        assert out[bad]["valid"] is False and out[bad]["amount"] is None
    assert out[10]["amount"] == 0.5 and out[11]["amount"] == -2.0 and out[12]["amount"] == 100.0


def test_explode_keeps_positions_and_repeats(spark):
    book = spark.createDataFrame([SOUP, (2, "rice bowl", "1 cup rice,50 g rice"), (3, "blank", "")],
                                 "recipe_seq long, name string, ingredients string")
    items = R.explode_ingredients(book)
    assert rows(items.where("recipe_seq = 1"), "pos", "amount", "measure", "ingredient") == [
        (0, 250.0, "g", "red lentils"), (1, 1.5, "l", "stock"), (2, 1.0, "large", "onion"), (3, 0.25, "tsp", "cumin")]
    assert items.where("recipe_seq = 3").count() == 1
    amounts = R.ingredient_amounts(items).where("recipe_seq = 2").collect()
    assert [(r["amount"], r["measure"], r["occurrences"]) for r in amounts] == [(1.0, "cup", 2)]


def test_assemble_then_explode_round_trip(spark):
    lines = spark.createDataFrame(
        [(1, "lentil soup", 1, "1.5 l stock"), (1, "lentil soup", 0, "250 g red lentils"),
         (1, "lentil soup", 3, "0.25 tsp cumin"), (1, "lentil soup", 2, "1 large onion"),
         (1, "lentil soup", 4, ""), (1, "lentil soup", 5, "1 slice bread"),
         (2, "empty", 0, ""), (3, "open", 0, "1 cup rice")],
        "draft_id long, name string, pos int, line string",
    )
    out = {r["draft_id"]: r for r in R.assemble_recipes(lines).collect()}
    assert out[1]["ingredients"] == SOUP[2] and out[1]["n_lines"] == 4
    assert out[2]["ingredients"] == "" and out[2]["n_lines"] == 0
    assert out[3]["ingredients"] == "1 cup rice"


def test_find_and_append_keep_first_match(spark):
    book = spark.createDataFrame([SOUP, (2, "pie", "1 cup flour")], "recipe_seq long, name string, ingredients string")
    new = spark.createDataFrame([(10, "lentil soup", "2 tins lentils")], "draft_id long, name string, ingredients string")
    grown = R.append_rows(book, new, "draft_id", "recipe_seq")
    assert rows(grown, "recipe_seq", "source") == [(1, "book"), (2, "book"), (3, "new")]
    found = {r["name"]: r for r in R.find_recipes(grown).collect()}
    assert found["lentil soup"]["recipe_seq"] == 1 and found["lentil soup"]["copies"] == 2


def test_clean_name_examples(spark):
    df = spark.createDataFrame([("7 Up",), ("ÉCLAIR!",), ("123",), ("A 2 b",), ("\t add 　",)], "s string")
    got = [r[0] for r in df.select(clean_name("s")).collect()]
    assert got == ["up", "Éclair!", "", "a  b", "add"]
    twice = [r[0] for r in df.select(clean_name(clean_name("s"))).collect()]
    assert twice == got


def _plan_events(spark, cmds):
    book = spark.createDataFrame(
        [SOUP, (2, "pie", "1 cup flour"), (3, "Pie", "2 cup flour")], "recipe_seq long, name string, ingredients string"
    )
    df = spark.createDataFrame(cmds, "plan_id long, seq long, ts timestamp, entry string")
    return book, C.plan_events(C.parse_commands(df), book)


def test_replay_removes_earliest_remaining_entry(spark):
    cmds = [(1, 1, None, "add pie"), (1, 2, None, "rm pie"), (1, 3, None, "rm pie"), (1, 4, None, "add PIE 2"),
            (1, 5, None, "add pie"), (1, 6, None, "rm pie"), (1, 7, None, "add Pie"), (1, 8, None, "rm -i salt 1"),
            (2, 1, None, "rm pie"), (2, 2, None, "add pie"), (2, 3, None, "rm")]
    _, events = _plan_events(spark, cmds)
    final = C.replay_plan(events)
    # 'add Pie' cleans to 'pie', so it matches the lower-case recipe, never the stored 'Pie'.
    assert rows(final, "plan_id", "entry_seq", "recipe_seq") == [(1, 5, 2), (1, 7, 2), (2, 2, 2)]


def test_remove_first_takes_smallest_entries(spark):
    plan = spark.createDataFrame([(1, 1, 1, "a"), (1, 2, 1, "a"), (1, 3, 2, "b")],
                                 "plan_id long, entry_seq long, recipe_seq long, name string")
    removals = spark.createDataFrame([(1, 9, "a"), (1, 8, "zzz")], "plan_id long, seq long, name string")
    assert rows(C.remove_first(plan, removals), "entry_seq") == [(2,), (3,)]


def test_shopping_list_counts_repeats_and_keeps_first_measure(spark):
    book = spark.createDataFrame([SOUP, (2, "rice", "1 cup rice,50 g rice,bad")],
                                 "recipe_seq long, name string, ingredients string")
    plan = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 3, 2)], "plan_id long, entry_seq long, recipe_seq long")
    out = {r["ingredient"]: r for r in C.generate_shopping_list(plan, R.explode_ingredients(book)).collect()}
    assert {k: out[k]["amount"] for k in ("red lentils", "stock", "onion", "cumin")} == {
        "red lentils": 500.0, "stock": 3.0, "onion": 2.0, "cumin": 0.5}
    assert (out["rice"]["amount"], out["rice"]["measure"]) == (51.0, "cup")
    assert {r["skipped_pieces"] for r in out.values()} == {1}


def test_first_measure_with_seq_of_any_size(spark):
    book = spark.createDataFrame([(1, "a", "1 cup rice"), (2, "b", "2 g rice")], "recipe_seq long, name string, ingredients string")
    late, early = (1 << 62) + 1, (1 << 62)
    plan = spark.createDataFrame([(1, late, 1), (1, early, 2), (2, -late, 1), (2, -early, 2)],
                                 "plan_id long, entry_seq long, recipe_seq long")
    out = C.generate_shopping_list(plan, R.explode_ingredients(book))
    assert rows(out, "plan_id", "amount", "measure") == [(1, 3.0, "g"), (2, 3.0, "cup")]


def test_merge_adds_and_inserts(spark):
    totals = spark.createDataFrame([(4, "oats", 80.0, "g"), (4, "honey", 1.5, "tbsp"), (5, "oats", 7.0, "g")],
                                   "plan_id long, ingredient string, amount double, measure string")
    adds = spark.createDataFrame([(4, "figs", 3.0, "whole", 6, 2), (4, "figs", 45.0, "g", 6, 1), (5, "oats", 0.25, "cup", 9, 0)],
                                 "plan_id long, ingredient string, amount double, measure string, entry_seq long, pos int")
    # Known rows keep their measure; a new row takes that of its first contribution.
    assert rows(C.merge_into_list(totals, adds), "plan_id", "ingredient", "amount", "measure") == [
        (4, "figs", 48.0, "g"), (4, "honey", 1.5, "tbsp"), (4, "oats", 80.0, "g"), (5, "oats", 7.25, "g")]


def test_deduct_drops_what_falls_below_zero(spark):
    totals = spark.createDataFrame([(4, "oats", 80.0, "g"), (4, "honey", 1.5, "tbsp"), (4, "milk", 0.5, "l"), (5, "oats", 7.0, "g")],
                                   "plan_id long, ingredient string, amount double, measure string")
    taken = spark.createDataFrame([(4, "oats", 30.0), (4, "oats", 15.0), (4, "honey", 1.75), (4, "milk", 0.5), (6, "oats", 1.0)],
                                  "plan_id long, ingredient string, amount double")
    assert rows(C.deduct_from_list(totals, taken), "plan_id", "ingredient", "amount") == [
        (4, "milk", 0.0), (4, "oats", 35.0), (5, "oats", 7.0)]


def test_removals_in_order_drop_for_good(spark):
    totals = spark.createDataFrame([(1, "a", 1.0, "g"), (1, "b", 0.3, "g"), (1, "c", 2.0, "g")],
                                   "plan_id long, ingredient string, amount double, measure string")
    ops = spark.createDataFrame([(1, "a", 1, 2.0), (1, "a", 2, -5.0), (1, "b", 1, 0.1), (1, "b", 2, 0.2),
                                 (1, "c", 1, -1.0)], "plan_id long, ingredient string, seq long, amount double")
    out = {r["ingredient"]: r["amount"] for r in C.apply_removals_in_order(totals, ops).collect()}
    # a goes below zero and stays gone; b is subtracted step by step, as floats do.
    b = (0.3 - 0.1) - 0.2
    assert "a" not in out and out.get("b") == (b if b >= 0 else None) and out["c"] == 3.0


def test_report_layout(spark):
    totals = spark.createDataFrame([(3, "rye flour", 1250.0, "g"), (3, "dill", 2.0, "sprigs"), (3, "caraway", 0.75, "tsp")],
                                   "plan_id long, ingredient string, amount double, measure string")
    widths = C.column_widths(totals).collect()[0]
    assert (widths["amount_width"], widths["measure_width"], widths["name_width"]) == (6, 6, 9)
    lines = [r["text"] for r in C.fixed_width_report(C.sort_ingredients(totals), C.column_widths(totals))
             .orderBy("line_no").collect()]
    assert lines == ["|   0.75 |   tsp   | caraway    |", "|    2.0 | sprigs  | dill       |", "| 1250.0 |    g    | rye flour  |"]


def test_sort_is_code_point_order(spark):
    totals = spark.createDataFrame([(1, "apple", 1.0, "g"), (1, "Zest", 1.0, "g"), (1, "éclair", 1.0, "g")],
                                   "plan_id long, ingredient string, amount double, measure string")
    assert [r["ingredient"] for r in C.sort_ingredients(totals).orderBy("line_no").collect()] == ["Zest", "apple", "éclair"]


def test_sections_keep_order_and_flag_bad_records(spark):
    caves = "Encounter 31\r\nOgre 55\r\nBat 6\r\n\r\nEncounter 2\nBat 7  \nImp six\nEncounter\n"
    ruins = "Ghost 12\nEncounter 8\n\nencounter 9\nImp 3.5\n"
    files = spark.createDataFrame([("caves", caves), ("ruins", ruins), ("void", "")], "file string, content string")
    recs = REC.parse_sections(files)
    columns = ("section", "pos", "kind", "value", "status")
    assert rows(recs.where("file = 'caves'"), *columns) == [
        (0, 0, "Ogre", 55, "ok"), (0, 1, "Bat", 6, "ok"), (1, 0, "Bat", 7, "ok"), (1, 1, None, None, "error"),
        (2, None, None, None, "empty")]
    # A record before the first header is bad; a header in lower case is a record.
    assert rows(recs.where("file = 'ruins'"), *columns) == [
        (0, 0, "encounter", 9, "ok"), (0, 1, None, None, "error"), (None, 0, None, None, "error")]
    assert recs.where("file = 'void'").count() == 0
    # Numbers run on across sections and skip kinds that aren't known.
    numbered = REC.number_records(recs, ("Bat", "Imp"))
    assert rows(numbered.where("file = 'caves'"), "section", "kind", "monster_no") == [(0, "Bat", 0), (1, "Bat", 1)]


def test_grid_cells_dimensions_overlay(spark):
    maps = spark.createDataFrame([("g1", "GGU\nSU\n"), ("g2", "SSX \r\n\nSS\n\n\n"), ("g3", "\nGG")],
                                 "grid_id string, content string")
    cells = G.grid_cells(maps)
    assert cells.where("grid_id = 'g1'").count() == 5
    dims = {r["grid_id"]: (r["height"], r["width"], r["ragged"]) for r in G.grid_dimensions(cells).collect()}
    assert dims == {"g1": (2, 3, True), "g2": (3, 3, True), "g3": (2, 0, True)}
    plant = spark.createDataFrame([("g2", 0, 0, 7, "turnip", 1)],
                                  "grid_id string, row int, col int, occupant_id long, kind string, start_day long")
    over = {(r["row"], r["col"]): (r["label"], r["occupant_id"]) for r in G.overlay_grid(cells.where("grid_id='g2'"), plant).collect()}
    assert over[(0, 2)] == (None, None) and over[(0, 0)] == ("soil", 7)
    assert rows(G.free_cells(cells.where("grid_id = 'g2'"), plant), "row", "col") == [(0, 1), (2, 0), (2, 1)]


def test_cell_updates(spark):
    cells = spark.createDataFrame([("g", 0, 0, "G"), ("g", 0, 1, "U"), ("g", 0, 2, "U"), ("g", 0, 3, "S")],
                                  "grid_id string, row int, col int, tile string")
    plant = spark.createDataFrame([("g", 0, 3, 1, "turnip", 0)],
                                  "grid_id string, row int, col int, occupant_id long, kind string, start_day long")
    ts = F.lit(None).cast("timestamp")
    ups = spark.createDataFrame([("g", 0, 0, 1, "till"), ("g", 0, 1, 2, "till"), ("g", 0, 2, 3, "till"),
                                 ("g", 0, 2, 4, "untill"), ("g", 0, 3, 5, "untill"), ("g", 9, 9, 6, "till")],
                                "grid_id string, row int, col int, seq long, op string").withColumn("ts", ts).withColumn("account_id", F.lit(1))
    out = {r["col"]: (r["tile"], r["changes"]) for r in G.apply_cell_updates(cells, ups, plant).collect()}
    assert out == {0: ("G", 0), 1: ("S", 1), 2: ("U", 2), 3: ("S", 0)}


def test_stage_by_age_regrow(spark):
    kinds = spark.createDataFrame(
        [("berry", "Berry Seed", [(0, 0, 1), (1, 3, 2), (4, 6, 3), (7, 10, 4), (11, 12, 5), (13, 2**63 - 1, 6)], 6, "Berry", 3, 4)],
        "kind string, seed_item string, bands array<struct<from_age: bigint, to_age: bigint, stage: int>>, "
        "ready_stage int, product string, qty bigint, regrow_days bigint",
    )
    plant = spark.createDataFrame([(1, "g", 0, 0, "berry", 0)],
                                  "occupant_id long, grid_id string, row int, col int, kind string, start_day long")
    harvests = spark.createDataFrame([(1, 13)], "occupant_id long, day long")
    stages = []
    for day in (13, 16, 17):
        staged = G.stage_by_age(plant, kinds, G.latest_harvests(harvests, day), F.lit(day).cast("long"))
        stages.append(staged.collect()[0]["stage"])
        if day == 17:
            assert G.ready_yield(staged).count() == 1
    assert stages == [5, 5, 6]


def test_stock_and_drawdown_examples(spark):
    changes = spark.createDataFrame([(1, "Seed", 1, -7), (1, "Seed", 2, 3), (1, "Seed", 3, -3)],
                                    "account_id long, item string, seq long, delta long")
    opening = spark.createDataFrame([(1, "Seed", 5)], "account_id long, item string, qty long")
    bal = L.stock_balance(changes, opening)
    assert rows(bal, "seq", "balance") == [(1, 0), (2, 3), (3, 0)]
    accounts = spark.createDataFrame([(1,)], "account_id long")
    assert L.closing_stock(bal, opening, accounts).count() == 0
    hits = spark.createDataFrame([(1, 1, 3), (1, 2, -1), (1, 3, 6), (1, 4, 20), (2, 1, 4)],
                                 "account_id long, seq long, damage long")
    openings = spark.createDataFrame([(1, 5, 10), (2, 3, 0)], "account_id long, block long, hp long")
    out = rows(L.drawdown_balances(hits, openings), "account_id", "seq", "block_after", "hp_after", "uncovered")
    assert out == [(1, 1, 2, 10, 0), (1, 2, 2, 10, 0), (1, 3, 0, 6, 0), (1, 4, 0, 0, 14), (2, 1, 3, 0, 4)]


def test_quota_and_trades_examples(spark):
    ev = spark.createDataFrame([(1, 1, 1, 3, 4), (1, 1, 2, 2, 4), (1, 1, 3, 1, 4), (1, 2, 4, 3, 4)],
                               "account_id long, day long, seq long, cost long, quota long")
    out = rows(L.admit_within_quota(ev), "seq", "admitted", "remaining")
    assert out == [(1, True, 1), (2, False, 1), (3, True, 0), (4, True, 1)]
    accounts = spark.createDataFrame([(1, None)], "account_id long, money long")
    opening = spark.createDataFrame([(1, "Turnip Seed", 5), (1, "Leek Seed", 5)], "account_id long, item string, qty long")
    prices = spark.createDataFrame([("Turnip Seed", 8, 4), ("Leek Seed", 50, 25), ("Plum", None, 30)],
                                   "item string, buy_price long, sell_price long")
    trades = spark.createDataFrame([(1, 1, 1, "buy", "Turnip Seed"), (1, 2, 1, "sell", "Leek Seed"),
                                    (1, 3, 1, "sell", "Leek Seed"), (1, 4, 1, "buy", "Leek Seed"),
                                    (1, 5, 1, "sell", "Plum")],
                                   "account_id long, seq long, day long, side string, item string")
    out = rows(L.settle_trades(trades, accounts, opening, prices), "seq", "accepted", "money", "qty")
    assert out == [(1, False, 0, 5), (2, True, 25, 4), (3, True, 50, 3), (4, True, 0, 4), (5, False, 0, 0)]


def test_card_operators(spark):
    piles = spark.createDataFrame(
        [(1, "deck", i, 100 + i, "c") for i in range(10)]
        + [(2, "deck", 0, 200, "c"), (2, "deck", 1, 201, "c")]
        + [(2, "discard", i, 210 + i, "c") for i in range(8)]
        + [(3, "deck", i, 300 + i, "c") for i in range(5)] + [(3, "discard", i, 310 + i, "c") for i in range(5)]
        + [(4, "deck", 0, 400, "c"), (4, "deck", 1, 401, "c"), (4, "hand", 0, 402, "c")]
        + [(4, "discard", 0, 403, "c")],
        "player_id long, pile string, pos long, card_id long, card string",
    )
    dealt = {r["card_id"]: (r["pile"], r["pos"]) for r in CARDS.sample_with_topup(piles).collect()}

    def by(player, pile):
        return sorted(c for c, v in dealt.items() if c // 100 == player and v[0] == pile)

    assert len(by(1, "hand")) == 5 and len(by(1, "deck")) == 5
    assert len(by(2, "hand")) == 5 and {200, 201} <= set(by(2, "hand")) and len(by(2, "deck")) == 5
    assert by(2, "discard") == [] and sorted(dealt[c][1] for c in by(2, "deck")) == list(range(5))
    assert len(by(3, "hand")) == 5 and len(by(3, "discard")) == 5 and by(3, "deck") == []
    assert 402 not in dealt
    moved = {r["card_id"]: (r["pile"], r["pos"]) for r in CARDS.transfer_pool(piles).collect()}
    assert moved[210] == ("deck", 2) and moved[217] == ("deck", 9) and moved[403] == ("discard", 0)
    again = CARDS.transfer_pool(CARDS.transfer_pool(piles))
    assert rows(again, "card_id", "pile", "pos") == rows(CARDS.transfer_pool(piles), "card_id", "pile", "pos")
