"""The table-writing jobs: what they store, and that a rerun stores the same."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from larder.plans import accounts as ACC
from larder.plans import cards as CP
from larder.plans import console as CON
from larder.plans import cookbook as CB
from larder.plans import decks as DK
from larder.plans import farms as FM
from tests.conftest import assert_same_bag


def _tmp():
    return tempfile.mkdtemp(prefix="jobs-", dir="/tmp")


def _bag(df):
    return df.toPandas()


def test_cook_book_job_and_quarantine(spark, sf001):
    out = _tmp()
    for _ in range(2):
        items = CB.run_load_cook_book(spark, sf001, out)
    assert items.count() == CB.load_cook_book_query(spark, sf001).count()
    bad = spark.read.parquet(f"{out}/items_quarantine")
    assert bad.count() == items.where("not valid").count()
    assert set(bad.columns) >= {"recipe_seq", "pos", "piece", "name"}


def test_publish_drafts_appends_once(spark, sf001):
    book = os.path.join(_tmp(), "book")
    first = CB.run_publish_drafts(spark, sf001, book).count()
    second = CB.run_publish_drafts(spark, sf001, book).count()
    assert first == second == CB.publish_drafts_query(spark, sf001).count()


def test_plan_list_and_report_jobs(spark, sf001):
    out = _tmp()
    plans = _bag(CON.run_replay_plan_commands(spark, sf001, f"{out}/plans"))
    plans2 = _bag(CON.run_replay_plan_commands(spark, sf001, f"{out}/plans"))
    assert_same_bag(plans, plans2)
    lists = CON.run_shopping_list_session(spark, sf001, f"{out}/lists")
    assert lists.count() == CON.shopping_list_session_query(spark, sf001).count()
    CON.shopping_list(spark, sf001).drop("skipped_pieces").write.parquet(f"{out}/stored")
    for _ in range(2):
        deducted = CON.run_deduct_from_list(spark, sf001, f"{out}/stored", f"{out}/deducted")
    assert_same_bag(_bag(deducted), _bag(CON.deduct_from_list_query(spark, sf001)))
    report = CON.run_fixed_width_report(spark, sf001, f"{out}/report")
    folders = [d for d in os.listdir(f"{out}/report") if d.startswith("plan_id=")]
    assert len(folders) == report.select("plan_id").distinct().count()
    one = sorted(folders)[0]
    files = [f for f in os.listdir(f"{out}/report/{one}") if f.startswith("part-")]
    assert len(files) == 1
    pid = int(one.split("=")[1])
    with open(f"{out}/report/{one}/{files[0]}") as fh:
        text = fh.read().splitlines()
    want = [r["text"] for r in report.where(F.col("plan_id") == pid).orderBy("line_no").collect()]
    assert text == want


def test_deck_farm_and_account_jobs(spark, sf001):
    out = _tmp()
    files = spark.read.parquet(os.path.join(sf001, "deck_files.parquet"))
    recs = DK.run_load_deck_files(spark, files, f"{out}/decks")
    assert recs.count() == DK.load_deck_files_query(spark, sf001).count()
    assert spark.read.parquet(f"{out}/decks/records_quarantine").count() == recs.where("status = 'error'").count()
    cells = FM.run_load_farm_maps(spark, sf001, f"{out}/cells")
    assert cells.count() == FM.load_farm_maps_query(spark, sf001).count()
    for _ in range(2):
        snap = FM.run_farm_day_close(spark, sf001, f"{out}/close")
    assert snap.count() == cells.count()
    for _ in range(2):
        ACC.run_ingest_player_log(spark, sf001, f"{out}/log")
    stored = spark.read.parquet(f"{out}/log/actions").count() + spark.read.parquet(f"{out}/log/quarantine").count()
    assert stored == ACC.ingest_player_log_query(spark, sf001).count()
    closing = ACC.run_closing_stock(spark, sf001, f"{out}/closing")
    assert closing.count() == ACC.closing_stock_query(spark, sf001).count()
    piles = CP.run_end_turn_and_deal(spark, sf001, f"{out}/piles")
    assert piles.count() == spark.read.parquet(os.path.join(sf001, "card_piles.parquet")).count()


def test_read_deck_folder(spark):
    folder = _tmp()
    # A made-up encounter file, with a CRLF line and a bad record.
    with open(os.path.join(folder, "run_1.txt"), "w") as fh:
        fh.write("Encounter 1\r\nMite 3\nOoze x\n")
    with open(os.path.join(folder, "empty.txt"), "w") as fh:
        fh.write("")
    files = DK.read_deck_folder(spark, folder)
    recs = DK.REC.parse_sections(files).collect()
    assert sorted(((r["kind"], r["value"], r["status"]) for r in recs), key=str) == sorted(
        [("Mite", 3, "ok"), (None, None, "error")], key=str
    )


def test_read_char_grid_folder(spark):
    folder = _tmp()
    # Two made-up farm maps: one with CRLF endings and a trailing blank line.
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("GSU\r\nSX\r\n\r\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("G\n")
    cells = FM.read_char_grid(spark, folder)
    per = {os.path.basename(r["grid_id"]): r["n"] for r in cells.groupBy("grid_id").agg(F.count("*").alias("n")).collect()}
    assert per == {"a.txt": 5, "b.txt": 1}
    recs = DK.read_sectioned_text(spark, folder)
    assert recs.where("status = 'ok'").count() == 0


def test_merge_job_upserts_stored_list(spark):
    out = _tmp()
    lists = f"{out}/lists"
    # A made-up stored list and additions: one known row, one new row.
    spark.createDataFrame(
        [(1, "rice", 100.0, "g"), (1, "salt", 1.0, "tsp"), (2, "oil", 2.0, "tbsp")],
        "plan_id long, ingredient string, amount double, measure string",
    ).write.parquet(lists)
    adds = spark.createDataFrame(
        [(1, "rice", 50.0, "kg", 7, 0), (1, "leek", 1.0, "piece", 7, 1)],
        "plan_id long, ingredient string, amount double, measure string, entry_seq long, pos int",
    )
    for _ in range(2):
        merged = CON.run_merge_into_list(spark, lists, adds, f"{out}/merged")
        got = {(r["plan_id"], r["ingredient"]): (r["amount"], r["measure"]) for r in merged.collect()}
        assert got == {(1, "rice"): (150.0, "g"), (1, "salt"): (1.0, "tsp"), (2, "oil"): (2.0, "tbsp"),
                       (1, "leek"): (1.0, "piece")}
    with pytest.raises(ValueError):
        CON.run_merge_into_list(spark, lists, adds, lists)


def test_day_close_overwrites_only_its_day(spark, sf001):
    out = f"{_tmp()}/close"
    FM.run_farm_day_close(spark, sf001, out, as_of_day=83)
    first = FM.run_farm_day_close(spark, sf001, out, as_of_day=84).count()
    again = FM.run_farm_day_close(spark, sf001, out, as_of_day=84).count()
    stored = spark.read.parquet(out)
    per_day = {r["close_day"]: r["n"] for r in stored.groupBy("close_day").agg(F.count("*").alias("n")).collect()}
    assert first == again == per_day[84] and per_day[83] == per_day[84]
