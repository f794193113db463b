"""Physical-plan checks: every window is partitioned, Python runs only in the
sequential folds, and scans read only the columns a job needs."""

from __future__ import annotations

import re

import pytest

from larder.plans import accounts
from larder.sources.tables import Tables
from tests.registry import query_functions

# Jobs whose rules are true folds, evaluated by a Python loop per partition.
FOLDS = {
    "settle_trades", "shop_flow_by_day", "account_statements", "harvest_sales",
    "admit_within_quota", "daily_energy_use", "replay_farm_log",
}
# Global windows over bounded input: the top-k report numbers its (at most
# 20) rows after the limit; whole-book numbering combines one summary row per
# chunk of 2**22 positions.
SMALL_GLOBAL_WINDOW = {"recipe_popularity", "list_recipes", "publish_drafts"}
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_QUERIES = sorted(n for n in query_functions() if not n.startswith("stream_"))


def _plan(spark, name, data_dir):
    return query_functions()[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _windows(spark, name, data_dir):
    """(partitioned?) for every window operator of the query's physical plan."""
    physical = query_functions()[name](spark, data_dir)._jdf.queryExecution().sparkPlan()
    return [
        not n.partitionSpec().isEmpty() for n in _nodes(physical) if n.getClass().getSimpleName() == "WindowExec"
    ]


def test_window_check_sees_global_windows(spark, sf0001):
    assert False in _windows(spark, "recipe_popularity", sf0001)
    assert all(_windows(spark, "sort_ingredients", sf0001))


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_shape(spark, sf0001, name):
    if name not in SMALL_GLOBAL_WINDOW:
        assert all(_windows(spark, name, sf0001)), "window without partitioning"
    plan = _plan(spark, name, sf0001)
    if name not in FOLDS:
        assert not any(node in plan for node in PYTHON_NODES), "Python in a job that needs none"
    else:
        assert any(node in plan for node in PYTHON_NODES)


def test_log_scans_are_pruned(spark, sf0001):
    plan = _plan(spark, "admit_within_quota", sf0001)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    log_reads = [s for s in schemas if "seq:bigint" in s]
    assert log_reads and all("damage" not in s and "grid_id" not in s for s in log_reads)
    assert "IsNotNull(cost)" in plan


@pytest.mark.parametrize(
    "name, table",
    [
        # The log is read when its ranges are stored, and these once after that.
        ("stock_balance", "ranges-"),
        ("replay_plan_commands", "plan_commands"),
        ("generate_shopping_list", "plan_commands"),
        ("merge_into_list", "plan_commands"),
        ("encounter_summary", "deck_files"),
        ("number_records", "deck_files"),
    ],
)
def test_input_is_read_once(spark, sf0001, name, table):
    df = query_functions()[name](spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = re.findall(r"FileScan parquet [^\n]*", final)
    assert sum(f"/{table}" in s for s in scans) == 1
    assert table != "ranges-" or not any("/player_log" in s for s in scans)


def test_plain_sums_add_up_ranges_before_they_move(spark, sf0001):
    """Without a running minimum, the summaries need no shuffle of the rows: their
    scan adds up first, and the log itself isn't read again."""
    df = query_functions()["drawdown_balances"](spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "/player_log" not in final
    assert re.search(r"Exchange hashpartitioning\(account_id#\d+L, __chunk[^\n]*\n[^\n]*HashAggregate[^\n]*partial_sum", final)


@pytest.mark.parametrize("name", ["apply_cell_updates", "farm_day_close", "replay_farm_log", "tile_mix"])
def test_cells_are_not_sent_to_every_task(spark, sf0001, name):
    """Maps are short texts with very many cells, so their size misleads."""
    physical = query_functions()[name](spark, sf0001)._jdf.queryExecution().sparkPlan()
    sent = [
        n.right() if n.buildSide().toString() == "BuildRight" else n.left()
        for n in _nodes(physical)
        if n.getClass().getSimpleName() == "BroadcastHashJoinExec"
    ]
    assert not any("/farm_maps.parquet" in side.toString() for side in sent)


def test_a_longer_log_is_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    """Each task holds the distinct rows that it gets."""
    monkeypatch.setattr(accounts, "ROWS_PER_TASK", 100)
    tasks = Tables(spark, sf0001).player_log.count() // 100 + 1
    physical = accounts.action_rollup_query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(account_id#\d+L, seq#\d+L, {tasks}\), REPARTITION_BY_NUM", physical)


def test_pairs_of_names_are_not_gathered(spark, sf0001):
    """Few words make very many pairs, so several tasks pair the names, and none
    keeps a table of its pairs."""
    physical = query_functions()["suggest_recipes"](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(word#\d+, \d+\), REPARTITION_BY_NUM", physical)) == 2
    assert not re.search(r"Aggregate\(keys=\[clean#\d+, name#\d+\]", physical)
