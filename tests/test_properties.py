"""Properties: the chunked scan equals plain windows for any chunk width,
results do not depend on partitioning, and piece parsing matches a plain
Python reading of the same rules on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.functions import scan
from larder.functions.text import PLAIN_NUMBER
from larder.operators import console as C
from larder.operators import recipes as R
from larder.sources.tables import Tables
from tests.conftest import assert_same_bag


def test_chunked_scan_equals_windows(spark, sf001):
    log = Tables(spark, sf001).player_log
    changes = log.where("delta is not null and item is not null").select("account_id", "item", "seq", "delta").distinct()
    w = Window.partitionBy("account_id", "item").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("account_id", "item")
    want = (
        changes.withColumn("p", F.sum("delta").over(w))
        .withColumn("p_min", F.min("p").over(w))
        .withColumn("p_total", F.sum("delta").over(whole))
        .withColumn("p_total_min", F.min("p").over(whole))
        .withColumn("n", F.row_number().over(Window.partitionBy("account_id", "item").orderBy("seq")))
        .toPandas()
    )
    for width in (1, 3, 64):
        got = scan.prefix_scan(
            changes.repartition(5), ["account_id", "item"], "seq", {"p": "delta"}, ["p"], totals=True, chunk_width=width
        )
        got = scan.ordinal(got, ["account_id", "item"], "seq", "n", chunk_width=width).toPandas()
        assert_same_bag(got, want, ["account_id", "item", "seq", "p", "p_min", "p_total", "p_total_min", "n"])


def test_whole_table_is_numbered_whatever_its_ids(spark):
    for order in ("id", "xxhash64(id)", "id * id * 1000003"):
        rows = spark.range(5000).selectExpr(f"{order} AS k", "id")
        got = scan.ordinal(rows, [], "k", "n").toPandas().sort_values("k")
        assert list(got.n) == list(range(1, 5001))


def test_replay_with_small_chunks(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    events = C.plan_events(C.parse_commands(C.dedupe_commands(t.plan_commands)), t.recipe_book)
    default = C.replay_plan(events).toPandas()
    monkeypatch.setattr(scan, "DEFAULT_CHUNK_WIDTH", 2)
    small_plan = C.replay_plan(events.repartition(7))
    assert "2.0" in small_plan._jdf.queryExecution().optimizedPlan().toString()
    assert_same_bag(small_plan.toPandas(), default)


def _python_parse(piece: str):
    tokens = piece.split(" ")
    if len(tokens) >= 2 and re.fullmatch(PLAIN_NUMBER, tokens[0]):
        return (float(tokens[0]), tokens[1], " ".join(tokens[2:]), True)
    return (None, None, None, False)


# Made-up ingredient text from a small alphabet, with odd spacing and numbers.
PIECES = st.text(alphabet="0123456789.+-eE /_xgé\t ", max_size=14)


@settings(max_examples=5, deadline=None)
@given(st.lists(PIECES, min_size=50, max_size=200))
def test_piece_parsing_matches_python(spark, pieces):
    df = spark.createDataFrame(list(enumerate(pieces)), "draft_id long, line string")
    got = {r["draft_id"]: (r["amount"], r["measure"], r["ingredient"], r["valid"]) for r in R.parse_lines(df).collect()}
    for i, p in enumerate(pieces):
        assert got[i] == _python_parse(p), p


def _floored_loop(opening, deltas):
    out, b = [], opening
    for d in deltas:
        b = max(0, b + d)
        out.append(b)
    return out


def _drawdown_loop(block, hp, damages):
    out = []
    for d in damages:
        unc = 0
        if d > 0:
            if hp <= 0:
                unc = d
            else:
                take = min(block, d)
                block -= take
                rest = d - take
                hit = min(hp, rest)
                hp -= hit
                unc = rest - hit
        out.append((block, hp, unc))
    return out


# Made-up account histories: an opening value and a run of signed changes.
HISTORIES = st.lists(
    st.tuples(st.integers(0, 20), st.lists(st.integers(-15, 15), min_size=1, max_size=12)), min_size=1, max_size=25
)


@settings(max_examples=5, deadline=None)
@given(HISTORIES, st.sampled_from([1, 2, 5]))
def test_floored_balance_matches_loop(spark, histories, width):
    rows = [(k, i + 1, d, o) for k, (o, ds) in enumerate(histories) for i, d in enumerate(ds)]
    df = spark.createDataFrame(rows, "k long, seq long, delta long, opening long")
    got = scan.floored_balance(df, ["k"], "seq", "delta", "opening", "b", chunk_width=width).collect()
    got = {(r["k"], r["seq"]): r["b"] for r in got}
    for k, (o, ds) in enumerate(histories):
        assert [got[(k, i + 1)] for i in range(len(ds))] == _floored_loop(o, ds)


@settings(max_examples=5, deadline=None)
@given(HISTORIES, st.integers(0, 10))
def test_drawdown_matches_loop(spark, histories, block):
    from larder.operators import ledger as L

    hits = [(k, i + 1, d) for k, (_, ds) in enumerate(histories) for i, d in enumerate(ds)]
    openings = [(k, block, hp) for k, (hp, _) in enumerate(histories)]
    got = L.drawdown_balances(
        spark.createDataFrame(hits, "account_id long, seq long, damage long"),
        spark.createDataFrame(openings, "account_id long, block long, hp long"),
    ).collect()
    got = {(r["account_id"], r["seq"]): (r["block_after"], r["hp_after"], r["uncovered"]) for r in got}
    for k, (hp, ds) in enumerate(histories):
        assert [got[(k, i + 1)] for i in range(len(ds))] == _drawdown_loop(block, hp, ds)
