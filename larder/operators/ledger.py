"""Account ledger operators over the player action log.

Balances that only add and floor (stock) or only subtract (protective and
main balances) have closed forms over running sums and are computed with
the chunked scan in ``larder.functions.scan``: no owner's rows ever sit in
one window partition.

Quota admission and trade settlement are true folds (each decision depends
on the ones before it), so they are evaluated by a small Python loop over
rows that Spark has hash-partitioned by owner and sorted by sequence.  The
loop reads Arrow batches one at a time and carries only the current owner's
state, so memory stays flat even for an owner with a large share of the log.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import scan
from larder.session import stored

FARM_ACTIONS = ("move", "till", "untill", "plant", "harvest", "remove")
ALL_ACTIONS = ("move", "till", "untill", "plant", "harvest", "remove", "buy", "sell", "hit", "found", "spoil")


def dedupe_log(log: DataFrame, *cols: str) -> DataFrame:
    """Drop redelivered copies.  Rows equal in (account_id, seq) are exact
    copies, so a hash aggregation over the needed columns (always with
    account_id and seq) removes them; it combines map-side, so a hot
    account's copies are merged before the shuffle."""
    if not cols:
        return log.distinct()
    keep = ["account_id", "seq", *[c for c in cols if c not in ("account_id", "seq")]]
    return log.select(*keep).distinct()


def opening_stock(accounts: DataFrame) -> DataFrame:
    """(account_id, item, qty): each account's opening entries summed per item."""
    return (
        accounts.select("account_id", F.explode("stock").alias("s"))
        .select("account_id", F.col("s.item").alias("item"), F.col("s.qty").alias("qty"))
        .groupBy("account_id", "item")
        .agg(F.sum("qty").alias("qty"))
    )


def stock_balance(changes: DataFrame, opening: DataFrame) -> DataFrame:
    """Running stock per account and item after each change, floored at zero
    after every change.  changes: account_id, item, seq, delta (unique seq per
    account, with gaps or without).  opening: account_id, item, qty (absent means 0)."""
    j = changes.join(opening.withColumnRenamed("qty", "__open"), ["account_id", "item"], "left").withColumn(
        "__open", F.coalesce("__open", F.lit(0)).cast("long")
    )
    j = scan.stored_ranges(j, ["account_id", "item"], "seq")
    out = scan.floored_balance(j, ["account_id", "item"], "seq", "delta", "__open", "balance")
    return out.select("account_id", "item", "seq", "delta", F.col("balance").cast("long"))


def closing_stock(balances: DataFrame, opening: DataFrame, accounts: DataFrame) -> DataFrame:
    """Final quantity per account and item (last running balance, or the
    opening quantity when nothing changed); zero or less leaves the snapshot."""
    ids = accounts.select("account_id")
    final = (
        balances.join(ids, "account_id", "left_semi")
        .groupBy("account_id", "item")
        .agg(F.max_by("balance", "seq").alias("__final"))
    )
    start = opening.join(ids, "account_id", "left_semi")
    return (
        final.join(start, ["account_id", "item"], "full")
        .select("account_id", "item", F.coalesce("__final", "qty").cast("long").alias("qty"))
        .where(F.col("qty") > 0)
    )


def drawdown_balances(hits: DataFrame, openings: DataFrame) -> DataFrame:
    """Apply damage to a protective balance first, then the main balance.

    hits: account_id, seq, damage (+ any columns to keep).  openings:
    account_id, block, hp.  A hit of d <= 0 does nothing.  Units that arrive
    once hp is 0 are uncovered; an account starting at hp 0 never changes.
    With p the running sum of positive damage, block = max(0, block0 - p),
    hp = max(0, hp0 - max(0, p - block0)) and the overflow beyond
    block0 + hp0 grows by the uncovered units of each hit."""
    charge = F.greatest(F.coalesce(F.col("damage"), F.lit(0)), F.lit(0)).cast("long")
    j = hits.join(openings.select("account_id", "block", "hp"), "account_id")
    j = scan.stored_ranges(j, ["account_id"], "seq").withColumn("__c", charge)
    j = scan.prefix_scan(j, ["account_id"], "seq", {"__p": "__c"})
    b0, h0, p, c = F.col("block"), F.col("hp"), F.col("__p"), F.col("__c")

    def overflow(total: F.Column) -> F.Column:
        return F.greatest(F.lit(0), total - b0 - h0)

    dead = h0 <= 0
    return j.select(
        *[x for x in hits.columns],
        F.when(dead, b0).otherwise(F.greatest(F.lit(0), b0 - p)).cast("long").alias("block_after"),
        F.when(dead, h0).otherwise(F.greatest(F.lit(0), h0 - F.greatest(F.lit(0), p - b0))).cast("long").alias(
            "hp_after"
        ),
        F.when(dead, c).otherwise(overflow(p) - overflow(p - c)).cast("long").alias("uncovered"),
        F.col("hp").alias("hp_start"),
    )


def sessions(log: DataFrame, break_minutes: int) -> DataFrame:
    """Sessions of each account (account_id, ts, cost): its rows in time order,
    cut where more than ``break_minutes`` lie between two.

    Rows are first cut within each day of an account, so no task sorts a busy
    account's whole log; what is left of a day are its few sessions, and those
    that go on over midnight are then joined.  Output: account_id, session_no
    (from 1), start_ts, end_ts, actions, cost."""
    longest = break_minutes * 60_000_000
    # The frame takes in rows of equal time, whatever their order.
    day = Window.partitionBy("account_id", "__day").orderBy("__at")
    parts = (
        log.withColumn("__at", F.unix_micros("ts"))
        .withColumn("__day", F.floor(F.col("__at") / 86_400_000_000))
        .withColumn("__cut", (F.col("__at") - F.lag("__at").over(day) > longest).cast("int"))
        .withColumn("__part", F.coalesce(F.sum("__cut").over(day), F.lit(0)))
        .groupBy("account_id", "__day", "__part")
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("actions"), F.sum("cost").alias("cost"))
    )
    whole = Window.partitionBy("account_id").orderBy("start_ts")
    gap = F.unix_micros("start_ts") - F.unix_micros(F.lag("end_ts").over(whole))
    return (
        parts.withColumn("__cut", F.coalesce(gap > longest, F.lit(True)).cast("long"))
        .withColumn("session_no", F.sum("__cut").over(whole))
        .groupBy("account_id", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("actions").alias("actions"),
            F.coalesce(F.sum("cost"), F.lit(0)).alias("cost"),
        )
    )


# ---------------------------------------------------------------- folds


def _sorted_by_owner(df: DataFrame, owner: list[str], order: str) -> DataFrame:
    return df.repartition(*owner).sortWithinPartitions(*owner, order)


QUOTA_SCHEMA = "account_id bigint, day bigint, seq bigint, cost bigint, admitted boolean, remaining bigint"


def _fold_quota(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key = None
    remaining = 0
    for b in batches:
        acc = b["account_id"].tolist()
        day = b["day"].tolist()
        cost = b["cost"].tolist()
        quota = b["quota"].tolist()
        admitted = [False] * len(acc)
        left = [0] * len(acc)
        for i in range(len(acc)):
            k = (acc[i], day[i])
            if k != key:
                key = k
                remaining = quota[i]
            if cost[i] <= remaining:
                remaining -= cost[i]
                admitted[i] = True
            left[i] = remaining
        yield pd.DataFrame(
            {
                "account_id": b["account_id"],
                "day": b["day"],
                "seq": b["seq"],
                "cost": b["cost"],
                "admitted": admitted,
                "remaining": pd.Series(left, dtype="int64"),
            }
        )


def admit_within_quota(events: DataFrame) -> DataFrame:
    """Admit each costed event if the account's remaining quota for its day
    covers it; a rejection costs nothing, so a later, cheaper event can pass.

    events: account_id, day, seq, cost, quota.  The fold runs per (account,
    day) in seq order; (account, day) is the partition key, so a busy account
    spreads over as many tasks as it has days."""
    ev = events.select(
        "account_id", "day", "seq", F.col("cost").cast("long"), F.col("quota").cast("long")
    )
    return _sorted_by_owner(ev, ["account_id", "day"], "seq").mapInPandas(_fold_quota, QUOTA_SCHEMA)


TRADE_SCHEMA = (
    "account_id bigint, seq bigint, day bigint, side string, item string, accepted boolean, "
    "money bigint, qty bigint, buy_price bigint, sell_price bigint"
)
HOLDINGS = "account_id bigint, part int, money bigint, held array<struct<item: string, qty: bigint>>"
_START = "start"


def _fold_trades(batches: Iterator[pd.DataFrame], each: bool) -> Iterator[pd.DataFrame]:
    """Settle parts of accounts, each led by a row with what it starts with.

    Gives one row for each trade, or for each part what it ends with.  Trades
    that no such row leads belong to no known account and are left out."""
    part, money, stock, ended = None, 0, {}, []

    def holdings() -> tuple:
        return (*part, money, [{"item": k, "qty": v} for k, v in sorted(stock.items(), key=lambda x: (x[0] is None, x[0] or "")) if v])

    for b in batches:
        out = []
        names = ("account_id", "part", "seq", "day", "side", "item", "money", "held", "buy_price", "sell_price")
        for account, number, seq, day, side, item, opening, held, buy, sell in zip(*[b[n].tolist() for n in names]):
            if side == _START:
                if part and not each:
                    ended.append(holdings())
                part, money = (account, number), int(opening)
                stock = {h["item"]: h["qty"] for h in (held if held is not None else ())}
                continue
            if part != (account, number):
                continue
            have, accepted = stock.get(item, 0), False
            # A missing price is NaN, which no comparison holds for.
            if side == "buy" and money >= buy:
                money, stock[item], accepted = money - int(buy), have + 1, True
            elif side == "sell" and sell == sell and have > 0:
                money, stock[item], accepted = money + int(sell), have - 1, True
            if each:
                out.append((account, seq, day, side, item, accepted, money, stock.get(item, 0), buy, sell))
        if each:
            columns = ["account_id", "seq", "day", "side", "item", "accepted", "money", "qty", "buy_price", "sell_price"]
            found = pd.DataFrame(out, columns=columns)
            yield found.astype({"buy_price": "Int64", "sell_price": "Int64"})
        elif ended:
            yield pd.DataFrame(ended, columns=["account_id", "part", "money", "held"])
            ended = []
    if part and not each:
        yield pd.DataFrame([holdings()], columns=["account_id", "part", "money", "held"])


def _settled(trades: DataFrame, starts: DataFrame, each: bool) -> DataFrame:
    """Fold parts of accounts (account_id, part, ...) from what they start with."""
    rows = trades.unionByName(starts.withColumns({"side": F.lit(_START), "day": F.lit(0).cast("long")}), allowMissingColumns=True)
    # The row to start from has no seq, so it comes first.
    rows = rows.withColumns({c: F.col(c).cast("double") for c in ("buy_price", "sell_price")})
    rows = rows.repartition("account_id", "part").sortWithinPartitions("account_id", "part", F.asc_nulls_first("seq"))
    return rows.mapInPandas(lambda batches: _fold_trades(batches, each), TRADE_SCHEMA if each else HOLDINGS)


def settle_trades(
    trades: DataFrame, accounts: DataFrame, opening: DataFrame, prices: DataFrame, ranges: int | None = None
) -> DataFrame:
    """Settle one-unit buys and sells per account in seq order.

    trades: account_id, seq, day, side ('buy'/'sell'), item.  A buy needs a
    buy price and money >= price; a sell needs a sell price and the item in
    stock.  Rejected trades and unknown items change nothing.  Output per
    trade: accepted and the money and item quantity after it (plus the
    trade's day and prices).

    Each decision depends on those before it, yet a busy account is settled by
    several tasks.  Its trades lie in ranges of about equal size (``ranges`` sets
    their number), and each range is a part that is settled from a guess: what
    the account opened with, then what the part before ended with.  Parts are
    settled again until no guess changes.  Money and stock that ran out in the
    meantime no longer depend on the start, so this takes few turns; after as many
    turns as an account has parts, all guesses are right in any case."""
    held = opening.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct("item", "qty"))).alias("held"))
    money = F.coalesce("money", F.lit(0)).cast("long").alias("money")
    opened = accounts.select("account_id", money).join(held, "account_id", "left")
    rows = trades.select("account_id", "seq", "day", "side", "item").join(
        prices.select("item", "buy_price", "sell_price"), "item", "left"
    )
    rows = scan.stored_ranges(rows, ["account_id"], "seq", ranges).withColumnRenamed(scan.RANGE, "part")
    # At most two accounts of each range go on in another one.
    parts = rows.select("account_id", "part").distinct()
    order = Window.partitionBy("account_id").orderBy("part")
    parts = stored(parts.withColumn("before", F.lag("part").over(order)), "account-parts")
    starts = parts.join(opened, "account_id").select("account_id", "part", "money", "held")
    later = parts.where("before is not null")
    if not later.isEmpty():
        first = parts.join(later.select("account_id").distinct(), "account_id", "left_semi")
        guesses = stored(first.join(opened, "account_id").select("account_id", "part", "money", "held"), "part-starts")
        again, ends = guesses, None
        while not again.isEmpty():
            found = _settled(rows.join(again.select("account_id", "part"), ["account_id", "part"], "left_semi"), again, each=False)
            kept = ends.join(again, ["account_id", "part"], "left_anti") if ends else None
            ends = stored(kept.unionByName(found) if kept else found, "part-ends")
            told = later.join(ends.withColumnRenamed("part", "before"), ["account_id", "before"]).drop("before")
            now = guesses.join(told, ["account_id", "part"], "left_anti").unionByName(told)
            now = stored(now, "part-starts")
            old = guesses.select("account_id", "part", F.struct("money", "held").alias("old"))
            changed = now.join(old, ["account_id", "part"]).where(~F.struct("money", "held").eqNullSafe(F.col("old")))
            guesses, again = now, changed.drop("old")
        starts = starts.join(guesses, ["account_id", "part"], "left_anti").unionByName(guesses)
    return _settled(rows, starts, each=True)


REPLAY_SCHEMA = (
    "account_id bigint, money bigint, stock map<string, bigint>, last_day bigint, energy_left bigint, "
    "admitted bigint, rejected bigint, trades bigint"
)


def _fold_accounts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ("account_id", "money", "stock", "last_day", "energy_left", "admitted", "rejected", "trades")
    out: dict[str, list] = {k: [] for k in names}
    key = None
    st: dict = {}

    def flush():
        if key is not None:
            out["account_id"].append(key)
            out["money"].append(st["money"])
            out["stock"].append({k: v for k, v in st["stock"].items() if v > 0 and k is not None})
            out["last_day"].append(st["day"])
            out["energy_left"].append(st["energy"])
            out["admitted"].append(st["admitted"])
            out["rejected"].append(st["rejected"])
            out["trades"].append(st["trades"])

    for b in batches:
        cols = [b[c].tolist() for c in ("account_id", "day", "action", "item", "delta", "cost", "buy_price", "sell_price", "money0", "quota", "stock0")]
        for acc, day, action, item, delta, cost, buy, sell, money0, quota, stock0 in zip(*cols):
            if acc != key:
                flush()
                key = acc
                st = {"money": int(money0), "stock": dict(stock0 or {}), "day": None, "energy": None,
                      "admitted": 0, "rejected": 0, "trades": 0}
            if day != st["day"]:
                st["day"], st["energy"] = day, quota
            if cost is not None and cost == cost:
                if cost > st["energy"]:
                    st["rejected"] += 1
                    continue
                st["energy"] -= int(cost)
                st["admitted"] += 1
            have = st["stock"].get(item, 0)
            if action == "buy":
                if buy == buy and buy is not None and st["money"] >= buy:
                    st["money"] -= int(buy)
                    st["stock"][item] = have + 1
                    st["trades"] += 1
            elif action == "sell":
                if sell == sell and sell is not None and have > 0:
                    st["money"] += int(sell)
                    st["stock"][item] = have - 1
                    st["trades"] += 1
            elif item is not None and delta is not None and delta == delta:
                st["stock"][item] = max(0, have + int(delta))
        # Accounts that are done leave with their batch.
        if out["account_id"]:
            yield pd.DataFrame(out)
            out = {k: [] for k in names}
    flush()
    yield pd.DataFrame(out)


def replay_accounts(log: DataFrame, accounts: DataFrame, prices: DataFrame) -> DataFrame:
    """Replay each account's whole action log in seq order at once.

    Costed actions pass the daily energy quota first (a rejected action has
    no effect); buys and sells settle against money and stock; other stock
    changes are floored at zero.  One row per account in ``accounts`` with
    actions: money, stock (items above zero), last active day, energy left
    on that day, admitted and rejected costed actions, settled trades.
    Runs as a fold over rows hash-partitioned by account and sorted by seq."""
    opening = (
        opening_stock(accounts)
        .groupBy("account_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("item", "qty"))).alias("stock0"))
    )
    start = accounts.select(
        "account_id",
        F.coalesce("money", F.lit(0)).cast("long").alias("money0"),
        F.col("daily_quota").alias("quota"),
    ).join(opening, "account_id", "left")
    rows = (
        log.select("account_id", "seq", "day", "action", "item", "delta", "cost")
        .join(start, "account_id")
        .join(prices.select("item", "buy_price", "sell_price"), "item", "left")
    )
    return _sorted_by_owner(rows, ["account_id"], "seq").mapInPandas(_fold_accounts, REPLAY_SCHEMA)


class _Shelf:
    """Units of one item in the order they came in, as runs [harvested, units]."""

    def __init__(self, units: int):
        self.have, self.runs = units, deque([[False, units]] if units > 0 else [])
        self.harvested = self.sold = 0

    def change(self, delta: int, harvest: bool = False) -> int:
        """Add or take units; how many of those taken had been harvested."""
        before, self.have = max(0, self.have), self.have + delta
        units, taken = max(0, self.have) - before, 0
        if units > 0:
            if self.runs and self.runs[-1][0] == harvest:
                self.runs[-1][1] += units
            else:
                self.runs.append([harvest, units])
        while units < 0:
            out = min(-units, self.runs[0][1])
            taken += out if self.runs[0][0] else 0
            units += out
            self.runs[0][1] -= out
            if not self.runs[0][1]:
                self.runs.popleft()
        return taken


def _fold_harvests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["account_id", "item", "harvested", "sold"]
    key, money, shelves = None, 0, {}

    def finished() -> list[tuple]:
        return [(key, item, s.harvested, s.sold) for item, s in shelves.items() if s.harvested]

    for b in batches:
        done = []
        names = ("account_id", "action", "item", "delta", "money", "open_qty", "buy_price", "sell_price")
        for account, action, item, delta, opening, units, buy, sell in zip(*[b[n].tolist() for n in names]):
            if account != key:
                done += finished()
                key, money, shelves = account, opening, {}
            shelf = shelves.get(item) or shelves.setdefault(item, _Shelf(units))
            # A missing price is NaN, which no comparison holds for.
            if action == "buy":
                if money >= buy:
                    money -= int(buy)
                    shelf.change(1)
            elif action == "sell":
                if sell == sell and shelf.have > 0:
                    money += int(sell)
                    shelf.sold += shelf.change(-1)
            else:
                harvest = action == "harvest" and delta > 0
                shelf.harvested += int(delta) if harvest else 0
                # Other changes never leave less than nothing.
                shelf.change(max(int(delta), -shelf.have), harvest)
        yield pd.DataFrame(done, columns=columns)
    yield pd.DataFrame(finished(), columns=columns)


def harvest_sales(log: DataFrame, accounts: DataFrame, opening: DataFrame, prices: DataFrame) -> DataFrame:
    """Per account and item, the units harvested and how many of them were sold.

    log: account_id, seq, action, item, delta.  Trades settle as in
    ``settle_trades`` and other changes as in ``stock_balance``, on one stock.
    Units leave in the order they came in, opening stock first.  Items that
    were never harvested give no row."""
    start = accounts.select("account_id", F.coalesce("money", F.lit(0)).cast("long").alias("money"))
    rows = (
        log.join(start, "account_id")
        .join(opening.withColumnRenamed("qty", "open_qty"), ["account_id", "item"], "left")
        .join(prices.select("item", F.col("buy_price").cast("double"), F.col("sell_price").cast("double")), "item", "left")
        .withColumn("open_qty", F.coalesce("open_qty", F.lit(0)).cast("long"))
    )
    schema = "account_id bigint, item string, harvested bigint, sold bigint"
    return _sorted_by_owner(rows, ["account_id"], "seq").mapInPandas(_fold_harvests, schema)
