"""Account jobs over the player action log: ingestion and validation, stock,
trades, energy quota, damage drawdown and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators import grids as G
from larder.operators import ledger as L
from larder.plans.farms import CLOSE_DAY, farm_cells, tile_updates
from larder.session import stored
from larder.sources.tables import Tables

# How many accounts the daily activity ranking keeps.
TOP_ACCOUNTS = 10
# The longest break within a play session.
SESSION_BREAK_MINUTES = 30
# Log rows that one task compares when it drops copies.
ROWS_PER_TASK = 500_000


def _log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return L.dedupe_log(Tables(spark, data_dir).player_log, *cols)


# ------------------------------------------------------------ ingestion


def validate_actions(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``reason`` (the first failing check, else NULL) and ``valid``."""
    known = accounts.select("account_id").distinct().withColumn("__known", F.lit(True))
    a = F.col("action")
    missing_cell = F.col("grid_id").isNull() | F.col("row").isNull() | F.col("col").isNull()
    reason = (
        F.when(F.col("__known").isNull(), "unknown_account")
        .when(~a.isin(*L.ALL_ACTIONS), "unknown_action")
        .when(a.isin(*L.FARM_ACTIONS) & F.col("cost").isNull(), "missing_cost")
        .when(a.isin("buy", "sell", "plant", "harvest", "found", "spoil") & F.col("item").isNull(), "missing_item")
        .when(a.isin("plant", "harvest", "found", "spoil") & F.col("delta").isNull(), "missing_delta")
        .when((a == "hit") & F.col("damage").isNull(), "missing_damage")
        .when(a.isin("till", "untill", "plant", "harvest", "remove") & missing_cell, "missing_cell")
    )
    return (
        log.join(known, "account_id", "left")
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("__known")
    )


INGEST_COLUMNS = ["account_id", "seq", "ts", "day", "action", "valid", "reason"]


def ingest_player_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validate_actions(L.dedupe_log(t.player_log), t.accounts).select(*INGEST_COLUMNS)


def run_ingest_player_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean table (all columns, partitioned by day) and a quarantine table.

    Both are rewritten from the full log with dynamic partition overwrite,
    so a rerun or a restart after a failure never adds a row twice."""
    t = Tables(spark, data_dir)
    checked = validate_actions(L.dedupe_log(t.player_log), t.accounts)
    (
        checked.where("valid")
        .drop("valid", "reason")
        # Rows of a day go together, but a large day is split over several tasks.
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{out_dir}/actions")
    )
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return checked.select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- stock


def price_inventory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price-list item for every account, with opening quantity: the
    cross product of two tables, however long the price list is.

    Each account brings its stock along, so its items are looked up on the spot
    and no row of the product moves."""
    t = Tables(spark, data_dir)
    prices = t.price_list.select("item", F.col("item_order").cast("int").alias("item_order"), "buy_price", "sell_price")
    units = F.expr("aggregate(filter(stock, s -> s.item = item), 0L, (sum, s) -> sum + coalesce(s.qty, 0L))")
    rows = t.accounts.select("account_id", "stock").crossJoin(prices).withColumn("qty", F.coalesce(units, F.lit(0)).cast("long"))
    return rows.select("account_id", "item", "item_order", "qty", "buy_price", "sell_price", (F.col("qty") <= 0).alias("out_of_stock"))


def stock_changes(log: DataFrame) -> DataFrame:
    return log.where(F.col("item").isNotNull() & F.col("delta").isNotNull()).select(
        "account_id", "item", "seq", "delta"
    )


def stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    changes = stock_changes(L.dedupe_log(t.player_log.where(F.col("delta").isNotNull()), "item", "delta"))
    return L.stock_balance(changes, L.opening_stock(t.accounts))


def stock_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_balances(spark, data_dir)


def closing_stock_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.closing_stock(stock_balances(spark, data_dir), L.opening_stock(t.accounts), t.accounts)


def run_closing_stock(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the closing snapshot (overwritten as a whole)."""
    closing_stock_query(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def inventory_value_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    closing = closing_stock_query(spark, data_dir)
    priced = closing.join(t.price_list.select("item", "sell_price"), "item", "left")
    per_account = priced.groupBy("account_id").agg(
        F.sum(F.when(F.col("sell_price").isNotNull(), F.col("qty") * F.col("sell_price"))).alias("value"),
        F.sum(F.when(F.col("sell_price").isNull(), F.col("qty"))).alias("unvalued"),
        F.count_distinct("item").alias("items"),
    )
    return t.accounts.select("account_id").join(per_account, "account_id", "left").select(
        "account_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("value", "unvalued", "items")],
    )


# --------------------------------------------------------------- trades


def settled_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    trades = (
        L.dedupe_log(t.player_log.where(F.col("action").isin("buy", "sell")), "day", "action", "item")
        .select("account_id", "seq", "day", F.col("action").alias("side"), "item")
    )
    return L.settle_trades(trades, t.accounts, L.opening_stock(t.accounts), t.price_list)


def settle_trades_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled_trades(spark, data_dir).select(
        "account_id", "seq", "side", "item", "accepted", "money", "qty"
    )


def shop_flow_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    s = settled_trades(spark, data_dir)
    buy = F.col("accepted") & (F.col("side") == "buy")
    sell = F.col("accepted") & (F.col("side") == "sell")
    return s.groupBy("day", "item").agg(
        F.count(F.when(buy, 1)).alias("bought"),
        F.count(F.when(sell, 1)).alias("sold"),
        F.coalesce(F.sum(F.when(buy, F.col("buy_price"))), F.lit(0)).cast("long").alias("money_in"),
        F.coalesce(F.sum(F.when(sell, F.col("sell_price"))), F.lit(0)).cast("long").alias("money_out"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
    )


# ---------------------------------------------------------------- quota


def within_quota(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each costed action of a log without copies, and if the day's energy covers it."""
    quota = accounts.select("account_id", F.col("daily_quota").alias("quota"))
    return L.admit_within_quota(log.select("account_id", "day", "seq", "cost").join(quota, "account_id"))


def admitted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return within_quota(L.dedupe_log(t.player_log.where(F.col("cost").isNotNull()), "day", "cost"), t.accounts)


def admit_within_quota_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return admitted_events(spark, data_dir)


def daily_energy_use_query(spark: SparkSession, data_dir: str) -> DataFrame:
    a = admitted_events(spark, data_dir)
    return a.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.when(F.col("admitted"), F.col("cost"))), F.lit(0)).cast("long").alias("spent"),
        F.count(F.when(~F.col("admitted"), 1)).alias("rejected"),
        F.min(F.when(~F.col("admitted"), F.col("seq"))).alias("first_rejected_seq"),
        F.max(F.col("remaining") == 0).alias("exhausted"),
    )


# --------------------------------------------------------------- damage


def drawdowns(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    t = Tables(spark, data_dir)
    hits = L.dedupe_log(t.player_log.where(F.col("action") == "hit"), "damage", *cols)
    return L.drawdown_balances(hits, t.accounts)


def drawdown_balances_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return drawdowns(spark, data_dir).select(
        "account_id",
        "seq",
        "damage",
        F.col("block_after").alias("block"),
        F.col("hp_after").alias("hp"),
        "uncovered",
    )


def defeat_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    d = drawdowns(spark, data_dir, "ts")
    falls = (F.col("hp_after") == 0) & (F.col("hp_start") > 0)
    per_account = d.groupBy("account_id").agg(
        F.min(F.when(falls, F.struct("seq", "ts"))).alias("__first"),
        F.sum(F.greatest(F.coalesce("damage", F.lit(0)), F.lit(0))).alias("total_damage"),
        F.sum("uncovered").alias("uncovered"),
    )
    return t.accounts.select("account_id", "hp").join(per_account, "account_id", "left").select(
        "account_id",
        ((F.col("hp") == 0) | F.col("__first").isNotNull()).alias("defeated"),
        F.col("__first.seq").alias("defeat_seq"),
        F.col("__first.ts").alias("defeat_ts"),
        F.coalesce("total_damage", F.lit(0)).cast("long").alias("total_damage"),
        F.coalesce("uncovered", F.lit(0)).cast("long").alias("uncovered"),
    )


# ------------------------------------------------------------- activity


def action_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, distinct accounts and energy cost by day and action, with
    per-day and overall subtotals.

    A task holds the distinct rows that it gets, so a longer log is dealt to more
    tasks."""
    log = Tables(spark, data_dir).player_log
    tasks = log.count() // ROWS_PER_TASK + 1
    return (
        L.dedupe_log(log.repartition(tasks, "account_id", "seq"), "day", "action", "cost")
        .rollup("day", "action")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("account_id").alias("accounts"),
            F.coalesce(F.sum("cost"), F.lit(0)).cast("long").alias("cost"),
        )
    )


def top_accounts_per_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest accounts per day.  The rank filter becomes a window group
    limit that Spark also applies before the shuffle, so only the leading
    rows of each day travel; day totals come from a separate aggregation
    (one row per day) joined to the ten rows per day."""
    per = _log(spark, data_dir, "day").groupBy("day", "account_id").agg(F.count(F.lit(1)).alias("actions"))
    totals = per.groupBy("day").agg(F.sum("actions").alias("__total"))
    ranked = Window.partitionBy("day").orderBy(F.desc("actions"), F.asc("account_id"))
    top = per.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_ACCOUNTS)
    return top.join(totals, "day").select(
        "day",
        F.col("rank").cast("int"),
        "account_id",
        "actions",
        (F.col("actions") / F.col("__total")).alias("share"),
    )


def account_activity_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per account: counts per action type, other actions,
    first and last activity, and whether the account is known."""
    t = Tables(spark, data_dir)
    log = L.dedupe_log(t.player_log, "action", "ts")
    counts = [F.count(F.when(F.col("action") == a, 1)).alias(a) for a in L.ALL_ACTIONS]
    wide = log.groupBy("account_id").agg(
        *counts,
        F.count(F.when(~F.col("action").isin(*L.ALL_ACTIONS), 1)).alias("other"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    known = t.accounts.select("account_id").distinct().withColumn("known", F.lit(True))
    return wide.join(known, "account_id", "left").select(
        "account_id",
        *L.ALL_ACTIONS,
        "other",
        "first_ts",
        "last_ts",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def approx_daily_active_accounts_query(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per day and action from mergeable
    HyperLogLog sketches (exact for small groups), plus exact row counts."""
    log = Tables(spark, data_dir).player_log
    return log.groupBy("day", "action").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_config_k)).alias("active"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_damage_quantiles_query(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per day, exact hit count and approximate median and 95th percentile
    damage (values that occur, with bounded rank error)."""
    hits = _log(spark, data_dir, "day", "action", "damage").where(
        (F.col("action") == "hit") & F.col("damage").isNotNull()
    )
    return hits.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("damage", [0.5, 0.95], accuracy).alias("q"),
    ).select("day", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95"))


# ---------------------------------------------------------------- replay


def replay_farm_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state in which the whole log leaves all accounts and farms.

    Rows with the part 'account' hold an account's money, stock and energy, and
    what it did: admitted and rejected actions, trades, tile changes, and crops
    planted and ended.  Rows with the part 'cell' hold a farm cell's tile, how
    often it changed, and the crop that stands on it with its growth stage; a
    crop outside its farm's map has no tile.  The columns of the other part are
    null.

    An action that the day's energy didn't cover changes nothing anywhere.  The
    log is read once: its rows are stored without copies, and each part of the
    state follows from those."""
    t = Tables(spark, data_dir)
    on_cells = ["grid_id", "row", "col", "occupant_id"]
    log = stored(L.dedupe_log(t.player_log, "ts", "day", "action", "item", "delta", "cost", *on_cells), "log-without-copies")
    rejected = within_quota(log.where("cost is not null"), t.accounts).where("not admitted").select("account_id", "seq")
    farming = log.where("grid_id is not null and row is not null and col is not null")
    done = stored(farming.join(rejected, ["account_id", "seq"], "left_anti"), "farm-actions")
    cells, updates = farm_cells(spark, data_dir), tile_updates(done)
    tended = done.where(F.col("action").isin("plant", "harvest", "remove"))

    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tiles_changed", "crops_planted", "crops_ended")]
    ledger = L.replay_accounts(log, t.accounts, t.price_list)
    accounts = (
        ledger.join(G.tile_changes_by_account(cells, updates, t.plantings), "account_id", "left")
        .join(G.crops_by_account(tended, t.plantings, t.crop_kinds), "account_id", "left")
        .select(F.lit("account").alias("part"), *ledger.columns, *counts)
    )
    tiles = G.apply_cell_updates(cells, updates, t.plantings)
    crops = G.standing_crops(t.plantings, t.crop_kinds, tended, CLOSE_DAY)
    farms = tiles.join(crops, G.CELL, "full").withColumn("part", F.lit("cell"))
    return accounts.unionByName(farms, allowMissingColumns=True)


def weekly_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the accounts first active in each week, how many are active again in
    each later week.

    The log is reduced to one row per account and week before anything else,
    so copies don't count and a busy account weighs no more than others."""
    week = F.floor((F.col("day") + 6) / 7).cast("long").alias("week")
    active = Tables(spark, data_dir).player_log.select("account_id", week).distinct()
    weeks = active.groupBy("account_id").agg(F.sort_array(F.collect_set("week")).alias("weeks"))
    each = weeks.select(F.col("weeks")[0].alias("cohort"), F.explode("weeks").alias("week"))
    counts = each.groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_later")).agg(F.count("*").alias("active"))
    sizes = counts.where("weeks_later = 0").select("cohort", F.col("active").alias("size"))
    return counts.join(sizes, "cohort").select(
        "cohort", "weeks_later", "active", "size", (F.col("active") / F.col("size")).alias("share")
    )


def player_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's play sessions, which a break of over half an hour ends."""
    log = _log(spark, data_dir, "ts", "cost")
    return L.sessions(log, SESSION_BREAK_MINUTES)


def account_statements_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly money statements of all accounts, quiet weeks included.

    A statement exists for every account and every week of the log, so the
    weeks are gathered in one list, which grows with time only."""
    t = Tables(spark, data_dir)
    week = F.floor((F.col("day") + 6) / 7).cast("long")
    weeks = t.player_log.select(week.alias("week")).distinct().agg(F.collect_list("week").alias("weeks"))
    rows = t.accounts.select("account_id", F.coalesce("money", F.lit(0)).alias("money")).crossJoin(F.broadcast(weeks))
    rows = rows.select("account_id", "money", F.explode("weeks").alias("week"))
    amount = lambda side, price: F.sum(F.when(F.col("side") == side, F.col(price)))
    traded = (
        settled_trades(spark, data_dir)
        .where("accepted")
        .groupBy("account_id", week.alias("week"))
        .agg(
            amount("sell", "sell_price").alias("earned"),
            amount("buy", "buy_price").alias("spent"),
            F.count(F.lit(1)).alias("trades"),
        )
    )
    upto = Window.partitionBy("account_id").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.join(traded, ["account_id", "week"], "left")
        .fillna(0, ["earned", "spent", "trades"])
        .withColumn("closing", F.col("money") + F.sum(F.col("earned") - F.col("spent")).over(upto))
        .withColumn("opening", F.col("closing") - F.col("earned") + F.col("spent"))
        .select("account_id", "week", "opening", "earned", "spent", "closing", "trades")
    )


def run_account_statements(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write all statements anew, so a rerun gives the same table."""
    account_statements_query(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def harvest_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many harvested units of each product an account later sold."""
    t = Tables(spark, data_dir)
    moves = t.player_log.where(
        F.col("action").isin("buy", "sell") | (F.col("item").isNotNull() & F.col("delta").isNotNull())
    )
    log = L.dedupe_log(moves, "action", "item", "delta")
    return L.harvest_sales(log, t.accounts, L.opening_stock(t.accounts), t.price_list)


FUNNEL = ("till", "plant", "harvest", "sell")


def farming_funnel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the accounts first active in each week, how many go on to till, plant,
    harvest and sell, each after the step before."""
    log = Tables(spark, data_dir).player_log.select("account_id", "seq", "day", "action")
    reached = log.groupBy("account_id").agg(
        F.floor((F.min("day") + 6) / 7).cast("long").alias("cohort"), F.min(F.when(F.col("action") == FUNNEL[0], F.col("seq"))).alias("step1")
    )
    for step, action in enumerate(FUNNEL[1:], 2):
        # Stored, so that a busy account's rows are split over several tasks.
        reached = stored(reached, "farming-steps")
        last = F.col(f"step{step - 1}")
        after = log.where(F.col("action") == action).join(reached.select("account_id", last), "account_id").where(F.col("seq") > last)
        reached = reached.join(after.groupBy("account_id").agg(F.min("seq").alias(f"step{step}")), "account_id", "left")
    counts = reached.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("size"), F.array(*[F.count(f"step{i + 1}") for i in range(len(FUNNEL))]).alias("reached")
    )
    return counts.select("cohort", "size", F.posexplode("reached").alias("step", "reached")).select(
        "cohort", (F.col("step") + 1).alias("step"), "reached", "size", (F.col("reached") / F.col("size")).alias("share")
    )
