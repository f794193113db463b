"""Farm-grid operators: character rasters as cell tables, overlays, tile
updates, growth stages and harvest readiness.

Cells are rows (grid_id, row, col, tile) with row and col from 0 at the top
left.  The growth rules are data: each crop kind has inclusive age bands
(from_age, to_age, stage), a ready stage, a product and quantity, and an
optional regrow time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import strip_space
from larder.session import lookup_side

CELL = ["grid_id", "row", "col"]

# Tile codes and their labels (case-sensitive); other tiles have no label.
LEGEND = {"G": "grass", "S": "soil", "U": "untilled soil"}
TILLED = "S"
UNTILLED = "U"


def grid_cells(maps: DataFrame, id_col: str = "grid_id", text_col: str = "content") -> DataFrame:
    """One row per character of a grid's text.

    Lines end at LF (a CR before it is dropped, and a final line ending adds
    no line); each line is trimmed of outer white space.  A blank line keeps
    its row number but gives no cells; ragged lines give ragged rows.

    A map is a small text with very many cells, so Spark takes the cells for a
    small table.  The hint keeps joins from sending all of them to every task."""
    body = F.regexp_replace(F.col(text_col), "\n\\z", "")
    lines = maps.select(
        F.col(id_col).alias("grid_id"), F.posexplode(F.split(body, "\n", -1)).alias("row", "line")
    ).withColumn("line", strip_space(F.regexp_replace("line", "\r\\z", "")))
    return (
        lines.where(F.length("line") > 0)
        .select("grid_id", F.col("row").cast("int"), F.posexplode(F.split("line", "")).alias("col", "tile"))
        .select("grid_id", "row", F.col("col").cast("int"), "tile")
        .hint("merge")
    )


def grid_dimensions(cells: DataFrame) -> DataFrame:
    """Height (largest row with a cell + 1), width of row 0 (0 if blank) and
    whether any non-blank row has another length than row 0."""
    rows = cells.groupBy("grid_id", "row").agg(F.count(F.lit(1)).alias("n"))
    width = F.coalesce(F.max(F.when(F.col("row") == 0, F.col("n"))), F.lit(0))
    return rows.groupBy("grid_id").agg(
        (F.max("row") + 1).cast("int").alias("height"),
        width.cast("int").alias("width"),
        ((F.max("n") != width) | (F.min("n") != width)).alias("ragged"),
    )


def tile_label(tile: str | Column, legend: dict[str, str] | None = None) -> Column:
    """Label of a tile code from a legend; NULL for unknown tiles."""
    legend = LEGEND if legend is None else legend
    t = F.col(tile) if isinstance(tile, str) else tile
    expr = None
    for code, label in legend.items():
        expr = F.when(t == code, label) if expr is None else expr.when(t == code, label)
    return expr if expr is not None else F.lit(None).cast("string")


def overlay_grid(cells: DataFrame, plantings: DataFrame, legend: dict[str, str] | None = None) -> DataFrame:
    """Each cell with its tile label and its planting, if any."""
    occ = plantings.select(*CELL, "occupant_id", "kind")
    return cells.join(occ, CELL, "left").select(
        *CELL, "tile", tile_label("tile", legend).alias("label"), "occupant_id", "kind"
    )


def free_cells(cells: DataFrame, plantings: DataFrame, tile: str = TILLED) -> DataFrame:
    """Cells of one tile type on which nothing is planted."""
    return cells.where(F.col("tile") == tile).join(plantings.select(*CELL), CELL, "left_anti").select(*CELL)


# Updates of one cell are compared in chunks of this many microseconds of
# event time (one hour), so a cell with a huge share of the log is still
# split over many window partitions.
UPDATE_CHUNK_MICROS = 3_600_000_000


def _effective_updates(cells: DataFrame, updates: DataFrame, plantings: DataFrame) -> DataFrame:
    """Updates that can act, each with its target tile and whether it changed
    the tile (see ``apply_cell_updates``).

    Inside an hour chunk of a cell, an update changes the tile when its target
    differs from the previous update's target (a bounded window).  The first
    update of a chunk is compared with the last target of the cell's previous
    chunk, or with the starting tile, taken from a one-row-per-chunk summary."""
    occupied = plantings.select(*CELL).distinct().withColumn("__occ", F.lit(True))
    ops = (
        updates.join(cells.where(F.col("tile").isin(TILLED, UNTILLED)), CELL)
        .join(occupied, CELL, "left")
        .where((F.col("op") == "till") | ((F.col("op") == "untill") & F.col("__occ").isNull()))
        .withColumn("target", F.when(F.col("op") == "till", TILLED).otherwise(UNTILLED))
        # A missing time sorts first, so it belongs to the lowest chunk.
        .withColumn(
            "__chunk",
            F.coalesce(F.floor(F.unix_micros("ts") / F.lit(UPDATE_CHUNK_MICROS)), F.lit(-(2**62))).cast("long"),
        )
    )
    order = F.struct("ts", "account_id", "seq")
    local = Window.partitionBy(*CELL, "__chunk").orderBy("ts", "account_id", "seq")
    ops = ops.withColumn("__prev", F.lag("target").over(local))
    chunks = ops.groupBy(*CELL, "__chunk").agg(F.max_by("target", order).alias("__last"), F.min("tile").alias("tile"))
    by_chunk = Window.partitionBy(*CELL).orderBy("__chunk")
    chunks = chunks.select(
        *CELL, "__chunk", F.coalesce(F.lag("__last").over(by_chunk), F.col("tile")).alias("__before_chunk")
    )
    ops = ops.join(chunks, [*CELL, "__chunk"])
    before = F.coalesce(F.col("__prev"), F.col("__before_chunk"))
    return ops.withColumn("changed", F.col("target") != before).drop("__prev", "__before_chunk", "__chunk")


def apply_cell_updates(cells: DataFrame, updates: DataFrame, plantings: DataFrame) -> DataFrame:
    """Apply till and untill updates to a grid snapshot.

    updates: grid_id, row, col, op ('till' or 'untill') and an order given by
    (ts, account_id, seq).  till turns 'U' into 'S'; untill turns 'S' into
    'U' unless something is planted there; nothing else changes.  Plantings
    are fixed for the batch.  Output: every cell with its final tile and the
    number of updates that changed it.

    With plantings fixed, an untill on a planted cell never acts, so those
    are dropped first; every remaining update on an 'S' or 'U' cell sets the
    tile to its target, and a change is a target that differs from the state
    before it (the previous target, or the starting tile)."""
    ops = _effective_updates(cells, updates, plantings)
    per_cell = ops.groupBy(*CELL).agg(
        F.max_by("target", F.struct("ts", "account_id", "seq")).alias("__final"),
        F.count(F.when(F.col("changed"), 1)).alias("changes"),
    )
    return cells.join(per_cell, CELL, "left").select(
        *CELL,
        F.coalesce("__final", "tile").alias("tile"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
    )


def tile_changes_by_account(cells: DataFrame, updates: DataFrame, plantings: DataFrame) -> DataFrame:
    """How many tile changes each account's updates made."""
    ops = _effective_updates(cells, updates, plantings)
    return ops.groupBy("account_id").agg(F.count(F.when(F.col("changed"), 1)).alias("tiles_changed"))


def crops_by_account(actions: DataFrame, plantings: DataFrame, kinds: DataFrame) -> DataFrame:
    """How many crops each account planted on a cell, and how many it ended.

    actions: account_id, seq, ts, action, occupant_id of 'plant', 'harvest' and
    'remove', copies dropped.  A crop ends when it is removed, or harvested if
    its kind doesn't grow again, by the first action that does so; crops of
    unknown kinds only end when removed.  Output: account_id, crops_planted,
    crops_ended."""
    once = kinds.where("regrow_days is null").select("kind", F.lit(True).alias("once"))
    crops = plantings.select("occupant_id", "kind").join(once, "kind", "left")
    ended = (
        actions.where("action != 'plant'")
        .join(crops, "occupant_id")
        .where((F.col("action") == "remove") | F.col("once"))
        .groupBy("occupant_id")
        .agg(F.min(F.struct("ts", "account_id", "seq")).alias("first"))
        .select("first.account_id", F.lit(0).alias("planted"), F.lit(1).alias("ended"))
    )
    planted = actions.where("action = 'plant'").select("account_id", F.lit(1).alias("planted"), F.lit(0).alias("ended"))
    return planted.unionByName(ended).groupBy("account_id").agg(
        F.sum("planted").alias("crops_planted"), F.sum("ended").alias("crops_ended")
    )


def standing_crops(plantings: DataFrame, kinds: DataFrame, actions: DataFrame, as_of_day: int) -> DataFrame:
    """The crops that stand on farms at the end of a day, after all actions.

    actions: day, action and occupant_id of 'harvest' and 'remove' up to then.
    A crop is gone once removed, or harvested if its kind doesn't grow again.
    Output: grid_id, row, col, occupant_id, kind and stage, which is null for
    kinds without growth rules."""
    kept = plantings.where(F.col("start_day") <= as_of_day).join(
        actions.where("action = 'remove' and occupant_id is not null").select("occupant_id"), "occupant_id", "left_anti"
    )
    last = latest_harvests(actions.where("action = 'harvest' and occupant_id is not null"), as_of_day)
    staged = stage_by_age(kept, kinds, last, F.lit(as_of_day).cast("long")).select("occupant_id", "stage")
    once = kinds.where("regrow_days is null").select("kind", F.lit(True).alias("once"))
    return (
        kept.join(last, "occupant_id", "left")
        .join(once, "kind", "left")
        .where(F.col("last_harvest_day").isNull() | F.col("once").isNull())
        .join(staged, "occupant_id", "left")
        .select(*CELL, "occupant_id", "kind", "stage")
    )


def crop_bands(kinds: DataFrame) -> DataFrame:
    """Growth rules as one row per (kind, age band)."""
    return kinds.select(
        "kind", "ready_stage", "product", "qty", "regrow_days", F.explode("bands").alias("b")
    ).select("kind", "ready_stage", "product", "qty", "regrow_days", "b.from_age", "b.to_age", "b.stage")


def latest_harvests(harvests: DataFrame, upto_day: int | Column) -> DataFrame:
    """occupant_id -> latest harvest day on or before ``upto_day``."""
    upto = F.lit(upto_day) if isinstance(upto_day, int) else upto_day
    return (
        harvests.where(F.col("day") <= upto)
        .groupBy("occupant_id")
        .agg(F.max("day").alias("last_harvest_day"))
    )


def stage_by_age(
    plantings: DataFrame, kinds: DataFrame, last_harvest: DataFrame, as_of: Column, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Growth stage of each planting as of the day ``as_of`` (a column, so one
    planting can be staged for several days at once).

    age = as_of - start_day; negative ages and unknown kinds are left out.  A
    kind without regrow time ends at its first harvest (left out).  A
    regrowing kind harvested on day h sits at ready_stage - 1 while
    as_of - h < regrow_days and its band stage has reached ready_stage.

    The band table is a few rows per kind; it is broadcast after a size check
    and joined on kind with the age range as a filter.
    Output: occupant_id, grid_id, row, col, kind, age, stage,
    last_harvest_day, ready_stage, product, qty, regrow_days and the
    ``keep`` columns of ``plantings``."""
    bands = lookup_side(crop_bands(kinds))
    staged = (
        plantings.withColumn("age", (as_of - F.col("start_day")).cast("long"))
        .where(F.col("age") >= 0)
        .join(bands, "kind")
        .where(F.col("age").between(F.col("from_age"), F.col("to_age")))
        .join(last_harvest, "occupant_id", "left")
    )
    regrowing = F.col("regrow_days").isNotNull()
    harvested = F.col("last_harvest_day").isNotNull()
    held_back = (
        regrowing
        & harvested
        & (F.col("stage") >= F.col("ready_stage"))
        & ((as_of - F.col("last_harvest_day")) < F.col("regrow_days"))
    )
    return staged.where(regrowing | ~harvested).select(
        "occupant_id",
        "grid_id",
        "row",
        "col",
        "kind",
        "age",
        F.when(held_back, F.col("ready_stage") - 1).otherwise(F.col("stage")).cast("int").alias("stage"),
        "last_harvest_day",
        "ready_stage",
        "product",
        "qty",
        "regrow_days",
        *keep,
    )


def ready_yield(staged: DataFrame) -> DataFrame:
    """Staged plantings at their ready stage, with product, quantity and
    whether they regrow."""
    return staged.where(F.col("stage") == F.col("ready_stage")).select(
        "occupant_id", "grid_id", "kind", "product", "qty", F.col("regrow_days").isNotNull().alias("regrows")
    )


def tile_mix(cells: DataFrame, plantings: DataFrame) -> DataFrame:
    """Per farm: cells by tile, plantings standing on cells (and on tilled
    soil) and plantings of the farm that stand on no cell."""
    per_tile = cells.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("tile") == "G", 1)).alias("grass"),
        F.count(F.when(F.col("tile") == "S", 1)).alias("soil"),
        F.count(F.when(F.col("tile") == "U", 1)).alias("untilled"),
        F.count(F.when(~F.col("tile").isin("G", "S", "U"), 1)).alias("other"),
    )
    placed = (
        plantings.select(*CELL)
        .join(cells, CELL, "left")
        .groupBy("grid_id")
        .agg(
            F.count(F.when(F.col("tile").isNotNull(), 1)).alias("planted"),
            F.count(F.when(F.col("tile") == "S", 1)).alias("planted_soil"),
            F.count(F.when(F.col("tile").isNull(), 1)).alias("off_map"),
        )
    )
    return per_tile.join(placed, "grid_id", "left").select(
        "grid_id",
        "cells",
        "grass",
        "soil",
        "untilled",
        "other",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("planted", "planted_soil", "off_map")],
    )


def planting_summary(plantings: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per farm and exact kind: plantings, first and last start day, and
    whether the kind has growth rules."""
    known = kinds.select("kind").distinct().withColumn("known", F.lit(True))
    return (
        plantings.groupBy("grid_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("plantings"),
            F.min("start_day").alias("first_day"),
            F.max("start_day").alias("last_day"),
        )
        .join(known, "kind", "left")
        .select(
            "grid_id", "kind", "plantings", "first_day", "last_day", F.coalesce("known", F.lit(False)).alias("known")
        )
    )
