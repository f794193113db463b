"""Running sums and running minimums that stay parallel on hot keys.

A window partitioned by an owner key puts all of that owner's rows into one
task.  When one account or plan holds a large share of a log, that task
becomes the job.  The helpers here split every owner's rows into chunks of
consecutive positions (``order // chunk_width``), run the window inside each
chunk, summarise each chunk in one row, combine the summaries with a second
window that only sees one row per chunk, and join the offsets back.  Each
window partition is bounded by ``chunk_width`` positions, whatever the skew.

Physically that is one shuffle of the rows (by key and chunk), one small
shuffle of the chunk summaries and a join whose large side is already
partitioned by key and chunk.  Rows and summaries read the same shuffle, so
whatever made the rows runs once; pass only columns that are used later, or
Spark prunes the rows' side and has to make a shuffle for each.

Chunks by position are even where ``order`` is dense, like a counter per key.
Where it may have gaps, like a timestamp, ``stored_ranges`` first cuts the table
into ranges of about equal size, and each key's rows of a range are a chunk.

Running sums compose, and so do running minimums of running sums:
``min over the prefix = min(min over earlier chunks, offset + min inside this
chunk)``.  That is enough for the floored balances used throughout the
library, because a balance floored at zero after every change equals
``p - least(0, min(p over the prefix))`` where ``p`` is the unfloored running
total including the opening value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import stored

DEFAULT_CHUNK_WIDTH = 1 << 16

_CHUNK = "__chunk"
RANGE = "__range"


def stored_ranges(df: DataFrame, keys: Sequence[str], order: str, ranges: int | None = None) -> DataFrame:
    """Store a table in ranges of (keys, order) of about equal size, with the
    number of each row's range in the column ``RANGE``.

    Whatever the values of ``order``, a key with few rows lies in one or two
    ranges and a busy one in as many as its share of the rows takes.  The ranges
    are stored because Spark may draw others when it computes them again."""
    place = [ranges] if ranges else []
    return stored(df.repartitionByRange(*place, *keys, order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Mapping[str, str | Column],
    running_min: Sequence[str] = (),
    *,
    totals: bool = False,
    largest: Mapping[str, str | Column] | None = None,
    chunk_width: int | None = None,
) -> DataFrame:
    """For each ``name -> value`` in ``sums``, add column ``name``: the sum of
    ``value`` over the rows of the same ``keys`` whose ``order`` is at or
    before this row's.  For each name in ``running_min`` also add
    ``<name>_min``: the smallest of those running sums so far.  With
    ``totals``, every row also gets its key's final values: ``<name>_total``
    and, for running minimums, ``<name>_total_min``.  They come from the
    chunk summaries, so no further aggregation over the rows is needed.  For each
    ``name -> value`` in ``largest``, every row gets the largest value of its key
    in the same way.

    ``order`` must be a non-null integral column, unique within ``keys``;
    key columns must be non-null.  A table from ``stored_ranges`` over the same
    keys and order is cut into its ranges.
    """
    keys = list(keys)
    names = list(sums)
    width = chunk_width or DEFAULT_CHUNK_WIDTH
    chunk = F.col(RANGE) if RANGE in df.columns else F.floor(F.col(order) / F.lit(width))
    d = df.withColumn(_CHUNK, chunk.cast("long")).where(F.col(_CHUNK).isNotNull()).drop(RANGE)
    for n in names:
        d = d.withColumn(f"__v_{n}", _col(sums[n]))
    local = Window.partitionBy(*keys, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for n in names:
        d = d.withColumn(f"__l_{n}", F.sum(f"__v_{n}").over(local))
    for n in running_min:
        d = d.withColumn(f"__lm_{n}", F.min(f"__l_{n}").over(local))

    aggs = [F.sum(f"__v_{n}").alias(f"__cs_{n}") for n in names]
    aggs += [F.min(f"__l_{n}").alias(f"__cm_{n}") for n in running_min]
    largest = dict(largest or {})
    aggs += [F.max(_col(value)).alias(f"__cl_{n}") for n, value in largest.items()]
    # A summary that depends on every column needs the same shuffle as the rows,
    # which Spark then reuses.  The condition always holds.
    aggs.append(F.max(F.xxhash64(*[c for c in df.columns if c != RANGE])).alias("__all"))
    summary = d.groupBy(*keys, _CHUNK).agg(*aggs).where(F.col("__all").isNotNull())
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    keep = [*keys, _CHUNK]
    for n in names:
        summary = summary.withColumn(f"__o_{n}", F.coalesce(F.sum(f"__cs_{n}").over(before), F.lit(0)))
        keep.append(f"__o_{n}")
    for n in running_min:
        summary = summary.withColumn(f"__pm_{n}", F.min(F.col(f"__o_{n}") + F.col(f"__cm_{n}")).over(before))
        keep.append(f"__pm_{n}")
    whole = Window.partitionBy(*keys)
    for n in largest:
        summary = summary.withColumn(n, F.max(f"__cl_{n}").over(whole))
        keep.append(n)
    if totals:
        for n in names:
            summary = summary.withColumn(f"{n}_total", F.sum(f"__cs_{n}").over(whole))
            keep.append(f"{n}_total")
        for n in running_min:
            summary = summary.withColumn(
                f"{n}_total_min", F.min(F.col(f"__o_{n}") + F.col(f"__cm_{n}")).over(whole)
            )
            keep.append(f"{n}_total_min")

    out = d.join(summary.select(*keep), on=[*keys, _CHUNK], how="inner")
    for n in names:
        out = out.withColumn(n, F.col(f"__o_{n}") + F.col(f"__l_{n}"))
    for n in running_min:
        here = F.col(f"__o_{n}") + F.col(f"__lm_{n}")
        prev = F.col(f"__pm_{n}")
        out = out.withColumn(f"{n}_min", F.when(prev.isNull(), here).otherwise(F.least(prev, here)))
    produced = set(names) | {f"{n}_min" for n in running_min} | set(largest)
    if totals:
        produced |= {f"{n}_total" for n in names} | {f"{n}_total_min" for n in running_min}
    helpers = [c for c in out.columns if c.startswith("__") and c not in df.columns and c not in produced]
    return out.drop(*helpers)


def ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str,
    *,
    chunk_width: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... within ``keys`` by a unique integral ``order``.

    The same as ``row_number()`` over a window partitioned by ``keys``, but no
    task ever holds more than ``chunk_width`` positions of one key.  With no
    keys the whole table is numbered, see ``numbered``."""
    if not keys:
        return numbered(df, order, out)
    return prefix_scan(df, keys, order, {out: F.lit(1).cast("long")}, chunk_width=chunk_width)


def numbered(df: DataFrame, order: str, out: str) -> DataFrame:
    """Number all rows of a table 1, 2, ... by a unique ``order``, whose values
    may lie close together or far apart.

    The rows are written in ranges of ``order`` of about equal size, numbered
    in each range, and moved up by the counts of the ranges before: one row per
    range is all that meets in one task."""
    rows = stored_ranges(df, [], order)
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy("__range").orderBy(order))
    return (
        rows.withColumn(out, inside)
        .join(F.broadcast(offsets), "__range")
        .withColumn(out, F.col("__before") + F.col(out))
        .select(*df.columns, out)
    )


def floored(total: str | Column, total_min: str | Column, opening: str | Column) -> Column:
    """Balance floored at zero after every change, from the unfloored running
    total of the changes and its running minimum: ``b = max(0, b' + delta)``
    starting from ``opening`` equals ``p - least(0, min p)`` with
    ``p = opening + running total``."""
    o = _col(opening)
    return (o + _col(total)) - F.least(F.lit(0), o + _col(total_min))


def floored_balance(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    delta: str | Column,
    opening: str | Column,
    out: str,
    *,
    chunk_width: int | None = None,
) -> DataFrame:
    """Balance after each change when it is floored at zero after every change,
    starting from ``opening`` (see ``floored``)."""
    scanned = prefix_scan(df, keys, order, {"__p": delta}, ["__p"], chunk_width=chunk_width)
    return scanned.withColumn(out, floored("__p", "__p_min", opening)).drop("__p", "__p_min")
