"""Sectioned record files: a header line opens a section, other lines are
``KIND VALUE`` records.

A file arrives as one row (path, whole text); its lines are exploded with
their line numbers and sections are numbered by a running count of headers.
All numbering is done by windows over the lines of one file, which share one
shuffle.  A file's lines never outgrow a task: its text fits in one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import PLAIN_INTEGER, is_blank, strip_space

# Monster kinds the encounter summaries count as known (exact case).
KNOWN_KINDS = ("Mite", "Ooze", "Warden", "Husk", "Wisp")

RECORD_COLUMNS = ["file", "section", "pos", "kind", "value", "status"]


def file_lines(files: DataFrame, path_col: str = "file", text_col: str = "content") -> DataFrame:
    """One row per line: (file, line_no from 0, line).  A line ends at LF or
    CRLF; the CR is not part of the line."""
    return files.select(
        F.col(path_col).alias("file"),
        F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line"),
    ).withColumn("line", F.regexp_replace("line", "\r\\z", ""))


def parse_sections(files: DataFrame, header: str = "Encounter") -> DataFrame:
    """Typed records per section.

    A line starting with ``header`` (tested before trimming) opens the next
    section, numbered from 0 per file.  Other non-blank lines are records:
    trimmed, exactly two single-space tokens, the second a base-10 integer.
    Bad records get status 'error'; records before the first header have a
    NULL section and status 'error'; a section without records gives one
    'empty' row.  Output: file, section, pos, kind, value, status, line_no,
    line."""
    lines = file_lines(files).withColumn("is_header", F.col("line").startswith(header))
    kept = lines.where(F.col("is_header") | ~is_blank("line"))
    before = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    headers = F.sum(F.col("is_header").cast("int")).over(before)
    kept = kept.withColumn("section", F.when(headers > 0, headers - 1).cast("int"))

    # Records of a section follow its header, so the header's number is 0.
    inside = Window.partitionBy("file", "section")
    is_record = (~F.col("is_header")).cast("int")
    kept = kept.withColumns(
        {
            "n": F.sum(is_record).over(inside.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)),
            "n_all": F.sum(is_record).over(inside),
        }
    ).where(~F.col("is_header") | (F.col("n_all") == 0))

    tokens = F.split(strip_space("line"), " ", -1)
    value = F.get(tokens, 1)
    number = value.try_cast("bigint")
    good = (
        ~F.col("is_header")
        & F.col("section").isNotNull()
        & (F.size(tokens) == 2)
        & F.coalesce(value.rlike(PLAIN_INTEGER), F.lit(False))
        & number.isNotNull()
    )
    return kept.select(
        "file",
        "section",
        F.when(~F.col("is_header"), F.col("n") - 1).cast("int").alias("pos"),
        F.when(good, F.get(tokens, 0)).alias("kind"),
        F.when(good, number).alias("value"),
        F.when(F.col("is_header"), "empty").when(good, "ok").otherwise("error").alias("status"),
        "line_no",
        F.when(~F.col("is_header"), F.col("line")).alias("line"),
    )


def number_records(records: DataFrame, kinds: Sequence[str] = KNOWN_KINDS) -> DataFrame:
    """Number each file's known records from 0 without gaps, across sections,
    in (section, pos) order; unknown kinds are dropped."""
    known = records.where((F.col("status") == "ok") & F.col("kind").isin(list(kinds)))
    # Within a file, (section, pos) runs in line order, so the line number
    # orders the records the same way.
    number = F.row_number().over(Window.partitionBy("file").orderBy("line_no")) - 1
    return known.select("file", "section", "pos", "kind", "value", number.cast("long").alias("monster_no"))


def encounter_summary(records: DataFrame, kinds: Sequence[str] = KNOWN_KINDS) -> DataFrame:
    """Per file and section: known monsters, their total value, unknown and
    bad records (empty sections included)."""
    ok = F.col("status") == "ok"
    known = ok & F.col("kind").isin(list(kinds))
    return (
        records.where(F.col("section").isNotNull())
        .groupBy("file", "section")
        .agg(
            F.count(F.when(known, 1)).alias("monsters"),
            F.coalesce(F.sum(F.when(known, F.col("value"))), F.lit(0)).cast("long").alias("total_value"),
            F.count(F.when(ok & ~known, 1)).alias("unknown"),
            F.count(F.when(F.col("status") == "error", 1)).alias("errors"),
        )
    )


def kind_stats(records: DataFrame, kinds: Sequence[str] = KNOWN_KINDS) -> DataFrame:
    """Per exact kind over all files: records, files, value range and mean."""
    return (
        records.where(F.col("status") == "ok")
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("file").alias("files"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
        .withColumn("known", F.col("kind").isin(list(kinds)))
    )
