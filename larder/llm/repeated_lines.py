"""Removal of passages that earlier documents have word for word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import table, written

WINDOW_PIECES = 3
LONG_CHARACTERS = 300
LONG_WORDS = r"^\s*+(?:\S++\s++){25}\S"
# The white space is looked for first, as most characters fail there.
SENTENCE_END = r"""(?=\s)(?<=[.!?\u2026]["')\]\u201d\u2019]{0,2})|(?<=[\u3002\uff01\uff1f])"""
# So few words that a long line has three such runs.
WORD_RUN = r"(?:\s*+\S++){1,12}+(?:\s++\z)?+"


def _cut(line: Column) -> Column:
    """A line of up to 25 words and 300 characters as it is; a longer one in
    sentences, or in runs of words if it has fewer than three sentences.  White
    space stays before what follows it."""
    runs = F.when(line.rlike(r"\S"), F.regexp_extract_all(line, F.lit(WORD_RUN), F.lit(0))).otherwise(F.array(line))
    # As the only element of an array, the sentences are made once and used twice.
    sentences = F.transform(F.array(F.split(line, SENTENCE_END)), lambda x: F.when(F.size(x) >= WINDOW_PIECES, x).otherwise(runs))
    return F.when((F.length(line) > LONG_CHARACTERS) | line.rlike(LONG_WORDS), sentences[0]).otherwise(F.array(line))


def _marked(docs: DataFrame) -> DataFrame:
    """Documents with a mark that tells apart rows with one doc_id."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("mark"), text.alias("text"))


def _pieces() -> Column:
    """The pieces (line, part, text) of the column text."""

    def of_line(line: Column, i: Column) -> Column:
        return F.transform(_cut(line), lambda x, j: F.struct(i.alias("line"), j.alias("part"), x.alias("text")))

    return F.flatten(F.transform(F.split("text", "\n"), of_line))


def _unindented(piece: Column) -> Column:
    """A piece's text without the white space that parts it from the piece before."""
    return F.when(piece["part"] > 0, F.ltrim(piece["text"], F.lit(" \t\r\f\v"))).otherwise(piece["text"])


def line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, mark, pos, hash, hash2) of each run of three pieces, at every
    piece; a text of fewer pieces is one window.

    Runs of blank lines don't count as text."""
    texts = _marked(docs).select("doc_id", "mark", F.transform(_pieces(), _unindented).alias("texts"))
    joined = F.expr(
        f"""transform(sequence(0, greatest(0, size(texts) - {WINDOW_PIECES})), i ->
            concat_ws('\\n', slice(texts, i + 1, {WINDOW_PIECES})))"""
    )
    windows = texts.select("doc_id", "mark", F.posexplode(joined).alias("pos", "window")).where(F.col("window").rlike(r"\S"))
    # Together 128 bits, in less room than a binary digest.
    return windows.select("doc_id", "mark", "pos", F.xxhash64("window").alias("hash"), F.xxhash64(F.lit(1), "window").alias("hash2"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from documents (doc_id, text) every passage that occurred before,
    in a smaller doc_id or further up.

    Long lines are cut into sentences; other lines are one piece each.  Every
    three consecutive pieces form a window, so windows overlap, and a text of
    fewer pieces is a window as a whole.  Of the windows that are equal
    anywhere, all but the first are taken out, and with them each piece that
    one of them covers.  Pieces compare exactly.  So whole lines in a row that
    came before are found if they are three or have over 50 words together;
    only a line without any white space or sentence end may be missed.

    Returns one row per document: doc_id, text (what is left, with its own line
    breaks and spaces; "" if nothing or null), n_lines and removed_lines, the
    lines of which nothing is left.  Rows that repeat both doc_id and text all
    count as first."""
    # Stored, so that each text is cut once.
    windows, key = written(line_windows(docs), "line-windows"), ["hash", "hash2"]
    # Few windows are repeated, so only their keys are counted at first.  These are
    # stored as well: a join with counts still to be made couldn't split a window
    # that very many documents have.
    repeated = written(windows.groupBy(key).count().where("count > 1").select(key), "repeated-keys")
    # Orders windows by doc_id and position, null doc_ids last.
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("decimal(38,0)") * F.lit(1 << 31) + F.col("pos")
    copies = written(windows.join(repeated, key).withColumn("place", place.cast("decimal(38,0)")), "repeated-windows")
    later = copies.join(copies.groupBy(key).agg(F.min("place").alias("first")), key).where("place > first")
    covered = later.groupBy("doc_id", "mark").agg(F.sort_array(F.collect_set("pos")).alias("starts"))
    found = _marked(docs).alias("d").join(
        covered.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.mark") == F.col("c.mark")), "left"
    )
    # What lies between one removed window's end and the next one's start stays.
    bounds = F.expr(f"concat(array(-{WINDOW_PIECES}), starts, array(size(pieces)))")
    gaps = F.expr(
        f"""transform(sequence(1, size(bounds) - 1), i ->
            slice(pieces, bounds[i - 1] + {WINDOW_PIECES + 1}, greatest(0, bounds[i] - bounds[i - 1] - {WINDOW_PIECES})))"""
    )
    changed = F.col("starts").isNotNull()
    left = (
        found.select("d.doc_id", "text", "starts")
        .withColumn("pieces", F.when(changed, _pieces()))
        .withColumn("bounds", F.when(changed, bounds))
        .withColumn("left", F.when(changed, F.flatten(gaps)))
    )

    def opens_line(piece: Column, i: Column) -> Column:
        return (i == 0) | (F.get("left", i - 1)["line"] != piece["line"])

    def restored(piece: Column, i: Column) -> Column:
        opening = F.concat(F.when(i == 0, "").otherwise("\n"), _unindented(piece))
        return F.when(opens_line(piece, i), opening).otherwise(piece["text"])

    n_lines = F.size(F.split("text", "\n"))
    return left.select(
        "doc_id",
        F.when(changed, F.array_join(F.transform("left", restored), "")).otherwise(F.col("text")).alias("text"),
        n_lines.alias("n_lines"),
        F.when(changed, n_lines - F.size(F.filter("left", opens_line))).otherwise(0).alias("removed_lines"),
    )


def remove_repeated_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_lines(table(spark, data_dir, "documents"))
