"""Mixtures of sources in stated proportions, dealt out in fixed-length blocks."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from larder.llm.tables import placed, table, written
from larder.llm.text_bytes import scans

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 16
# Documents whose places in their source's stream one task sums up.
BUCKET_DOCUMENTS = 4096


def source_targets(sizes: list[int], weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight (the
    weights repeat), but at most ``most`` times what the source has; what is
    over goes to the others by weight, until none has too much."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, rest, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = rest / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weight[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def shard_counts(slots: list[int], shard_blocks: int, seed: int) -> np.ndarray:
    """Blocks that each output shard takes from each source.

    Each shard draws its counts from a multinomial distribution over what the
    sources still have to give, so the shards vary like independent draws and
    their sums are exact."""
    rng, left, shards = np.random.default_rng(seed), np.array(slots, np.int64), []
    while left.sum():
        size, counts = min(shard_blocks, int(left.sum())), np.zeros_like(left)
        while counts.sum() < size:
            free = left - counts
            counts += np.minimum(free, rng.multinomial(size - counts.sum(), free / free.sum()))
        shards.append(counts)
        left -= counts
    return np.array(shards, np.int64).reshape(len(shards), len(slots))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each index in a pseudorandom permutation of ``range(size)``.

    A four-round Feistel network permutes the next even power of two; places
    beyond the size are permuted again until they fall inside."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask, key = (np.uint64(1) << half) - np.uint64(1), key.astype(np.uint64)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(1, 5):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


class Mixture:
    """How the sources of sized documents are mixed.

    ``sized`` has row (unique), doc_id, source, size (words) and mark, which
    orders rows with one doc_id.  ``sources`` has one row per source, which is
    all that the driver gathers, and as many for each output shard."""

    def __init__(self, sized: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0):
        spark = sized.sparkSession
        found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        found.sort(key=lambda r: (r.source is None, r.source or ""))
        targets = source_targets([r.size for r in found])
        blocks = [math.ceil(r.size / block_words) for r in found]
        # Whole rounds of a source, then some of its blocks, of which the last is cut.
        whole, rest = zip(*[divmod(round(t), r.size) if r.size else (0, 0) for r, t in zip(found, targets)]) if found else ((), ())
        slots = [w * b + math.ceil(r / block_words) for w, b, r in zip(whole, blocks, rest)]
        last = [(r - 1) % block_words + 1 if r else block_words for r in rest]
        kind = sized.schema["source"].dataType.simpleString()
        self.sources = spark.createDataFrame(
            [(r.source, i, r.size, t) for i, (r, t) in enumerate(zip(found, targets))],
            f"source {kind}, s int, source_size long, target double",
        )
        counts = shard_counts(slots, shard_blocks, seed)
        rank, place = np.cumsum(counts, axis=0) - counts, np.cumsum(counts, axis=1) - counts
        shard, s = np.nonzero(counts)
        self._draws = pd.DataFrame(
            {"shard": shard, "s": s, "n": counts[shard, s], "rank": rank[shard, s], "place": place[shard, s]}
        ).assign(length=counts.sum(axis=1)[shard], **{k: np.array(v, np.int64)[s] for k, v in (("blocks", blocks), ("slots", slots), ("last", last))})
        self.sized = sized.join(self.sources, sized.source.eqNullSafe(self.sources.source)).drop(self.sources.source)
        self.buckets = max(1, math.ceil(sum(r.n for r in found) / BUCKET_DOCUMENTS))
        self.block_words, self.seed, self.spark = block_words, seed, spark

    def slots(self) -> DataFrame:
        """(shard, slot, s, block, upto): which block of which source each place of
        each shard holds, and how many of its words.  A source's blocks come in a
        pseudorandom order, and none comes again before all others did; the last
        block, which may be short, ends each round."""
        columns = "shard long, s long, n long, rank long, place long, length long, blocks long, slots long, last long"
        # A stated number of tasks, as Spark would merge rows this few into one.
        draws = self.spark.createDataFrame(self._draws, columns).repartition(min(1024, max(1, len(self._draws))), "shard", "s")
        each = draws.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
        turn, others = F.col("rank") + F.col("i"), F.greatest(F.lit(1), F.col("blocks") - 1)
        drawn = _permuted(turn % F.col("blocks") % others, others, F.xxhash64("s", F.lit(self.seed)))
        return each.select(
            "shard",
            _permuted(F.col("place") + F.col("i"), "length", F.xxhash64("shard", F.lit(self.seed))).alias("slot"),
            F.col("s").cast("int").alias("s"),
            F.when(turn % F.col("blocks") == F.col("blocks") - 1, F.col("blocks") - 1).otherwise(drawn).alias("block"),
            F.when(turn == F.col("slots") - 1, F.col("last")).otherwise(F.lit(self.block_words)).alias("upto"),
        )

    def pieces(self) -> DataFrame:
        """(row, s, block, at, first, words): the part of each document that lies in
        each block of its source; ``at`` counts the block's words before it, and
        ``first`` the document's.

        A source is the run of its documents' words, packed into blocks without
        gaps.  The documents are summed up in many small buckets, whatever the
        share of their source, and the buckets by one row each."""
        placed = self.sized.where("size > 0").withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(self.buckets)))
        totals = placed.groupBy("s", "bucket").agg(F.sum("size").alias("total"))
        before = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select("s", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
        inside = Window.partitionBy("s", "bucket").orderBy("doc_id", "mark", "row").rowsBetween(Window.unboundedPreceding, 0)
        start = F.col("before") + F.col("upto") - F.col("size")
        placed = placed.withColumn("upto", F.sum("size").over(inside)).join(offsets, ["s", "bucket"]).withColumn("start", start)
        length = F.lit(self.block_words)
        first_block, last_block = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length)
        cut = placed.select("row", "s", "start", "size", F.explode(F.sequence(first_block, last_block)).alias("block"))
        opens = F.greatest(F.col("start"), F.col("block") * length)
        closes = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * length)
        place, first = opens - F.col("block") * length, opens - F.col("start")
        return cut.select("row", "s", "block", place.alias("at"), first.alias("first"), (closes - opens).alias("words"))

    def taken(self) -> DataFrame:
        """The pieces that the mixture takes, one row for each time.

        The slots are made from few rows, so without the hint Spark would think
        them small enough to send to every task."""
        both = self.pieces().join(self.slots().hint("merge"), ["s", "block"])
        return both.withColumn("words", F.least("words", F.col("upto") - F.col("at"))).where("words > 0")


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"size": F.regexp_count(text, F.lit(WORD)).cast("long"), "mark": F.xxhash64(text)}).drop("text")


def mixture_sizes(docs: DataFrame) -> DataFrame:
    """How much of each document (doc_id, text, source) the mixture takes.

    Returns one row per document: doc_id, size (its words), source_size,
    target (words to take from its source) and taken (words that are taken,
    repeats counted; never over twice its size).  A null text has no words; a
    null source is a source of its own, the last; repeated rows are mixed like
    different documents.  Equal input gives equal results."""
    sized = _sized(docs.select("doc_id", "text", "source")).withColumn("row", F.monotonically_increasing_id())
    sized = written(sized, "document-sizes")
    mixture = Mixture(sized)
    taken = mixture.taken().groupBy("row").agg(F.sum("words").alias("taken"))
    return mixture.sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def take_words(text: str, pieces: list[tuple[int, int, int]]) -> str:
    """Pieces (first word, words, times) of a text, in order; pieces that adjoin
    keep the white space between them, and what is taken again follows in a
    new line."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    rounds = []
    for turn in range(1, max(p[2] for p in pieces) + 1):
        runs = []
        for first, words, times in sorted(pieces):
            if times < turn:
                continue
            if runs and runs[-1][1] == first:
                runs[-1][1] += words
            else:
                runs.append([first, first + words])
        if runs == [[0, len(spans)]]:
            rounds.append(text)
        else:
            rounds += [text[spans[a][0] : spans[z - 1][1]] for a, z in runs]
    return "\n".join(rounds)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents as the mixture takes them, with the columns that they have.

    Each text is what the mixture takes of it, and n_chars its new length;
    documents of which nothing is taken are left out."""
    docs = placed(docs)
    pieces = Mixture(written(_sized(docs.select("row", "doc_id", "text", "source")), "document-sizes")).taken().groupBy("row", "first", "words").count()
    taken = pieces.groupBy("row").agg(F.collect_list(F.struct("first", "words", "count")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in scans(batch, "text"):
                taken_ = rows.column("pieces").to_pylist()
                texts = [take_words(t.as_py(), [tuple(p.values()) for p in ps]) for t, ps in zip(text, taken_)]
                columns = {name: rows.column(name) for name in ("doc_id", "text", "lang", "source")}
                columns |= {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
                yield pa.RecordBatch.from_pydict(columns)

    kinds = [f"{name} {docs.schema[name].dataType.simpleString()}" for name in ("doc_id", "text", "lang", "source")]
    rows = docs.join(taken, "row").select("doc_id", "text", "lang", "source", "pieces")
    return rows.mapInArrow(cut, ", ".join([*kinds, "n_chars long"]))


def mixture_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixture_sizes(table(spark, data_dir, "documents"))
