"""Word collocations, counted in quotient filters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.scan import numbered
from larder.llm.tables import table, written
from larder.llm.text_bytes import LOWER, as_bytes, run_hashes, runs, scans

LONGEST = 5
# Words that a task may hold as a dictionary; more are looked up by a join.
HELD_WORDS = 1 << 21
# N-grams that a task gathers before it packs them into filters, and those that
# one task merges.
GATHERED = 1 << 22
MERGED = 1 << 21
# Five numbers of so many bits fit in 128.
MOST_WORD_BITS = 25
# The filter of frequent pairs takes this many bits a pair, but at most 2**29.
PAIR_BITS = 16
MOST_FILTER_BITS = 29

# Bytes that end a piece, and with them those that end a word.
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False

_FACTORS = [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9]
_INVERSES = [pow(f, -1, 1 << 64) for f in _FACTORS]


# ------------------------------------------------- counting quotient filter


def scrambled(key: np.ndarray, bits: int = 64) -> np.ndarray:
    """A permutation of all numbers of ``bits`` bits; different keys stay different."""
    half, mask = np.uint64(-(-bits // 2)), np.uint64((1 << bits) - 1)
    for f in _FACTORS:
        key = ((key ^ (key >> half)) * np.uint64(f)) & mask
    return key ^ (key >> half)


def unscrambled(key: np.ndarray, bits: int = 64) -> np.ndarray:
    half, mask = np.uint64(-(-bits // 2)), np.uint64((1 << bits) - 1)
    key = key ^ (key >> half)
    for f in reversed(_INVERSES):
        key = (key * np.uint64(f)) & mask
        key = key ^ (key >> half)
    return key


def packed_filter(low: np.ndarray, high: np.ndarray, counts: np.ndarray, key_bits: int) -> bytes:
    """A filter of distinct entries in order: a scrambled key of ``key_bits``
    bits, and a high part that is 0 for short keys.

    The key's first bits, its quotient, aren't stored: each quotient has a number
    of entries, and these hold the whole remainder.  So every entry can be given
    back, in about half the room of the keys."""
    quotient_bits = min(key_bits, max(1, len(low).bit_length() - 4))
    rest = key_bits - quotient_bits
    used = np.bincount((low >> np.uint64(rest)).astype(np.int64), minlength=1 << quotient_bits)
    width, wide = -(-rest // 8), -(-int(high.max(initial=0)).bit_length() // 8)
    remainder = low & np.uint64((1 << rest) - 1)
    many = np.flatnonzero(counts > 255)
    parts = [
        np.array([key_bits, quotient_bits, wide, len(low), len(many)], np.int64),
        used.astype(np.uint32),
        remainder.view(np.uint8).reshape(-1, 8)[:, :width],
        np.ascontiguousarray(high).view(np.uint8).reshape(-1, 8)[:, :wide],
        np.minimum(counts, 255).astype(np.uint8),
        many,
        counts[many],
    ]
    return b"".join(np.ascontiguousarray(p).tobytes() for p in parts)


def unpacked_filter(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys, high parts and counts of a filter's entries, in order."""
    key_bits, quotient_bits, wide, n, n_many = np.frombuffer(data, np.int64, 5).tolist()
    at, rest = 40, key_bits - quotient_bits

    def take(kind: type, items: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, items, at)
        at += found.nbytes
        return found

    used, width = take(np.uint32, 1 << quotient_bits), -(-rest // 8)
    low, high = np.zeros((n, 8), np.uint8), np.zeros((n, 8), np.uint8)
    low[:, :width] = take(np.uint8, n * width).reshape(n, width)
    high[:, :wide] = take(np.uint8, n * wide).reshape(n, wide)
    counts = take(np.uint8, n).astype(np.int64)
    many = take(np.int64, n_many)
    counts[many] = take(np.int64, n_many)
    quotient = np.repeat(np.arange(len(used), dtype=np.uint64), used)
    return low.view(np.uint64).ravel() | (quotient << np.uint64(rest)), high.view(np.uint64).ravel(), counts


def merged(low: np.ndarray, high: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct entries in order, with the sums of their counts (1 each if None)."""
    if not len(low):
        return low, high, np.empty(0, np.int64)
    if high.any():
        order = np.lexsort([high, low])
    elif counts is None:
        low, order = np.sort(low), slice(None)
    else:
        order = np.argsort(low, kind="stable")
    low, high = low[order], high[order]
    first = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])]))
    sums = np.diff(np.append(first, len(low))) if counts is None else np.add.reduceat(counts[order], first)
    return low[first], high[first], sums


# ------------------------------------------------------------------- words


def _scanned(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, starts and ends of the words, which words open a piece,
    and the number of words before each text."""
    data, offsets = as_bytes(text)
    data = LOWER[data]
    starts, ends, at = runs(_IN_WORD[data], offsets)
    marks = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data], dtype=np.int32)])
    opens = np.ones(len(starts), bool)
    opens[1:] = marks[starts[1:]] != marks[ends[:-1]]
    opens[at[:-1][np.diff(at) > 0]] = True
    return data, starts, ends, opens, at


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array([raw[a:z].decode() for a, z in zip(starts.tolist(), ends.tolist())], pa.string())


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over all documents; a null lang is ``und``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in scans(batch, "text"):
                data, starts, ends, _, at = _scanned(text)
                lang, names = pd.factorize(rows.column("lang").to_pandas())
                own = np.repeat(lang.astype(np.uint64), np.diff(at))
                key = run_hashes(data, starts, ends) ^ scrambled(own + np.uint64(1))
                _, first, counts = np.unique(key, return_index=True, return_counts=True)
                langs = pa.array(names.astype(str)[own[first].astype(np.int64)] if len(first) else [], pa.string())
                columns = [langs, _strings(data, starts[first], ends[first]), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    return docs.mapInArrow(scan, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def encoded(docs: DataFrame, words: DataFrame, held_words: int = HELD_WORDS) -> DataFrame:
    """(ids binary): each text as the numbers of its frequent words, four bytes
    each; 0 stands for the end of a piece and for all other words.

    ``words`` has id (from 1), lang, word.  A dictionary too large for a task is
    joined to the words of the texts instead."""
    if words.count() > held_words:
        # The mark before a word opens its piece.
        text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        pieces = F.split(text, r"[.,;:!?\n-\r]")
        parts = F.flatten(F.transform(pieces, lambda p: F.concat(F.array(F.lit("")), F.regexp_extract_all(p, F.lit(r"[^ \t]+"), F.lit(0)))))
        each = docs.withColumn("row", F.monotonically_increasing_id()).select("row", "lang", F.posexplode(parts).alias("pos", "word"))
        each = each.join(words, ["lang", "word"], "left").groupBy("row").agg(
            F.sort_array(F.collect_list(F.struct("pos", F.coalesce("id", F.lit(0)).alias("id")))).alias("ids")
        )

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = [np.array(x, np.uint32).tobytes() for x in batch.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

        return each.select(F.col("ids.id").alias("ids")).mapInArrow(packed, "ids binary")

    # At most HELD_WORDS rows, so it fits in the driver and every task.
    found = words.select("id", "lang", "word").toPandas()
    by_lang = {}
    for lang, own in found.groupby("lang"):
        text = pa.array(own["word"], pa.large_string())
        data, offsets = as_bytes(text)
        hashes = run_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        by_lang[lang] = hashes[order], own["id"].to_numpy().astype(np.uint32)[order]
    held = docs.sparkSession.sparkContext.broadcast(by_lang)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in scans(batch, "text"):
                data, starts, ends, opens, at = _scanned(text)
                hashes, lang = run_hashes(data, starts, ends), rows.column("lang").to_pandas().to_numpy()
                number = np.zeros(len(hashes), np.uint32)
                which = np.repeat(pd.factorize(lang)[0], np.diff(at))
                for i, name in enumerate(pd.factorize(lang)[1]):
                    if name in held.value:
                        known, ids = held.value[name]
                        mine = which == i
                        place = np.minimum(np.searchsorted(known, hashes[mine]), len(known) - 1)
                        number[mine] = np.where(known[place] == hashes[mine], ids[place], 0)
                # A 0 goes before each word that opens a piece.
                place = np.arange(len(number)) + np.cumsum(opens)
                ids = np.zeros(len(number) + int(opens.sum()), np.uint32)
                ids[place] = number
                # Runs of zeros say no more than one.
                ids = ids[np.concatenate([[True], (ids[1:] != 0) | (ids[:-1] != 0)])] if len(ids) else ids
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary())], ["ids"])

    return docs.mapInArrow(scan, "ids binary")


# ----------------------------------------------------------------- n-grams


def ngram_keys(ids: np.ndarray, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(low, high): every run of ``n`` words as one number of n * bits bits, in two
    parts of up to 64.  Runs that hold a 0 are left out."""
    size = max(0, len(ids) - n + 1)
    low, high, inside = np.zeros(size, np.uint64), np.zeros(size, np.uint64), np.ones(size, bool)
    for i in range(n if size else 0):
        word = ids[i : size + i]
        inside &= word != 0
        if (i + 1) * bits > 64:
            high = (high << np.uint64(bits)) | (low >> np.uint64(64 - bits))
        low = (low << np.uint64(bits)) | word
    return low[inside], high[inside]


def ngram_words(low: np.ndarray, high: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The word numbers of packed runs, one row each."""
    out = np.empty((len(low), n), np.int64)
    for i in reversed(range(n)):
        out[:, i] = low & np.uint64((1 << bits) - 1)
        low, high = (low >> np.uint64(bits)) | (high << np.uint64(64 - bits)), high >> np.uint64(bits)
    return out


def frequent_ngrams(texts: DataFrame, lengths: list[int], bits: int, least: int, words: int, pairs: np.ndarray | None = None) -> DataFrame:
    """(ids array<long>, f): all runs of the given lengths that occur ``least``
    times or more in ``texts`` (ids binary), which hold about ``words`` words.

    Every task packs its runs into counting quotient filters, one for each
    stretch of the scrambled keys; the filters of a stretch are merged in one
    task.  A run occurs at most once in a filter, however frequent it is.  Only
    runs whose neighbours all pass ``pairs`` are counted."""
    if bits > MOST_WORD_BITS:
        raise ValueError("too many frequent words to number; raise the least count")
    wanted = max(0, math.ceil(math.log2(max(1, words) * len(lengths) / MERGED)))
    # Bits of the scrambled part of a key, and how many of them name its stretch.
    key_bits = {n: min(64, n * bits) for n in lengths}
    stretch_bits = {n: min(wanted, key_bits[n] - 1) for n in lengths}
    seen = texts.sparkSession.sparkContext.broadcast(pairs)
    schema = pa.schema([("n", pa.int32()), ("stretch", pa.int32()), ("data", pa.binary())])

    def filters(n: int, gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        low, high = (np.concatenate(x) for x in zip(*gathered))
        low, high, counts = merged(scrambled(low ^ scrambled(high), key_bits[n]), high)
        rest = key_bits[n] - stretch_bits[n]
        cuts = np.searchsorted(low, np.arange(1, 1 << stretch_bits[n], dtype=np.uint64) << np.uint64(rest)).tolist()
        rows = [(k, a, z) for k, (a, z) in enumerate(zip([0, *cuts], [*cuts, len(low)])) if z > a]
        inner = low & np.uint64((1 << rest) - 1)
        data = [packed_filter(inner[a:z], high[a:z], counts[a:z], rest) for _, a, z in rows]
        return pa.RecordBatch.from_pydict({"n": [n] * len(rows), "stretch": [r[0] for r in rows], "data": data}, schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = {n: [] for n in lengths}, dict.fromkeys(lengths, 0)
        for batch in batches:
            for packed in batch.column("ids"):
                ids = np.frombuffer(packed.as_py(), np.uint32)
                if seen.value is not None and len(ids) > 1:
                    # Where two neighbours aren't frequent together, a 0 parts them.
                    key = (ids[:-1].astype(np.uint64) << np.uint64(bits)) | ids[1:]
                    both = np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))
                    ids = np.insert(ids, both[~_passes(seen.value, key[both])] + 1, 0)
                for n in lengths:
                    kept[n].append(ngram_keys(ids, n, bits))
                    size[n] += len(kept[n][-1][0])
                    if size[n] > GATHERED // len(lengths):
                        yield filters(n, kept[n])
                        kept[n], size[n] = [], 0
        for n in lengths:
            if size[n]:
                yield filters(n, kept[n])

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        n, stretch = map(int, key)
        low, high, counts = merged(*(np.concatenate(x) for x in zip(*map(unpacked_filter, group["data"]))))
        often = counts >= least
        low, high = low[often] | np.uint64(stretch << (key_bits[n] - stretch_bits[n])), high[often]
        low = unscrambled(low, key_bits[n]) ^ scrambled(high)
        return pd.DataFrame({"ids": list(ngram_words(low, high, n, bits)), "f": counts[often]})

    packed = texts.mapInArrow(gather, "n int, stretch int, data binary")
    return packed.groupBy("n", "stretch").applyInPandas(merge, "ids array<long>, f long")


def _probes(key: np.ndarray, bits: int) -> list[np.ndarray]:
    mixed = scrambled(key + np.uint64(1))
    return [(mixed >> np.uint64(shift)) & np.uint64((1 << bits) - 1) for shift in (0, 64 - bits)]


def _passes(pairs: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether keys are in a Bloom filter of packed bits."""
    found = np.ones(len(key), bool)
    for bit in _probes(key, len(pairs).bit_length() + 2):
        found &= (pairs[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def pair_filter(pairs: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of frequent pairs of words, of at most 64 MB.

    With more pairs than it can tell apart, more runs pass that aren't frequent;
    they are counted like all others, so the results stay the same."""
    size = min(MOST_FILTER_BITS, max(16, math.ceil(math.log2(PAIR_BITS * max(1, pairs.count())))))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits_ = np.zeros(1 << (size - 3), np.uint8)
        for batch in batches:
            for bit in _probes(batch.column("key").to_numpy().view(np.uint64), size):
                np.bitwise_or.at(bits_, (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
        at = np.flatnonzero(bits_)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits_[at].astype(np.int32))], ["at", "bits"])

    key = F.shiftleft(F.col("ids")[0], bits).bitwiseOR(F.col("ids")[1]).alias("key")
    found = pairs.select(key).mapInArrow(set_bits, "at long, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    whole = np.zeros(1 << (size - 3), np.uint8)
    whole[found["at"]] = found["bits"]
    return whole


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, held_words: int = HELD_WORDS) -> DataFrame:
    """The phrases of two to five words that hold together best in each language.

    docs: text, lang.  A to Z count as lower case; white space parts words, and
    punctuation and line ends also part phrases.  A phrase that occurs ``least``
    times or more is scored by its weakest cut into two parts: how many times
    more often they meet than they would by chance, times 1000, rounded down.
    A phrase that always stands within one longer phrase is left out.

    Returns the ``most`` best of each language: lang, rank, phrase, a (its
    occurrences), l and r (those of the parts), n (all words of the language)
    and score.  A null text has no words, a null lang is ``und``; repeated rows
    count each time."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = written(word_counts(docs), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    often = written(counts.where(F.col("n") >= least), "frequent-words")
    words = written(
        numbered(often.withColumn("place", F.struct("lang", "word")), "place", "id").select(F.col("id").cast("long"), "lang", "word", "n"),
        "numbered-words",
    )
    bits = max(1, int(words.agg(F.coalesce(F.max("id"), F.lit(1))).first()[0]).bit_length())
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    texts = written(encoded(docs, words.select("id", "lang", "word"), held_words), "encoded-texts")
    pairs = written(frequent_ngrams(texts, [2], bits, least, size), "frequent-pairs")
    longer = frequent_ngrams(texts, [3, 4, LONGEST], bits, least, size // 4, pair_filter(pairs, bits))
    runs_ = written(pairs.unionByName(longer), "frequent-runs")

    parts = words.select(F.array("id").alias("ids"), F.col("n").alias("f")).unionByName(runs_)
    cuts = runs_.select("ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("ids", 1, F.col("k"))).withColumn("right", F.expr("slice(ids, k + 1, size(ids) - k)"))
    cuts = cuts.join(parts.select(F.col("ids").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(parts.select(F.col("ids").alias("right"), F.col("f").alias("r")), "right")
    # All within a longer phrase: then also within one of one word more.
    ends = F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)")))
    inside = runs_.where(F.size("ids") > 2).select(ends.alias("ids"), "f").groupBy("ids").agg(F.max("f").alias("a"))
    cuts = cuts.join(written(inside, "phrases-within"), ["ids", "a"], "left_anti")

    of_first = words.select(F.col("id").alias("first"), "lang").join(F.broadcast(totals), "lang")
    cuts = cuts.withColumn("first", F.col("ids")[0]).join(of_first, "first")
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = cuts.withColumn("up", (F.col("a") * 1000).cast("decimal(19,0)") * wide("n")).withColumn("down", F.col("l").cast("decimal(19,0)") * wide("r"))
    lowest = F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("cut")
    scored = written(cuts.groupBy("ids", "a", "lang", "n").agg(lowest), "scored-phrases")
    named = scored.select("ids", F.posexplode("ids").alias("pos", "id")).join(words.select("id", "word"), "id")
    named = named.groupBy("ids").agg(F.array_join(F.sort_array(F.collect_list(F.struct("pos", "word")))["word"], " ").alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.join(named, "ids").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(table(spark, data_dir, "documents"))
