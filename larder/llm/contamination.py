"""Documents that contain test items, by min-hash containment search."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import table, written
from larder.llm.text_bytes import as_bytes, runs, scans

HASHES = 64
SMALLEST_BLOCK = 8
# Items of up to SMALLEST_BLOCK shingles are sought shingle by shingle, by their
# minimums under this many hash functions.
FEW_HASHES = 8
# The filter that keeps documents without any sought minimum at home has between
# 2^23 and 2^28 bits (32 MB).  Each minimum sets four of them, at most 3% in
# all; items with more minimums than that are sought in several scans.
FILTER_BITS = range(23, 29)
FILTER_PROBES = 4
BITS_PER_KEY = 128

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(1, 1 << 62, HASHES, dtype=np.uint64)
_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes of words: ASCII letters and digits, and all of other scripts.
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def words(text: str) -> list[bytes]:
    """Words as the search compares them: lower case, cut at ASCII punctuation
    and white space."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())


def shingles(text: str, n: int) -> set[tuple[bytes, ...]]:
    found = words(text)
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)}


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, np.uint64))])


def shingle_hashes(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of a run of texts, and the number of shingles
    before each text.

    A word's hash is a difference of running polynomial sums over the bytes, so
    no word is copied; a shingle's mixes those of its words."""
    data, offsets = as_bytes(pc.utf8_lower(text))
    starts, ends, at = runs(_WORD[data], offsets)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data))[:-1])])
    word = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    word = (word ^ (word >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    counts = np.maximum(0, np.diff(at) - n + 1)
    before = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(at[:-1] - before[:-1], counts) + np.arange(before[-1])
    mixed = np.zeros(len(first), np.uint64)
    for i in range(n):
        mixed = (mixed ^ word[first + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed, before


def block_minimums(values: np.ndarray, before: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimum of every ``length`` values of each text, the last ones fewer, and
    the number of such blocks before each text."""
    counts = -(-np.diff(before) // length)
    blocks = np.concatenate([[0], np.cumsum(counts)])
    if not blocks[-1]:
        return values[:0], blocks
    starts = np.repeat(before[:-1] - blocks[:-1] * length, counts) + np.arange(blocks[-1]) * length
    return np.minimum.reduceat(values, starts), blocks


def keys(minimum: np.ndarray, which: int, size_class: int) -> np.ndarray:
    """A minimum, the hash function and the size class in one number."""
    mixed = (minimum + np.uint64(which * 64 + size_class)) * np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ (mixed >> np.uint64(33))


def probe(key: np.ndarray, which: int, bits: int) -> np.ndarray:
    return (key >> np.uint64(12 * which)) & np.uint64((1 << bits) - 1)


def item_keys(items: DataFrame, n: int) -> DataFrame:
    """(item_id, shingle_words, size_class, key): an item's minimum under each
    hash function.  Class 0 has up to 8 shingles, and the next ones up to 16, 32
    and so on.  An item of fewer words than a shingle is one shingle by itself."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in scans(batch, "text"):
                for length in range(1, n + 1):
                    hashes, before = shingle_hashes(text, length)
                    sizes = np.diff(before)
                    has = np.flatnonzero(sizes if length == n else sizes == 1)
                    if not len(has):
                        continue
                    size_class = np.maximum(0, np.ceil(np.log2(sizes[has] / SMALLEST_BLOCK))).astype(np.int64)
                    full = np.flatnonzero(sizes)
                    for which, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                        low = np.minimum.reduceat(hashes * factor + shift, before[full])[np.searchsorted(full, has)]
                        key = keys(low, which, 0) + size_class.astype(np.uint64)
                        use = np.flatnonzero((size_class > 0) | (which < FEW_HASHES))
                        yield pa.RecordBatch.from_arrays(
                            [rows.column("item_id").take(pa.array(has[use])), pa.array(np.full(len(use), length, np.int32))]
                            + [pa.array(size_class[use].astype(np.int32)), pa.array(key[use].view(np.int64))],
                            ["item_id", "shingle_words", "size_class", "key"],
                        )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(scan, f"item_id {kind}, shingle_words int, size_class int, key long")


def _filter(sought: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of all sought keys, eight bits in a byte."""
    mask = (1 << bits) - 1
    bit = F.explode(F.array(*[F.shiftrightunsigned("key", 12 * i).bitwiseAND(F.lit(mask)) for i in range(FILTER_PROBES)]))
    set_ = sought.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")
    )
    words_ = np.zeros(1 << (bits - 6), np.int64)
    found = set_.toPandas()
    words_[found["word"]] = found["bits"]
    return words_.view(np.uint8)


def _windows(hashes: np.ndarray, before: np.ndarray, which: int, classes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size class, the minimums of all windows under one hash function,
    and the number of windows before each text."""
    values = hashes * _FACTORS[which] + _SHIFTS[which]
    if 0 in classes and which < FEW_HASHES:
        yield 0, values, before
    if classes[-1] == 0:
        return
    low, blocks = block_minimums(values, before, SMALLEST_BLOCK)
    for size_class in range(1, classes[-1] + 1):
        low, blocks = block_minimums(low, blocks, 2)
        if size_class in classes:
            # A window is two blocks, so it holds an item wherever it starts.
            window = low.copy()
            window[:-1] = np.minimum(low[:-1], low[1:])
            last = blocks[1:][np.diff(blocks) > 0] - 1
            window[last] = low[last]
            yield size_class, window, blocks


def suspects(docs: DataFrame, sought: DataFrame) -> DataFrame:
    """(doc_id, text, keys) of the documents that have sought minimums."""
    shapes: dict[int, list[int]] = {}
    for r in sorted(sought.select("shingle_words", "size_class").distinct().collect()):
        shapes.setdefault(r.shingle_words, []).append(r.size_class)
    wanted = sought.count() * BITS_PER_KEY
    bits = next((b for b in FILTER_BITS if 1 << b >= wanted), FILTER_BITS[-1])
    marked = docs.sparkSession.sparkContext.broadcast(_filter(sought, bits))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = marked.value

        def is_set(key: np.ndarray, which: int) -> np.ndarray:
            at = probe(key, which, bits)
            return (seen[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

        for batch in batches:
            for rows, text in scans(batch, "text", 1 << 20):
                found_text, found_key = [], []
                for n, classes in shapes.items():
                    hashes, before = shingle_hashes(text, n)
                    for which in range(HASHES if classes[-1] else FEW_HASHES) if len(hashes) else ():
                        for size_class, window, blocks in _windows(hashes, before, which, classes):
                            key = keys(window, which, 0) + np.uint64(size_class)
                            at = np.flatnonzero(is_set(key, 0))
                            for i in range(1, FILTER_PROBES):
                                at = at[is_set(key[at], i)]
                            found_text.append(np.searchsorted(blocks, at, side="right") - 1)
                            found_key.append(key[at])
                if not sum(map(len, found_text)):
                    continue
                pairs = pd.DataFrame({"at": np.concatenate(found_text), "key": np.concatenate(found_key).view(np.int64)})
                each = pairs.drop_duplicates().groupby("at")["key"].agg(list)
                at = pa.array(each.index.to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(at), text.take(at).cast(pa.string()), pa.array(each.tolist(), pa.list_(pa.int64()))],
                    ["doc_id", "text", "keys"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, text string, keys array<long>")


def contaminated_documents(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """Find the items (item_id, text) that documents (doc_id, text) contain.

    A document contains an item if it has at least ``containment`` of the
    item's different word shingles.  Words are compared in lower case without
    punctuation.

    Items are partitioned by size.  For each partition, every document is cut
    into overlapping windows of twice to four times the items' size, since in a
    whole long document a short item is too small a part for min-hashing to
    see.  An item and a window that share one of 64 minimums make a candidate;
    candidates are then verified by the shingles themselves.  Items of up to
    eight shingles are sought among the single shingles of documents, and an item
    with fewer words than a shingle is taken as one shingle of its own length.
    An unbroken copy of a longer item is missed with a probability under one in
    a million; one that is strewn over a document in many small parts may be
    missed.  Very many items are sought in several scans of the documents.

    Returns one row per pair: doc_id, item_id, containment (the exact share).
    Null texts and items without words are in no pair.
    Repeated rows of a table give repeated pairs once."""
    sought = written(item_keys(items, shingle_words), "sought-minimums")
    scans_ = max(1, -(-sought.count() * BITS_PER_KEY >> FILTER_BITS[-1]))
    part = F.pmod(F.xxhash64("item_id"), F.lit(scans_))
    found = None
    for i in range(scans_):
        some = suspects(docs, sought.where(part == i))
        found = some if found is None else found.unionByName(some)
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "suspect-documents")
    pairs = (
        found.select("row", F.explode("keys").alias("key")).join(sought.select("item_id", "key").distinct(), "key")
        .select("row", "item_id").distinct()
    )

    @F.pandas_udf("double")
    def share(text: pd.Series, item: pd.Series) -> pd.Series:
        out, last, has = [], None, {}
        for document, sought_text in zip(text, item):
            if document is not last:
                last, has = document, {}
            n = min(shingle_words, len(words(sought_text)))
            if n not in has:
                has[n] = shingles(document, n)
            wanted = shingles(sought_text, n)
            out.append(len(wanted & has[n]) / max(1, len(wanted)))
        return pd.Series(out)

    verified = (
        pairs.join(found.select("row", "doc_id", "text"), "row")
        .join(items.select("item_id", F.col("text").alias("item_text")), "item_id")
        .select("doc_id", "item_id", share("text", "item_text").alias("containment"))
    )
    return verified.where(F.col("containment") >= containment).distinct()


def contaminated_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
