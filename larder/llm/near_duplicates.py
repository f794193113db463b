"""Near-duplicate documents: SimHash fingerprints linked by ball hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.tables import table, written
from larder.llm.text_bytes import text_column

HASH_SEED = 42

# Fingerprints that share a stretch of the ball space on average, and the
# variants that one task sorts at once.
GROUP_FINGERPRINTS = 1024
SORTED_VARIANTS = 1 << 22


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are lower-cased (A-Z only) and separated by white space; a text with
    fewer words than a shingle is one shingle, a text without words gives 0."""
    joined = b" ".join(text.encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    n = max(1, len(gaps) + 2 - shingle_words)
    starts = [0, *(gaps[: n - 1] + 1).tolist()]
    ends = [*gaps[shingle_words - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.frombuffer(b"".join([digest(joined[a:z], HASH_SEED) for a, z in spans]), np.uint8)
        counts += np.add.reduce(np.unpackbits(hashes).reshape(-1, 64), axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) of every document; fp holds the 64 bits as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in text_column(batch, "text")]
            fp = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), fp], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, fp long")


def flips(width: int, most: int) -> list[int]:
    """All masks that flip at most ``most`` of the lowest ``width`` bits."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(width), n)]


def shared_variants(
    prints: np.ndarray, spent: np.ndarray, width: int, radius: int, most: int = SORTED_VARIANTS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose balls share a variant, as two arrays of positions.

    ``spent`` counts the flips that took each fingerprint to the common prefix
    above its lowest ``width`` bits; the rest of the radius flips these.  Of
    the rows that share a variant, each is paired with the first, so pairs
    grow with the variants and not with their square.  A group too large to
    sort at once is halved by its next bit, so memory stays bounded."""
    masks = [np.array(flips(width, radius - s), np.uint64) for s in range(radius + 1)]
    rows = [np.flatnonzero(spent == s) for s in range(radius + 1)]
    if width and sum(len(m) * len(r) for m, r in zip(masks, rows)) > most and len(prints) > 1:
        bit = (prints >> np.uint64(width - 1)) & np.uint64(1)
        for value in (0, 1):
            now = spent + (bit != value)
            near = np.flatnonzero(now <= radius)
            for a, b in shared_variants(prints[near], now[near], width - 1, radius, most):
                yield near[a], near[b]
        return
    low = prints & np.uint64((1 << width) - 1)
    keys = np.concatenate([(low[r][:, None] ^ m).ravel() for m, r in zip(masks, rows)])
    owner = np.concatenate([np.repeat(r, len(m)) for m, r in zip(masks, rows)])
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return
    # A bit table first: nearly all variants have one owner.
    fold = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    marked = np.zeros(1 << 20, bool)
    marked[fold(twice)] = True
    kept = np.flatnonzero(marked[fold(keys)])
    keys, owner = keys[kept], owner[kept]
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    kept = twice[place] == keys
    place, owner = place[kept], owner[kept]
    first = np.full(len(twice), len(prints))
    np.minimum.at(first, place, owner)
    yield owner, first[place]


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that each of ``n`` rows is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def ball_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (fp long, distinct) that
    differ in at most ``max_distance`` bits, an even number.

    Two fingerprints are that near exactly if the balls of half the radius
    around them meet, so each emits all variants in its ball and equal
    variants are brought together.  Variants that agree in their highest bits
    go to the same task: a fingerprint is sent once to each such prefix that
    its ball touches, and the task makes the variants below the prefix itself.
    The longer prefixes of larger tables keep the groups small."""
    if max_distance % 2:
        raise ValueError("max_distance must be even: two balls of half the radius meet")
    radius = max_distance // 2
    bits = min(40, max(6, math.ceil(math.log2(max(1, prints.count()) / GROUP_FINGERPRINTS))))
    low = 64 - bits

    def links(group: pd.DataFrame) -> pd.DataFrame:
        fp = group["fp"].to_numpy().view(np.uint64)
        away = (fp >> np.uint64(low)) ^ np.uint64(group["prefix"].iloc[0])
        pairs = []
        for a, b in shared_variants(fp, np.bitwise_count(away).astype(np.int64), low, radius):
            near = (a != b) & (np.bitwise_count(fp[a] ^ fp[b]) <= max_distance)
            pairs.append(np.unique(np.stack([a[near], b[near]]), axis=1))
        a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
        root = forest(a, b, len(fp))
        linked = np.flatnonzero(root != np.arange(len(fp)))
        return pd.DataFrame({"a": fp[linked].view(np.int64), "b": fp[root[linked]].view(np.int64)})

    touched = F.explode(F.array(*[F.lit(m) for m in flips(bits, radius)]))
    sent = prints.select("fp", touched.alias("flip")).select(
        F.shiftrightunsigned("fp", low).bitwiseXOR(F.col("flip")).alias("prefix"), "fp"
    )
    return sent.groupBy("prefix").applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents (doc_id, text) whose SimHash fingerprints are linked.

    Fingerprints link at ``max_distance`` or fewer differing bits, and groups
    are whole chains of links.  Returns one row per document: doc_id,
    fingerprint (16 hex digits), component_id (the smallest doc_id of the
    group, itself included).

    A null text counts as empty; texts without words share the fingerprint 0
    and link like any other.  Repeated rows stay, each with its row.  A null
    doc_id keeps its row and takes part in links, but names a group only if
    no other document is in it: then component_id is null."""
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(ball_links(distinct.select("fp"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
