"""Ranked search of documents for items, by bounds on document intervals."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import table, written
from larder.llm.text_bytes import LOWER, as_bytes, run_hashes, runs, scans

# Items that one pass over the documents looks for; their words go to every task.
ITEMS_AT_ONCE = 4096
# Documents that one task indexes, and intervals that are scored whole.
SHARD_DOCUMENTS = 1 << 14
LEAF_DOCUMENTS = 1 << 10
# Intervals that are opened together, best first.
OPENED = 8
# One in so many shards is searched first, for a score that the best must reach.
FIRST_SHARDS = 32

# Bytes of terms: ASCII letters and digits, and all of other characters.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a run of texts, and the number before each text."""
    data, offsets = as_bytes(text)
    data = LOWER[data]
    starts, ends, at = runs(_IN_TERM[data], offsets)
    return run_hashes(data, starts, ends), at


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, times): the length of every document with a term at all,
    and which of the sorted ``terms`` it holds how often, four bytes each."""
    sought = docs.sparkSession.sparkContext.broadcast(terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sought.value
        for batch in batches:
            for rows, text in scans(batch, "text"):
                hashes, at = term_hashes(text)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = np.flatnonzero(known[place] == hashes)
                key = np.repeat(np.arange(len(text)), np.diff(at))[found] * len(known) + place[found]
                key, times = np.unique(key, return_counts=True)
                cuts = np.searchsorted(key, np.arange(len(text) + 1) * len(known)).tolist()
                has = np.flatnonzero(np.diff(at))
                which, times = (key % len(known)).astype(np.int32), times.astype(np.int32)
                packed = [[x[cuts[i] : cuts[i + 1]].tobytes() for i in has] for x in (which, times)]
                columns = [rows.column("doc_id").take(pa.array(has)), pa.array(np.diff(at)[has])]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(p, pa.binary()) for p in packed], ["doc_id", "n", "terms", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n long, terms binary, times binary")


def document_counts(stored: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(terms, np.int64)
        for batch in batches:
            sums += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sums)), pa.array(sums[sums > 0])], ["term", "df"])

    # One row for each term of the items.
    found = stored.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    out = np.zeros(terms, np.int64)
    out[found["term"]] = found["df"]
    return out


class PostingLists:
    """The documents that hold each term, in order, with a sparse table of the
    greatest impact of every run of 1, 2, 4, ... of them.

    All lists lie one behind the other, so that one look-up serves many terms."""

    def __init__(self, terms: np.ndarray, owners: np.ndarray, impacts: np.ndarray, documents: int):
        order = np.lexsort([owners, terms])
        self.documents, self.owners = documents, owners[order]
        self.keys = terms[order].astype(np.int64) * documents + self.owners
        longest = int(np.bincount(terms).max(initial=1))
        self.table = [impacts[order]]
        for k in range(1, longest.bit_length()):
            last, half = self.table[-1], 1 << (k - 1)
            self.table.append(np.concatenate([np.maximum(last[:-half], last[half:]), last[-half:]]))
        self.table = np.stack(self.table)

    def runs(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the documents of each interval start and end in each term's list."""
        first = terms[:, None] * self.documents
        return np.searchsorted(self.keys, first + low), np.searchsorted(self.keys, first + high)

    def greatest(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The greatest impact of each term within each interval, 0 if none."""
        a, z = self.runs(terms, low, high)
        k = np.frexp(np.maximum(z - a, 1))[1] - 1
        last = self.table.shape[1] - 1
        return np.where(z > a, np.maximum(self.table[k, np.minimum(a, last)], self.table[k, np.maximum(0, z - (1 << k))]), 0)

    def scores(self, terms: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The sums of weighted impacts of all documents in the intervals, 0 elsewhere."""
        a, z = (x.ravel() for x in self.runs(terms, low, high))
        size = z - a
        at = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
        impacts = self.table[0, at] * np.repeat(np.repeat(weights, len(low)), size).astype(np.float64)
        # Exact, as the sums stay far below 2**53.
        return np.bincount(self.owners[at], impacts, self.documents).astype(np.int64)


def best_documents(lists: PostingLists, terms: np.ndarray, weights: np.ndarray, most: int, least: int, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` documents with the highest sums of weighted impacts, ``least``
    or more, and these sums; of equal ones, those with the smallest ``place``.

    An interval can't hold a better document than the sum of its lists' greatest
    impacts says.  The intervals with the highest bounds are opened first: split
    at the document of the greatest impact, or scored whole when they are short.
    The search ends when no bound reaches what the best already have."""
    found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    low, high = np.array([0]), np.array([lists.documents])
    greatest = lists.greatest(terms, low, high) * weights[:, None]
    while True:
        reached = max(least, int(scores[-1])) if len(scores) == most else least
        bound = greatest.sum(axis=0)
        kept = np.flatnonzero(bound >= reached)
        if not len(kept):
            return found, scores
        kept = kept[np.argsort(-bound[kept], kind="stable")]
        opened, rest = kept[:OPENED], kept[OPENED:]
        short = high[opened] - low[opened] <= LEAF_DOCUMENTS
        long, leaves = opened[~short], opened[short]
        a, z = (np.diagonal(x) for x in lists.runs(terms[greatest[:, long].argmax(axis=0)], low[long], high[long]))
        split = np.empty(len(long), np.int64)
        for i, (first, end) in enumerate(zip(a.tolist(), z.tolist())):
            # Of several documents with the greatest impact, the one in the middle.
            impacts = lists.table[0, first:end]
            top = np.flatnonzero(impacts == impacts.max())
            split[i] = lists.owners[first + top[len(top) // 2]]
        whole = np.concatenate([low[leaves], split]), np.concatenate([high[leaves], split + 1])
        sums = lists.scores(terms, weights, *whole)
        good = np.flatnonzero(sums >= reached)
        found, scores = np.concatenate([found, good]), np.concatenate([scores, sums[good]])
        order = np.lexsort([place[found], -scores])[:most]
        found, scores = found[order], scores[order]
        parts = np.stack([np.concatenate([low[long], split + 1]), np.concatenate([split, high[long]])])
        parts = parts[:, parts[0] < parts[1]]
        greatest = np.concatenate([greatest[:, rest], lists.greatest(terms, *parts) * weights[:, None]], axis=1)
        low, high = np.concatenate([low[rest], parts[0]]), np.concatenate([high[rest], parts[1]])


def _search(stored: DataFrame, items: list[Counter], most: int) -> DataFrame:
    """(item, doc_id, score) of the best documents of every shard; ``items`` have
    the numbers of their terms."""
    spark, terms = stored.sparkSession, 1 + max((t for i in items for t in i), default=0)
    total = stored.agg(F.count("*").alias("n"), F.coalesce(F.sum("n"), F.lit(1)).alias("length")).first()
    df = document_counts(stored, terms)
    weights = np.floor(1000 * np.log((2 * total.n + 2) / (2 * df + 1))).astype(np.int64)
    sought = spark.sparkContext.broadcast((items, weights))
    shards = max(1, math.ceil(total.n / SHARD_DOCUMENTS))
    kind = stored.schema["doc_id"].dataType.simpleString()
    placed = stored.withColumn("shard", F.pmod(F.xxhash64("doc_id", "terms"), F.lit(shards)))

    def search(floors: dict[int, int]):
        def of_shard(shard: pd.DataFrame) -> pd.DataFrame:
            items, weights = sought.value
            sizes = shard["terms"].str.len().to_numpy() // 4
            which, times = (np.frombuffer(b"".join(shard[c]), np.int32) for c in ("terms", "times"))
            # Documents whose most frequent term is the same lie side by side, so
            # that whole intervals lack an item's terms.
            owner = np.repeat(np.arange(len(shard)), sizes)
            strongest = np.zeros(len(shard), np.int64)
            np.maximum.at(strongest, owner, times.astype(np.int64) * terms + which)
            order = np.argsort(strongest % terms, kind="stable")
            shard, position = shard.iloc[order], np.argsort(order)
            place = shard["doc_id"].rank(method="first", na_option="bottom").to_numpy()
            m = 75 + 25 * shard["n"].to_numpy() * total.n // total.length
            owner, times = position[owner], times.astype(np.int64)
            impacts = (1_000_000_000 * times // (1000 * times + 12 * m[owner])).astype(np.int32)
            lists = PostingLists(which, owner, impacts, len(shard))
            out = []
            for number, item in enumerate(items):
                own = np.array([(t, n * weights[t]) for t, n in item.items() if weights[t] > 0], np.int64).reshape(-1, 2)
                if len(own) and len(which):
                    found, scores = best_documents(lists, *own.T, most, floors.get(number, 1), place)
                    out.append(pd.DataFrame({"item": number, "doc_id": shard["doc_id"].iloc[found], "score": scores}))
            return pd.concat(out) if out else pd.DataFrame({"item": [], "doc_id": [], "score": []})

        return of_shard

    # No document below the last of the best of some shards can be among the best.
    schema = f"item int, doc_id {kind}, score long"
    floors = {}
    if shards > 1:
        few = placed.where(F.col("shard") < max(1, shards // FIRST_SHARDS)).groupBy("shard").applyInPandas(search({}), schema)
        last = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
        floors = {r["item"]: r.score for r in few.withColumn("place", last).where(F.col("place") == most).collect()}
    return placed.groupBy("shard").applyInPandas(search(floors), schema)


def ranked_search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """Rank documents (doc_id, text) for each item (item_id, text).

    A term is a run of letters, digits and characters beyond ASCII, with A to Z in
    lower case.  A document's score sums, over the terms of the item, how rare the
    term is times its share in the document, which grows ever more slowly with its
    occurrences and is less in long documents; all in whole numbers.

    Documents are indexed in shards of about equal size.  Each shard gives its own
    best, found by bounds on intervals of documents, so no score is missed.

    Returns the ``most`` best of each item with a score above 0: item_id, rank
    (from 1), doc_id, score; of equal scores the smallest doc_id, null last.  Null
    texts have no terms.  Repeated documents are ranked one by one; repeated items
    count once, and different texts under one item_id are ranked apart."""
    items = written(items.select("item_id", "text").distinct(), "sought-items")
    blocks, whole = max(1, math.ceil(items.count() / ITEMS_AT_ONCE)), None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        hashes, at = term_hashes(pa.array([r.text or "" for r in some], pa.large_string()))
        terms, which = np.unique(hashes, return_inverse=True)
        counted = [Counter(which[a:z].tolist()) for a, z in zip(at, at[1:])]
        stored = written(postings(docs, terms if len(terms) else np.zeros(1, np.uint64)), "postings")
        found = _search(stored, counted, most)
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        kind = items.schema["item_id"].dataType.simpleString()
        names = items.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(some)], f"item int, item_id {kind}")
        ranked = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        whole = whole.unionByName(ranked) if whole else ranked
    return whole


def ranked_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
