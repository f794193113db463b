"""Near-duplicate documents by a chosen-path join of their shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.tables import table, written
from larder.llm.text_bytes import LOWER, SPACE, as_bytes, run_hashes, runs, scans, shingle_hashes
from larder.session import lookup_side

# Minimums that describe a set; a path is chosen among them.
MINIMUMS = 128
# Independent trees.  A pair at the threshold shares a node of one tree with a
# probability of 0.87 at the first level and of 0.77 at the second.
TREES = 6
LEVELS = 2
# What the sets of a node may weigh together, in shingles, to be compared in one
# task.  A set weighs at least SET_WEIGHT, so a node holds at most 2,048 sets.
NODE_WEIGHT = 1 << 21
SET_WEIGHT = 1 << 10
# What one task compares: many small nodes, or one of the largest.
CELL_WEIGHT = 1 << 23
# By so much may the share of equal minimums fall below the similarity: four
# times its standard deviation.
MARGIN = 4 * math.sqrt(0.25 / MINIMUMS) * 0.72

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 62, MINIMUMS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(1, 1 << 62, MINIMUMS, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def shingles(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, repeats included, and their number before it."""
    data, offsets = as_bytes(text)
    data = LOWER[data]
    starts, ends, at = runs(~SPACE[data], offsets)
    return shingle_hashes(run_hashes(data, starts, ends), at, n)


def chosen_paths(minimums: np.ndarray, tree: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The paths of sets through one tree: for each path, its set and the nodes
    of its levels.

    A node draws one of the minimums, and sometimes a second, and a set moves on
    to the child that its value names.  On average a set has 1 / threshold
    children, so a pair at the threshold shares one of them at every level."""
    who = np.arange(len(minimums))
    node = np.full(len(minimums), tree + 1, np.uint64)
    nodes = np.empty((len(who), 0), np.uint64)
    for _ in range(LEVELS):
        drawn = _mix(node)
        first = (drawn % np.uint64(MINIMUMS)).astype(np.int64)
        twice = np.flatnonzero((drawn >> np.uint64(32)) / 2.0**32 < 1 / threshold - 1)
        second = (first[twice] + 1 + ((drawn[twice] >> np.uint64(16)) % np.uint64(MINIMUMS - 1)).astype(np.int64)) % MINIMUMS
        parent = np.concatenate([np.arange(len(who)), twice])
        position = np.concatenate([first, second])
        who, node = who[parent], node[parent]
        node = _mix(node ^ _mix(minimums[who, position] + position.astype(np.uint64)))
        nodes = np.concatenate([nodes[parent], node[:, None]], axis=1)
    return who, nodes


def described_sets(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """One row per document: doc_id, mark (a hash of the text), n_shingles, set
    (a hash of the whole set), sketch (one byte of each minimum) and paths (the
    nodes of all its paths, eight bytes each)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in scans(batch, "text", 1 << 20):
                hashes, before = shingles(text, shingle_words)
                sizes, digests = np.zeros(len(text), np.int64), np.zeros((len(text), 2), np.uint64)
                for i in np.flatnonzero(np.diff(before)):
                    own = np.unique(hashes[before[i] : before[i + 1]])
                    sizes[i] = len(own)
                    digests[i] = _mix(own).sum(), _mix(own * _FACTORS[0]).sum()
                has = np.flatnonzero(sizes)
                minimums = np.empty((len(has), MINIMUMS), np.uint64)
                for k in range(MINIMUMS) if len(has) else ():
                    minimums[:, k] = np.minimum.reduceat(hashes * _FACTORS[k] + _SHIFTS[k], before[has])
                sketch, paths = [b""] * len(text), [b""] * len(text)
                for i, row in zip(has, _mix(minimums).astype(np.uint8)):
                    sketch[i] = row.tobytes()
                for tree in range(TREES) if len(has) else ():
                    who, nodes = chosen_paths(minimums, tree, threshold)
                    for i, path in zip(has[who], nodes):
                        paths[i] += path.tobytes()
                columns = {"doc_id": rows.column("doc_id"), "mark": rows.column("mark"), "n_shingles": pa.array(sizes)}
                columns |= {"set": pa.array([d.tobytes() for d in digests]), "sketch": pa.array(sketch), "paths": pa.array(paths)}
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, mark long, n_shingles long, set binary, sketch binary, paths binary"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(scan, schema)


def _paths(sets: DataFrame) -> DataFrame:
    """(id, weight, level1, level2, ...): one row for each path of a set."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("paths").to_pylist()
            each = np.array([len(p) // (8 * LEVELS) for p in packed], np.int64)
            at = pa.array(np.repeat(np.arange(len(packed)), each))
            nodes = np.frombuffer(b"".join(packed), np.int64).reshape(-1, LEVELS)
            columns = [batch.column("id").take(at), batch.column("weight").take(at)]
            columns += [pa.array(np.ascontiguousarray(nodes[:, k])) for k in range(LEVELS)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "weight", *[f"level{k + 1}" for k in range(LEVELS)]])

    levels = ", ".join(f"level{k + 1} long" for k in range(LEVELS))
    weight = F.greatest("n_shingles", F.lit(SET_WEIGHT)).alias("weight")
    return sets.select("id", weight, "paths").mapInArrow(unpack, f"id long, weight long, {levels}")


def nodes_to_compare(sets: DataFrame, node_weight: int = NODE_WEIGHT) -> DataFrame:
    """(node, id): the sets that are compared with one another.

    A set stops at the first node of its path that is light enough to compare
    exhaustively.  Near copies of one text stay together at every level; such a
    node is cut into parts, and each two parts are compared as a node of their
    own, so none is heavier than the rest and no pair is left out."""
    rest, found = written(_paths(sets), "set-paths"), []
    for k in range(1, LEVELS + 1):
        here = rest.select(F.col(f"level{k}").alias("node"), "id", "weight").distinct()
        sums = here.groupBy("node").agg(F.sum("weight").alias("total"), F.count("*").alias("n"))
        shared = here.join(written(sums.where("n > 1"), "shared-nodes"), "node")
        heavy = written(sums.where(F.col("total") > node_weight), "heavy-nodes")
        found.append(shared.where(F.col("total") <= node_weight).select("node", "id"))
        if heavy.isEmpty():
            break
        heavy = lookup_side(heavy.select(F.col("node").alias(f"level{k}"), "total"))
        rest = written(rest.drop("total").join(heavy, f"level{k}"), "set-paths")
    else:
        last = rest.select(F.col(f"level{LEVELS}").alias("node"), "id", "total").distinct()
        parts = F.ceil(2 * F.col("total") / node_weight).cast("int")
        part = F.pmod(F.xxhash64("id"), parts).cast("int")
        other = F.explode(F.filter(F.sequence(F.lit(0), parts - 1), lambda x: x != F.col("part")))
        cut = last.withColumn("parts", parts).withColumn("part", part).withColumn("other", other)
        pair = F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other"))
        found.append(cut.select(pair.alias("node"), "id"))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def _forest(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric table of links is connected to."""
    root = np.arange(len(linked))
    while True:
        new = np.array([root[row].min() for row in linked]) if len(linked) else root
        if (new == root).all():
            return root
        root = new


def _in_groups(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of each value that occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for at in np.split(order, cuts):
        if len(at) > 1:
            yield at


def likely_groups(members: DataFrame, threshold: float, cells: int) -> DataFrame:
    """(likely, id): within each node, the sets that chains of similar sketches
    connect.  Equal groups of several nodes come out once."""

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        ids, sketches, keys, out = cell["id"].to_numpy(), cell["sketch"].to_numpy(), [], []
        for at in _in_groups(cell["node"].to_numpy()):
            rows = np.frombuffer(b"".join(sketches[at]), np.uint8).reshape(len(at), MINIMUMS)
            near = np.stack([(rows == row).sum(axis=1) for row in rows]) >= (threshold - MARGIN) * MINIMUMS
            for together in _in_groups(_forest(near)):
                found = np.sort(ids[at[together]])
                keys.append(np.full(len(found), _mix(_mix(found.view(np.uint64)) + np.arange(len(found), dtype=np.uint64)).sum()))
                out.append(found)
        likely = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
        return pd.DataFrame({"likely": likely, "id": np.concatenate(out) if out else likely})

    cell = F.pmod(F.xxhash64("node"), F.lit(cells))
    return members.groupBy(cell).applyInPandas(compare, "likely long, id long").distinct()


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets (sorted arrays) are similar by at least ``percent``:
    a table of all pairs, from exact counts of what they share."""
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    several = np.bincount(column)[column] > 1
    owner, column = owner[several], column[several]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    # As a product of 0-1 tables, a slice of the shingles at a time.
    width = max(64, (1 << 22) // len(sets))
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, z = np.searchsorted(column, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:z], column[a:z] - low] = 1
        shared += (has @ has.T).astype(np.int64)
    np.fill_diagonal(shared, sizes)
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80, node_weight: int = NODE_WEIGHT) -> DataFrame:
    """Group documents (doc_id, text) whose sets of word shingles are similar.

    Two documents are linked if their sets share at least ``percent`` of what
    they hold together; groups are whole chains of links.  Words are parted by
    white space and compared with A to Z in lower case; a text of fewer words
    than a shingle is one shingle.

    Equal sets are one set from the start.  The others branch through
    independent trees by some of their minimum hashes; what meets in a small
    node is compared by sketches, and likely groups by their whole sets.  A pair
    of sets at the threshold that no chain connects otherwise is missed with a
    probability under one in a thousand, and more similar ones more rarely.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id of the group, itself included) and kept (whether that is its own; of
    repeated rows all are).  Texts that are null or have no words are linked with
    nothing, not even their copies.  A null doc_id names a group only if no other
    document is in it."""
    threshold = percent / 100
    stored = written(described_sets(docs, shingle_words, threshold), "described-sets")
    # The id of a set is its hash, which also ends up in the same task everywhere.
    found = stored.where("n_shingles > 0")
    one = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")
    firsts = found.groupBy("set", "n_shingles").agg(F.min(one).alias("first"), F.any_value(F.struct("sketch", "paths")).alias("s"))
    firsts = written(
        firsts.select(F.xxhash64("set", "n_shingles").alias("id"), "set", "n_shingles", "first.doc_id", "first.mark", "s.*"), "distinct-sets"
    )
    members = written(nodes_to_compare(firsts, node_weight).distinct(), "compared-nodes")
    cells = max(1, math.ceil(members.count() * SET_WEIGHT * 4 / CELL_WEIGHT / 8))
    likely = written(likely_groups(members.join(firsts.select("id", "sketch"), "id"), threshold, cells), "likely-groups")

    # Only the texts of likely copies move.
    wanted = likely.select("id").distinct().join(firsts.select("id", "doc_id", "mark", "n_shingles"), "id")
    wanted = written(wanted, "likely-copies")
    texts = docs.select(F.col("doc_id").alias("d"), "text", F.xxhash64("text").alias("m")).join(
        lookup_side(wanted), F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("m") == F.col("mark"))
    )
    weight = wanted.join(likely, "id").agg(F.sum(F.greatest("n_shingles", F.lit(SET_WEIGHT)))).first()[0] or 0

    def verify(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates(["likely", "id"])
        ids, text, edges = cell["id"].to_numpy(), cell["text"], [np.empty((0, 2), np.int64)]
        for at in _in_groups(cell["likely"].to_numpy()):
            hashes, before = shingles(pa.array(text.iloc[at], pa.large_string()), shingle_words)
            sets = [np.unique(hashes[a:z]) for a, z in zip(before, before[1:])]
            root = _forest(linked_sets(sets, percent))
            edges.append(np.stack([ids[at], ids[at[root]]], axis=1)[root != np.arange(len(at))])
        a, b = np.concatenate(edges).T
        return pd.DataFrame({"a": a, "b": b})

    cell = F.pmod(F.xxhash64("likely"), F.lit(max(1, math.ceil(weight / CELL_WEIGHT))))
    links = likely.join(texts.select("id", "text"), "id").groupBy(cell).applyInPandas(verify, "a long, b long")
    roots = connected_components(links)
    rooted = firsts.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "set", "n_shingles", "doc_id", F.coalesce("root", "id").alias("root")
    )
    rooted = written(rooted, "rooted-sets")
    smallest = written(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "smallest-ids")
    groups = written(rooted.join(smallest, "root").select("set", "n_shingles", "component_id"), "set-groups")
    grouped = found.select("doc_id", "n_shingles", "set").join(groups, ["set", "n_shingles"]).drop("set")
    alone = stored.where("n_shingles = 0").select("n_shingles", "doc_id", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def similar_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_documents(table(spark, data_dir, "documents"), shingle_words=5, percent=85)
