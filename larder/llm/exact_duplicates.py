"""Exact duplicates by content-defined chunks and ordered chunk identifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import table, written
from larder.llm.text_bytes import as_bytes, scans

# A chunk ends where the hash of the last eight bytes falls in one of this
# many values, so about every so many bytes; it is never longer than the most.
CHUNK_BYTES = 2048
MOST_CHUNK_BYTES = 16 * CHUNK_BYTES


def chunk_ends(data: np.ndarray, offsets: np.ndarray, average: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all chunks of a run of texts, and for each text the number of
    chunks before it.

    Whether a chunk ends at a byte depends only on the bytes around it and, in
    stretches without such an end, on the distance from the last one; equal
    texts are therefore cut alike."""
    ends = np.empty(0, np.int64)
    if len(data) >= 8:
        window = np.lib.stride_tricks.sliding_window_view(data, 8)
        mixed = np.ascontiguousarray(window).view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)
        ends = np.flatnonzero((mixed >> np.uint64(32)) % np.uint64(average) == 0) + 8
        # An end whose eight bytes reach back into the text before is none.
        text = np.searchsorted(offsets, ends, side="left") - 1
        ends = ends[ends - 8 >= offsets[text]]
    ends = np.union1d(ends, offsets[1:])
    starts = np.concatenate([offsets[:1], ends[:-1]])
    long = np.flatnonzero(ends - starts > most)
    if len(long):
        ends = np.union1d(ends, np.concatenate([np.arange(starts[i] + most, ends[i], most) for i in long]))
    # A text without bytes has no chunk; its end is that of the one before.
    ends = ends[ends > offsets[0]]
    return ends, np.searchsorted(ends, offsets, side="right")


def _normalised(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ").alias("text"))


def chunks(texts: DataFrame, seed: int) -> DataFrame:
    """(id, chunk) of every chunk of every text, repeats included."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text in scans(batch, "text"):
                data, offsets = as_bytes(text)
                ends, _ = chunk_ends(data, offsets, CHUNK_BYTES, MOST_CHUNK_BYTES)
                raw, bounds = data.tobytes(), [0, *ends.tolist()]
                # Repeats within the run go no further.
                cuts = list({raw[a:z] for a, z in zip(bounds, bounds[1:])})
                ids = [xxhash.xxh3_128_digest(c, seed) for c in cuts]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(cuts, pa.binary())], ["id", "chunk"])

    return texts.select("text").mapInArrow(cut, "id binary, chunk binary")


def recipes(texts: DataFrame, seed: int) -> DataFrame:
    """(doc_id, text_sha256, recipe): the identifiers of a text's chunks in
    order, 16 bytes each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in scans(batch, "text"):
                data, offsets = as_bytes(text)
                ends, at = chunk_ends(data, offsets, CHUNK_BYTES, MOST_CHUNK_BYTES)
                raw, bounds = data.tobytes(), [0, *ends.tolist()]
                ids = [xxhash.xxh3_128_digest(raw[a:z], seed) for a, z in zip(bounds, bounds[1:])]
                listed = [b"".join(ids[a:z]) for a, z in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_sha256"), pa.array(listed, pa.binary())],
                    ["doc_id", "text_sha256", "recipe"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.withColumn("text_sha256", F.sha2("text", 256)).mapInArrow(
        cut, f"doc_id {kind}, text_sha256 string, recipe binary"
    )


def verified_seed(texts: DataFrame) -> int:
    """A hash seed under which no two different chunks share an identifier.

    Every distinct chunk is moved once, with its identifier; two chunks under
    one identifier, which 128 bits make very unlikely, call for the next seed."""
    seed = 0
    while True:
        distinct = chunks(texts, seed).distinct().groupBy("id").count()
        if distinct.where("count > 1").isEmpty():
            return seed
        seed += 1


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) with equal texts.

    Texts are equal if they are identical after each run of white space
    became one space.  Texts are cut into chunks where their content says so;
    chunks get verified identifiers, and documents are compared by their
    ordered lists of identifiers, so that no long text is moved again.

    Returns one row per document: doc_id, keep_id (the smallest doc_id of the
    group), group_size, kept, text_sha256 (of the normalised text).

    A null text counts as empty.  Of repeated rows with the smallest doc_id one
    is kept.  A row with a null doc_id is kept only where its group has no other
    id; its keep_id is then null."""
    texts = _normalised(docs)
    numbered = recipes(texts, verified_seed(texts)).withColumn("row", F.monotonically_increasing_id())
    found = written(numbered, "chunk-recipes")
    # Only groups of several rows are stored and looked up.  As they are stored,
    # Spark can split a group that very many rows look up.
    groups = found.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"),
        F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("keep_row"),
        F.count("*").alias("size"),
    )
    groups = written(groups.where("size > 1"), "equal-recipes")
    return found.join(groups, "recipe", "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicates(table(spark, data_dir, "documents"))
