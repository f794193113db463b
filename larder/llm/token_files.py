"""Tokenised documents in ORC files, read back by position or document id."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.tables import table
from larder.llm.text_bytes import as_bytes, scans
from larder.session import work_dir

# Words of nothing but small letters whose case and form no normaliser changes
# (ASCII and Latin-1), and the marks that may follow them.
PLAIN = "[a-z\u00df-\u00f6\u00f8-\u00ff]+"
MARKS = ".,;:!?#$%&*|()\""
# Plain words that are encoded as one text.
JOINED_WORDS = 256
# Bytes of text whose different words are encoded together: the more, the fewer
# are encoded again.  They take some twenty times as much memory.
RUN_BYTES = 4 << 20


def _gather(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``which`` of values that lie in runs of the given sizes, in a row,
    and their sizes."""
    starts, taken = np.cumsum(sizes) - sizes, sizes[which]
    upto = np.cumsum(taken)
    return values[np.repeat(starts[which] - upto + taken, taken) + np.arange(upto[-1] if len(upto) else 0)], taken


class WordEncoder:
    """Token ids of whole texts, from the ids of their words.

    For tokenizers whose tokens never span white space and that drop it, the
    ids of a text are those of its words in a row, so each different word of a
    run of texts is encoded once.  Most are plain words, perhaps with marks
    after them: these skip the normaliser and are encoded many at a time, and
    the tokens that end a word tell them apart again.

    A special token in a text is its one id, as the tokenizer has it by default,
    or with ``special_as_text`` the ids of its characters."""

    def __init__(self, specification: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(specification)
        self.tokenizer.encode_special_tokens = True
        self.whole = Tokenizer.from_str(specification)
        plain = json.loads(specification)
        special = [] if special_as_text else [re.escape(t["content"]) for t in plain["added_tokens"] if t["special"]]
        self.special = "|".join(special)
        ending = plain["model"]["end_of_word_suffix"]
        to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        split = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, to_bytes]}
        plain |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": split}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        vocabulary = self.plain.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True

    def _plain_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bounds = pa.array(np.append(np.arange(0, len(words), JOINED_WORDS), len(words)), pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, words), pa.scalar(" ", words.type)).to_pylist()
        found = [np.array(e.ids, np.int32) for e in self.plain.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.empty(0, np.int32), *found])
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0)

    def _other_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of different words in a row, and their number for each word."""
        rest = pc.replace_substring_regex(words, f"^{PLAIN}([{re.escape(MARKS)}]*)$", r"\1")
        plain = pc.less(pc.binary_length(rest), pc.binary_length(words))
        stems = pc.utf8_rtrim(words.filter(plain), MARKS).dictionary_encode()
        others = rest.dictionary_encode()
        ids, sizes = zip(self._plain_ids(stems.dictionary), self._other_ids(others.dictionary))
        # A word is its stem, or an empty one at the very end, and the rest.
        pieces = np.full((len(words), 2), len(stems.dictionary) + len(others.dictionary))
        pieces[plain.to_numpy(zero_copy_only=False), 0] = stems.indices.to_numpy()
        pieces[:, 1] = len(stems.dictionary) + others.indices.to_numpy()
        found, counts = _gather(np.concatenate(ids), np.concatenate([*sizes, [0]]), pieces.ravel())
        return found, counts.reshape(-1, 2).sum(axis=1)

    def encode(self, text: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts, each with ``end_id`` after it, and their number
        for each text."""
        special = pc.match_substring_regex(text, self.special) if self.special else pa.array(np.zeros(len(text), bool))
        if not pc.any(special).as_py():
            return self._encode_words(text, end_id)
        # Special tokens are found in texts as they are, before any other step.
        ids, counts = self._encode_words(pc.if_else(special, pa.scalar("", text.type), text), end_id)
        each = np.split(ids, np.cumsum(counts)[:-1])
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            each[i] = np.array([*self.whole.encode(text[i].as_py(), add_special_tokens=False).ids, end_id], np.int32)
        return np.concatenate(each), np.array([*map(len, each)], np.int64)

    def _encode_words(self, text: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        # Some letters with a combining mark have a composed form in lower case only.
        marks = np.isin(as_bytes(text)[0], (0xCC, 0xCD)).any()
        lists = pc.ascii_split_whitespace(text if marks else pc.ascii_lower(text))
        words = lists.flatten().dictionary_encode()
        ids, sizes = self._word_ids(words.dictionary)
        ends = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
        which = np.insert(words.indices.to_numpy(), ends, len(sizes))
        found, taken = _gather(np.append(ids, np.int32(end_id)), np.append(sizes, 1), which)
        return found, np.diff(np.cumsum(taken)[ends + np.arange(len(ends))], prepend=0)


_ENCODERS: dict[tuple[str, bool], WordEncoder] = {}


def word_encoder(specification: str, special_as_text: bool = False) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    key = (specification, special_as_text)
    if key not in _ENCODERS:
        # Spark runs as many tasks as there are cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(*key)
    return _ENCODERS[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, special_as_text: bool = False) -> None:
    """Write the token ids of documents (doc_id, text) in ascending doc_id order.

    ``tokenizer_file`` is read where this is called, not by the tasks; its
    tokenizer must drop white space and never join two words.  Every document
    ends with ``end_id``.  Special tokens that stand in a text keep their id,
    unless ``special_as_text`` has them encoded like any other characters.

    The files are ORC: ids are run-length encoded integers in stripes, which
    tasks read in parallel; row indexes and Bloom filters on doc_id let a
    lookup skip most of them.  ``part`` numbers the partitions in order, and
    ``at`` counts the ids before a document in its partition.

    A null text is empty and has just the end id.  Null doc_ids come first;
    repeated ones stay, next to each other."""
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at, part = word_encoder(specification.value, special_as_text), 0, TaskContext.get().partitionId()
        for batch in batches:
            for rows, text in scans(batch, "text", RUN_BYTES):
                ids, counts = encoder.encode(text, end_id)
                ends = np.cumsum(counts)
                listed = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), part, np.int32)), rows.column("doc_id")]
                    + [pa.array(at + ends - counts), pa.array(counts), listed],
                    ["part", "doc_id", "at", "n_tokens", "ids"],
                )
                at += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, f"part int, doc_id {kind}, at long, n_tokens long, ids array<int>").write.options(
        **{"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": "10000", "compression": "zstd"}
    ).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of written files; ``start`` counts the
    ids of all documents before.  Only one number per partition is summed over
    all files."""
    stored = spark.read.orc(path)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    # One row per partition is always small.
    return stored.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Replace the ids by their CRC-32 as little-endian 32-bit integers."""

    @F.pandas_udf("long")
    def crc32(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.asarray(x, "<i4").tobytes()))

    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def store_tokens(docs: DataFrame, tokenizer_dir: str | None = None, special_as_text: bool = False) -> DataFrame:
    """Write documents as token files below the shared work folder, read the
    files back and describe each document from them."""
    path = work_dir(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(docs, path, tokenizer_file, special_as_text=special_as_text)
    return token_digests(read_tokens(docs.sparkSession, path))


def store_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_tokens(table(spark, data_dir, "documents"))
