"""Language of texts, by a byte convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import sampled, table
from larder.llm.text_bytes import as_bytes, scans

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW_BYTES = 256

# Bytes as the network sees them: letters, the parts of longer UTF-8
# characters, and everything else as one symbol.
SYMBOLS = 128
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[0x80:0xC0] = np.arange(27, 91)
_SYMBOL[0xC0:] = 91 + np.arange(64) % 36


@dataclass
class Network:
    """Filters as tables of [place in the filter, symbol, filter], and a softmax
    layer over the filters' maxima."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Each filter's maximum over each window, and where it is."""
        best, where = [], []
        for table_ in self.filters:
            n = windows.shape[1] - len(table_) + 1
            total = sum(t[windows[:, k : k + n]] for k, t in enumerate(table_))
            where.append(total.argmax(axis=1))
            best.append(np.take_along_axis(total, where[-1][:, None], 1)[:, 0])
        return best, where

    def paired(self) -> list[list[np.ndarray]]:
        """The filters with two places in one table, for faster use."""
        pairs = []
        for table_ in self.filters:
            two = [(a[:, None] + b[None]).reshape(-1, FILTERS) for a, b in zip(table_[::2], table_[1::2])]
            pairs.append(two + ([table_[-1]] if len(table_) % 2 else []))
        return pairs

    def probabilities(self, maxima: np.ndarray) -> np.ndarray:
        scores = maxima @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def as_windows(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as fixed-length windows of symbols, the last of each filled up, and
    the number of windows before each text."""
    data, offsets = as_bytes(pc.utf8_lower(text))
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW_BYTES)
    before = np.concatenate([[0], np.cumsum(counts)])
    windows = np.zeros(before[-1] * WINDOW_BYTES, np.uint8)
    windows[np.repeat(before[:-1] * WINDOW_BYTES - offsets[:-1], sizes) + np.arange(len(data))] = _SYMBOL[data]
    return windows.reshape(-1, WINDOW_BYTES), before


def train(texts: list[str], labels: list[str], passes: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit the network to labelled texts by gradient descent on cross-entropy,
    with each language given the same weight."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, before = as_windows(pa.array(texts, pa.large_string()))
    target = np.repeat([languages.index(x) for x in labels], np.diff(before)).astype(int)
    balance = (len(target) / np.maximum(1, np.bincount(target, minlength=len(languages))) / len(languages))[target]
    net = Network(
        languages,
        [rng.normal(0, 0.1, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parts = [*net.filters, net.weights, net.bias]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            best, where = net.pooled(windows[rows])
            maxima = np.concatenate(best, axis=1)
            wrong = net.probabilities(maxima)
            wrong[np.arange(len(rows)), target[rows]] -= 1
            wrong *= balance[rows, None] / len(rows)
            back = wrong @ net.weights.T
            slopes = []
            for i, table_ in enumerate(net.filters):
                slope, part = np.zeros_like(table_), back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(table_)):
                    np.add.at(slope[k], (windows[rows[:, None], where[i] + k], np.arange(FILTERS)), part)
                slopes.append(slope)
            slopes += [maxima.T @ wrong, wrong.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(parts, slopes, mean, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def identify_languages(docs: DataFrame, labelled: DataFrame, sample: int = 1000, seed: int = 0) -> DataFrame:
    """Predict the language of documents (doc_id, text).

    The network learns from ``labelled`` (doc_id, text, lang): from a stretch of
    up to 1,000 characters of about ``sample`` texts of each language, chosen by
    the hash of their id.  It then
    reads each whole text in windows of 256 bytes, and the windows' mean
    probabilities, weighted by what they hold, decide.

    Returns one row per document: doc_id, lang_pred (a learned language) and
    score (its probability).  A text that is null or has no letter, or any text
    if there is nothing to learn from, gives ``und`` with score 0."""
    chosen = sampled(labelled.where("lang is not null").select("doc_id", "text", "lang"), sample, "lang")
    start = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.greatest(F.lit(1), F.length("text") - 999)).cast("int") + 1
    parts = chosen.where(F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", F.substring("text", start, F.lit(1000)).alias("part"))
    rows = parts.orderBy("doc_id").collect()
    kind = docs.schema["doc_id"].dataType.simpleString()
    if not rows:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    net = train([r.part for r in rows], [r.lang for r in rows])
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, tables = shared.value, shared.value.paired()
        names = np.array([*net.languages, UNKNOWN], object)
        for batch in batches:
            for rows, text in scans(batch, "text", 1 << 20):
                windows, before = as_windows(text)
                chances = np.zeros((len(windows) + 1, len(net.languages)))
                held = np.append((windows > 0).sum(axis=1), 0)
                for at in range(0, len(windows), 64):
                    part = windows[at : at + 64].astype(np.int32)
                    two = part[:, :-1] * SYMBOLS + part[:, 1:]
                    maxima = []
                    for width, places in zip(WIDTHS, tables):
                        n = WINDOW_BYTES - width + 1
                        total = np.take(places[0], two[:, :n], axis=0)
                        for k, places_ in enumerate(places[1:], 1):
                            total += np.take(places_, (two if len(places_) > SYMBOLS else part)[:, 2 * k : 2 * k + n], axis=0)
                        maxima.append(total.max(axis=1))
                    chances[at : at + 64][: len(part)] = net.probabilities(np.concatenate(maxima, axis=1))
                total = np.maximum(1, np.add.reduceat(held, before[:-1]))
                means = np.add.reduceat(chances * held[:, None], before[:-1], axis=0) / total[:, None]
                known = rows.column("letters").to_numpy(zero_copy_only=False).astype(bool)
                best = np.where(known, means.argmax(axis=1), len(net.languages))
                score = np.where(known, means.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                    ["doc_id", "lang_pred", "score"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def identify_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all documents; a quarter of them, by the checksum of their id, is
    never learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
