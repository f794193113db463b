"""Quality of documents, by a conditional random field over their lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import sampled, table
from larder.llm.text_bytes import SPACE, as_bytes, runs, scans

# Kinds of bytes whose shares describe a line.
_KINDS = {
    "upper": range(0x41, 0x5B),
    "lower": range(0x61, 0x7B),
    "digit": range(0x30, 0x3A),
    "stop": b".,",
    "mark": b"!?:;'\"-()",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other": range(0x80, 0x100),
}


def line_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of a run of texts with those of the lines around
    it, the lines' lengths, and the number of lines before each text."""
    data, offsets = as_bytes(text)
    # Every text ends with a line, which may be empty.
    breaks = np.flatnonzero(data == 0x0A)
    inner = np.searchsorted(breaks, offsets)
    before = inner + np.arange(len(offsets))
    ends = np.empty(before[-1], np.int64)
    ends[np.arange(len(breaks)) + np.searchsorted(offsets, breaks, side="right") - 1] = breaks
    ends[before[1:] - 1] = offsets[1:]
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[before[:-1]] = offsets[:-1]
    length = ends - starts
    size = np.maximum(1, length)

    def share(inside: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(inside, dtype=np.int32)])
        return sums[ends] - sums[starts]

    counts = {}
    for name, members in _KINDS.items():
        kind = np.zeros(256, bool)
        kind[[*members]] = True
        counts[name] = share(kind[data])
    first, last, _ = runs(~SPACE[data], offsets)
    opens = np.zeros(len(data), bool)
    opens[first] = True
    words = np.maximum(1, share(opens))
    # Words like the one before them: same length, first and last byte.
    again = np.zeros(len(data), bool)
    if len(first) > 1:
        look = (last - first) * 65536 + data[first].astype(np.int64) * 256 + data[last - 1]
        again[first[1:][look[1:] == look[:-1]]] = True
    letters = np.maximum(1, counts["upper"] + counts["lower"] + counts["other"])
    own = np.stack(
        [
            counts["upper"] / letters,
            np.minimum(1, counts["symbol"] / words),
            np.minimum(1, counts["mark"] / words),
            np.minimum(1, counts["stop"] / words),
            counts["digit"] / size,
            share(again) / words,
            np.minimum(2, letters / words / 8),
            np.log1p(length) / 8,
            np.log1p(words) / 6,
            (length == 0).astype(float),
        ],
        axis=1,
    )
    up, down = np.zeros_like(own), np.zeros_like(own)
    up[1:], down[:-1] = own[:-1], own[1:]
    up[before[:-1]], down[before[1:] - 1] = own[before[:-1]], own[before[1:] - 1]
    around = (up + down) / 2
    return np.concatenate([own, own**2, around, np.ones((len(own), 1))], axis=1), length, before


@dataclass
class LineField:
    """Weights of the features for a good line, and of changes between lines."""

    weights: np.ndarray
    change: np.ndarray

    def marginals(self, features: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good, and of each pair of labels with the
        line before it, by the forward-backward algorithm over all texts at once."""
        lines = np.diff(before)
        order = np.argsort(-lines, kind="stable")
        start, lines = before[:-1][order], lines[order]
        score = features @ self.weights
        local = np.exp(np.stack([np.minimum(0, -score), np.minimum(0, score)], axis=1))
        step = np.exp(self.change)
        forward, backward = local.copy(), np.ones_like(local)
        longest = int(lines[0]) if len(lines) else 0
        alive = np.searchsorted(-lines, -np.arange(longest), side="left")
        for t in range(1, longest):
            at = start[: alive[t]] + t
            now = (forward[at - 1] @ step) * local[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(longest - 1, 0, -1):
            at = start[: alive[t]] + t
            now = (backward[at] * local[at]) @ step.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        good = forward * backward
        pair = forward[:-1, :, None] * step * (local[1:] * backward[1:])[:, None]
        pair /= np.maximum(1e-300, pair.sum(axis=(1, 2), keepdims=True))
        return good[:, 1] / good.sum(axis=1), pair

    def scores(self, text: pa.Array) -> np.ndarray:
        """Mean chance of a good line, weighted by the lines' lengths."""
        features, length, before = line_features(text)
        good, weight = self.marginals(features, before)[0], np.maximum(1, length)
        return np.add.reduceat(good * weight, before[:-1]) / np.add.reduceat(weight, before[:-1])


def train(texts: list[str], labels: list[int], steps: int = 300, rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fit the field to texts whose lines all have the text's label, by gradient
    ascent on the likelihood, with both labels given the same weight."""
    features, _, before = line_features(pa.array(texts, pa.large_string()))
    lines = np.diff(before)
    label = np.repeat(np.array(labels), lines)
    # A text counts as one, however many lines it has.
    share = np.bincount(labels, minlength=2)
    weight = np.repeat(1 / lines / np.maximum(1, share)[np.array(labels)], lines)
    inside = np.ones(len(label) - 1, bool)
    inside[before[1:-1] - 1] = False
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    parts = [field.weights, field.change]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        good, pair = field.marginals(features, before)
        seen = np.zeros_like(pair)
        seen[np.arange(len(seen)), label[:-1], label[1:]] = 1
        slopes = [
            features.T @ (weight * (label - good)) - decay * field.weights,
            ((seen - pair) * (inside * weight[1:])[:, None, None]).sum(axis=0) - 10 * decay * field.change,
        ]
        for p, g, m, v in zip(parts, slopes, mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return field


def learned_field(corpus: DataFrame, labels: DataFrame, sample: int = 4000, stretch: int = 20_000) -> LineField | None:
    """The field that fits the documents of ``corpus`` (doc_id, text) that
    ``labels`` (doc_id, quality 0 or 1) marks, or None if there are none.

    It learns from about ``sample`` documents, half of each label where there are
    enough, chosen by the hash of their id, and from up to ``stretch`` characters
    around the middle of each."""
    chosen = sampled(labels.where("quality in (0, 1)").select("doc_id", "quality"), sample // 2, "quality")
    # The sample of labels has a bounded size, and no text is moved for it.
    texts = corpus.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    start = F.greatest(F.lit(1), F.floor((F.length("text") - stretch) / 2)).cast("int")
    rows = texts.select(F.substring("text", start, F.lit(stretch)).alias("text"), "quality").orderBy("doc_id", "text").collect()
    return train([r.text for r in rows], [r.quality for r in rows]) if rows else None


def score_quality(docs: DataFrame, corpus: DataFrame, labels: DataFrame, sample: int = 4000, stretch: int = 20_000) -> DataFrame:
    """Score the quality of documents (doc_id, text).

    A field learned from the labelled documents of ``corpus`` (see
    ``learned_field``) labels every line of every whole text good or bad; a
    document's score is the mean chance of a good line, weighted by length.

    Returns one row per document: doc_id, score (0 to 1) and predicted (1 from
    0.5 on).  A null text counts as empty, and an empty text is one empty line;
    repeated rows are scored alike.  If there is nothing to learn from, all score
    0.5."""
    field = learned_field(corpus, labels, sample, stretch)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in scans(batch, "text"):
                score = pa.array(field.scores(text) if field else np.full(len(text), 0.5))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), score], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that ``score_quality`` predicts to
    be good.  Each is judged where it is read, so none moves, and only its text
    goes to a Python worker."""
    field = learned_field(corpus, labels)

    @F.arrow_udf("boolean")
    def good(text: pa.Array) -> pa.Array:
        parts = [field.scores(t) >= 0.5 for _, t in scans(pa.RecordBatch.from_arrays([text], ["text"]), "text")]
        return pa.array(np.concatenate([np.empty(0, bool), *parts]))

    return docs.where(good("text")) if field else docs


def learnable_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: a third, by the checksum of their id, is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def score_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    found = score_quality(docs, docs, learnable_labels(table(spark, data_dir, "labels")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
