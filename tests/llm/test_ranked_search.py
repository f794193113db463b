"""Ranked search against scoring every document; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from larder.llm import ranked_search

COLUMNS = "doc_id long, text string, item string, score string, shard int"


def _terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _rows():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghiÄ日1", k=rng.randint(1, 4))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    text = lambda n: " ".join(rng.choices(words, weights, k=n)).capitalize() + "."
    docs = [(i * 7 % 2003, text(rng.choice([1, 5, 40, 200]))) for i in range(1500)]
    docs += [(5000 + i, docs[i % 3][1]) for i in range(40)]
    docs += [(6000, None), (6001, ""), (6002, "?!"), (None, docs[1][1]), docs[4], docs[4], (6003, "ab " * 30_000)]
    items = [(i, text(rng.randint(1, 30))) for i in range(12)] + [(20, None), (21, "--"), (22, "zzzzzz"), (23, docs[0][1]), (None, "ab cd")]
    return docs, [*items, items[3]]


def _scored_one_by_one(docs, items, most):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, length = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c, n in counts:
            m = 75 + 25 * n * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in _terms(text)
                if t in c
            )
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:most], 1)]
    return sorted(out, key=str)


# Small shards and intervals are searched like those of a large table.
@pytest.mark.parametrize("shard, at_once", [(8192, 4096), (200, 5)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, shard, at_once):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", at_once)
    docs, items = _rows()
    frame = spark.createDataFrame([(i, t, "i", "s", 1) for i, t in docs], COLUMNS).repartition(3)
    sought = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.ranked_search(frame, sought, most=20)
    assert sorted(map(tuple, found.collect()), key=str) == _scored_one_by_one(docs, items, 20)


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], COLUMNS)
    some = spark.createDataFrame([(1, "tea", "i", "s", 1)], COLUMNS)
    assert ranked_search.ranked_search(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranked_search.ranked_search(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_intervals_give_the_best_of_all(monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", 4)
    rng = random.Random(2)
    np = ranked_search.np
    for _ in range(30):
        n, n_terms = rng.randint(1, 200), rng.randint(1, 6)
        held = [(t, d, rng.randint(1, 6)) for t in range(n_terms) for d in rng.sample(range(n), rng.randint(1, n))]
        weights, sums = [rng.randint(1, 5) for _ in range(n_terms)], [0] * n
        for t, d, impact in held:
            sums[d] += weights[t] * impact
        lists = ranked_search.PostingLists(*np.array(held, np.int32).T, n)
        found, scores = ranked_search.best_documents(lists, np.arange(n_terms), np.array(weights), 10, 1, np.arange(n))
        assert [(-s, d) for s, d in zip(scores.tolist(), found.tolist())] == sorted((-s, d) for d, s in enumerate(sums) if s)[:10]
