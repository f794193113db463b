"""The chosen-path join against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from larder.llm.similar_documents import SET_WEIGHT, linked_sets, similar_documents

COLUMNS = "doc_id long, text string, set string, id string, node int, mark string"


def _shingles(text, n=5):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def _documents():
    """Texts with near copies at all distances, a group of near copies of one
    text, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghÄß", k=rng.randint(1, 6)))

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = word()
        return " ".join(words)

    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(20, 300))]
        texts += [edited(base, e) for e in (0, 0, 1, 2, 3, 5)]
    crowd = [word() for _ in range(120)]
    texts += [edited(crowd, rng.randint(0, 4)) for _ in range(150)]
    texts += [None, None, "", " \n", "one", "One", "one two", "a b c d", "a  b\nc D", "word " * 9000, "word " * 8000, texts[0].upper()]
    docs = [(i * 37 % 1009, t) for i, t in enumerate(texts)]
    return [*docs, docs[3], docs[3], (None, docs[8][1]), (None, "only here without an id")]


def _all_pairs(docs, percent):
    sets = [_shingles(t) for _, t in docs]
    linked = [[100 * len(a & b) >= percent * len(a | b) and bool(a) for b in sets] for a in sets]
    root = list(range(len(docs)))
    while (new := [min([root[i], *(root[j] for j, x in enumerate(row) if x)]) for i, row in enumerate(linked)]) != root:
        root = new
    smallest = {r: min((d for (d, _), x in zip(docs, root) if x == r and d is not None), default=None) for r in set(root)}
    return sorted(((d, len(s), smallest[r], d == smallest[r]) for (d, _), s, r in zip(docs, sets, root)), key=str)


# The light nodes are cut into parts, as those of very many copies are.
@pytest.mark.parametrize("node_weight", [1 << 21, 40 * SET_WEIGHT])
def test_groups_equal_those_of_all_pairs(spark, node_weight):
    docs = _documents()
    frame = spark.createDataFrame([(i, t, "s", "i", 1, "m") for i, t in docs], COLUMNS).repartition(3)
    found = similar_documents(frame, percent=85, node_weight=node_weight)
    assert sorted(map(tuple, found.collect()), key=str) == _all_pairs(docs, 85)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], COLUMNS)).count() == 0


def test_links_count_what_sets_share():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 40, n).astype(np.uint64)) for n in rng.integers(1, 60, 50)]
    want = [[100 * len(set(a) & set(b)) >= 60 * len(set(a) | set(b)) for b in sets] for a in sets]
    assert (linked_sets(sets, 60) == np.array(want)).all()
