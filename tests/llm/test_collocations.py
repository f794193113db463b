"""Collocations and their filters against plain counting; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm.collocations import collocations, merged, ngram_keys, ngram_words, packed_filter, scrambled, unpacked_filter, unscrambled

COLUMNS = "lang string, text string, word string, n int, id string"


def _documents():
    rng = random.Random(4)
    words = ["the", "The", "of", "Ärger", "a", "größe", "red", "tea", "cup", "in", "on", "x1", "-", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = []
    for i in range(400):
        text = []
        for _ in range(rng.randint(0, 60)):
            text += rng.choice([["strong", "black", "tea"], ["once", "upon", "a", "time", "there", "was"], rng.choices(words, weights, k=3)])
            text.append(rng.choice([" ", "\t", "  ", ", ", ".\n", "!", "; ", " ", " ", " "]))
        joined = " ".join(t for t in text).replace("  ", " ")
        docs.append((rng.choice(["en", "en", "de", None]), joined))
    return [*docs, ("en", None), ("en", ""), ("fr", "only once"), docs[7], docs[7], ("de", "tea cup " * 5000)]


def _plain(docs, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        within = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and f[q[i:j]] == b}
        found = []
        for p, a in often.items():
            if p not in within:
                cut = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-cut[0], -a, " ".join(p).encode(), f[p[: cut[1]]], f[p[cut[1] :]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


# A dictionary that no task may hold is joined instead.
@pytest.mark.parametrize("most, held_words", [(2000, 1 << 21), (7, 0)])
def test_collocations_equal_plain_counts(spark, most, held_words):
    docs = _documents()
    frame = spark.createDataFrame([(l, t, "w", 1, "i") for l, t in docs], COLUMNS).repartition(4)
    found = sorted(map(tuple, collocations(frame, least=20, most=most, held_words=held_words).collect()))
    assert found == _plain(docs, 20, most)
    assert len(found) > 10


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("bits", [3, 12, 13, 17, 21, 25])
def test_filters_give_back_all_runs(bits):
    rng = np.random.default_rng(bits)
    ids = np.minimum(rng.zipf(1.3, 5000), (1 << bits) - 1).astype(np.uint32)
    ids[rng.integers(0, 5000, 300)] = 0
    for n in range(2, 6):
        key_bits = min(64, n * bits)
        low, high = ngram_keys(ids, n, bits)
        entries = merged(scrambled(low ^ scrambled(high), key_bits), high)
        low, high, counts = unpacked_filter(packed_filter(*entries, key_bits))
        # The merge of two filters has the sums of their counts.
        low, high, counts = merged(*(np.concatenate([x, x]) for x in (low, high, counts)))
        words = ngram_words(unscrambled(low, key_bits) ^ scrambled(high), high, n, bits)
        runs = [tuple(ids[i : i + n].tolist()) for i in range(len(ids) - n + 1)]
        assert {tuple(w): c for w, c in zip(words.tolist(), counts.tolist())} == {r: 2 * c for r, c in Counter(r for r in runs if all(r)).items()}
