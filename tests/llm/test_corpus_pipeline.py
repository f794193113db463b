"""Stages of the corpus pipeline on null and repeated ids; all texts are made up."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline
from larder.llm import quality

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, lines=8):
    return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(9)) for _ in range(lines))


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows], DOCUMENTS).repartition(3)


def _kept(stage, spark, rows, data_dir=""):
    """What a stage keeps, of rows in files and of others alike."""
    docs, path = _frame(spark, rows), f"{tempfile.mkdtemp()}/documents"
    docs.write.parquet(path)
    one, other = (sorted(((r["doc_id"], r["text"]) for r in stage(spark, d, data_dir).collect()), key=str) for d in (docs, spark.read.parquet(path)))
    assert one == other
    return one


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("tables"))
    rows = [(i, _text(rng) if i % 2 else _text(rng).upper().replace(" ", "!! ")) for i in range(200)]
    _frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _text(random.Random(2), 3))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_bad_rows_go_and_good_ones_with_their_id_stay(spark, tables):
    rng = random.Random(3)
    good = [(None, _text(rng)), (5, _text(rng))]
    bad = [(i, _text(rng).upper().replace(" ", "!! ")) for i in (None, 5)]
    assert _kept(corpus_pipeline.keep_good, spark, good + bad, tables) == sorted(good, key=str)


def test_contaminated_rows_go_and_clean_ones_with_their_id_stay(spark, tables):
    rng, item = random.Random(4), _text(random.Random(2), 3)
    clean = [(None, _text(rng)), (5, _text(rng))]
    found = [(i, f"{_text(rng)}\n{item}\n{_text(rng)}") for i in (None, 5)]
    assert _kept(corpus_pipeline.drop_contaminated, spark, clean + found, tables) == sorted(clean, key=str)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (_text(random.Random(n)) for n in range(5, 9))
    rows = [(7, a), (3, a), (3, a), (None, a), (3, b), (None, c), (None, c), (9, d)]
    assert _kept(corpus_pipeline.keep_one_of_each, spark, rows) == sorted([(3, a), (3, b), (None, c), (9, d)], key=str)


def test_long_labelled_texts_are_learned_from(spark):
    rng = random.Random(10)
    long = lambda i: "\n".join(_text(rng) if i % 2 else _text(rng).upper().replace(" ", "!! ") for _ in range(60))
    docs = _frame(spark, [(i, long(i)) for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    found = quality.score_quality(docs, docs, labels)
    assert all(r["predicted"] == r["doc_id"] % 2 for r in found.collect())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_all_stages_run_on_stored_documents(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    assert 0 < len(found) <= 100
    assert all(r["doc_id"] % 2 for r in found)


def test_stages_take_no_documents(spark, tables):
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_one_of_each, corpus_pipeline.drop_contaminated, corpus_pipeline.mix_sources):
        assert stage(spark, _frame(spark, []), tables).count() == 0
