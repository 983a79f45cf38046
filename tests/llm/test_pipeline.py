"""The corpus pipeline's stages, each on small documents made up for the test."""

import collections
import os

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _words string, _copy string, row string"
KEY = "Zx9Qm3LpT7vRb2KfW8sYd4HnJ6cG1uEa"  # made up for the test


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A folder with documents, some of them odd, and labels."""
    draw = np.random.default_rng(7)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choice(words, 120)) for _ in range(40)]
    texts += [texts[0], texts[1], "too short", None, "", "again and again " * 60, texts[2] + f" token={KEY}"]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_quality_keeps_whole_documents(spark, docs, data_dir):
    kept = corpus_pipeline.keep_good(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert by_id(kept) == {i: row for i, row in by_id(docs).items() if i not in (42, 43, 44, 45)}


def test_one_of_each_group_of_copies_stays(spark, docs, data_dir):
    kept = corpus_pipeline.drop_near_copies(spark, docs, data_dir)
    assert kept.columns == docs.columns
    ids = set(by_id(kept))
    assert set(range(40)) <= ids and not ids & {40, 41, 44}


def test_secrets_are_hidden_in_place(spark, docs, data_dir):
    hidden = by_id(corpus_pipeline.hide_secrets(spark, docs, data_dir))
    for i, row in by_id(docs).items():
        text = row.text.replace(f"token={KEY}", "[secret]") if row.text else row.text
        assert (hidden[i].text, hidden[i].n_chars, hidden[i]._copy) == (text, None if text is None else len(text), "y")


def test_mix_repeats_documents_twice_at_most(spark, docs, data_dir):
    mixed = corpus_pipeline.mix(spark, docs, data_dir)
    assert mixed.columns == docs.columns
    rows, whole = mixed.collect(), by_id(docs)
    assert all(row == whole[row.doc_id] for row in rows)
    assert max(collections.Counter(row.doc_id for row in rows).values()) == 2


def test_whole_pipeline_and_empty_tables(spark, docs, data_dir, tmp_path):
    tokens = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in tokens} <= set(range(40)) and all(row.token_ids for row in tokens)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
