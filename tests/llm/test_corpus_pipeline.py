"""The stages from raw documents to packed sequences, each on its own small input with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, digest string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    base = [f"w{k}" for k in np.random.default_rng(1).integers(0, 5000, 200)]
    near = " ".join([*base[:100], "changed", *base[101:]])
    texts = [" ".join(base), "  ".join(base), near, "another short text", None, "", "another  short text", "alone"]
    return spark.createDataFrame([(n, t, ["a", None][n % 2], "x", n) for n, t in enumerate(texts)], SCHEMA)


def ids(df) -> list[int]:
    return sorted(r.doc_id for r in df.collect())


def test_copies_go_and_one_of_each_text_stays(spark, docs):
    kept = corpus_pipeline.without_copies(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [1, 2, 4, 6, 7]
    near = corpus_pipeline.without_near_copies(spark, kept, "")
    assert near.columns == docs.columns and ids(near) == [1, 4, 6, 7]


def test_good_documents_stay(spark, sf0001):
    whole = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.good_quality(spark, whole, sf0001)
    good = spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1").join(whole, "doc_id")
    assert kept.columns == whole.columns
    assert good.join(kept, "doc_id", "left_semi").count() >= 0.9 * good.count() > 0


def test_every_word_of_the_mix_is_packed(spark, docs):
    mix = corpus_pipeline.mixed(spark, docs, "")
    assert mix.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mix.collect()) == pytest.approx(
        sum(len((r.text or "").split()) for r in docs.collect()), abs=2)
    packed = corpus_pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == set(range(8))
    assert all(sum(r.length for r in packed if r.doc_id == n) == next(r.doc_tokens for r in packed if r.doc_id == n) for n in range(8))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_stages_accept_an_empty_table(spark, docs, stage):
    assert stage(spark, docs.limit(0), "").count() == 0
