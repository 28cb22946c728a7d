"""Learned scores on texts they have not seen, and on odd and empty tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from docframe.llm.language import document_languages, identify_language, language_samples
from docframe.llm.quality import document_quality, judge_quality
from docframe.llm.toxicity import document_toxicity, labelled_examples, score_toxicity
from tests.llm.texts import ODD, words


@pytest.fixture(scope="module")
def documents(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/labels.parquet")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def test_language_of_unseen_documents(spark, sf_small, documents):
    found = document_languages(spark, sf_small).where("held_out").join(documents.where("lang is not null"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_copies_do_not_crowd_out_language_samples(spark):
    rows = [("en", words(20, k)) for k in range(12) for _ in range(10)]
    samples = language_samples(spark.createDataFrame(rows, "lang string, text string"), rows=10)
    assert len(set(samples["en"])) == 10


def test_language_rejects_texts_without_letters(odd, documents):
    out = {r["doc_id"]: r for r in identify_language(odd, language_samples(documents)).collect()}
    assert all(out[i]["lang_pred"] == "und" and out[i]["rejected"] for i in (901, 902, 903, 905))
    assert {r["lang_pred"] for r in identify_language(odd, {}).collect()} == {"und"}


def test_toxicity_of_unseen_documents(spark, sf_small, labels):
    found = document_toxicity(spark, sf_small).where("held_out").join(labels.where("toxic is not null"), "doc_id")
    share = {r["toxic"]: r["s"] for r in found.groupBy("toxic").agg(F.avg("score").alias("s")).collect()}
    assert share[1] > 0.5 > 0.1 > share[0]


def test_toxicity_of_odd_texts_and_without_examples(odd, documents, labels):
    scores = [r["score"] for r in score_toxicity(odd, labelled_examples(documents, labels)).collect()]
    assert len(scores) == len(ODD) and all(0 <= s < 0.5 for s in scores)
    assert {r["score"] for r in score_toxicity(odd, labelled_examples(documents, labels.limit(0))).collect()} == {0.0}


def test_quality_tells_good_from_bad(spark, sf_small, labels):
    found = document_quality(spark, sf_small).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r["quality"]: r["kept"] for r in found.collect()}
    assert kept[1] > 0.95 and kept[0] < 0.2


def test_quality_of_odd_texts_and_without_trust(odd):
    out = judge_quality(odd.withColumn("lang", F.lit(None).cast("string")), odd.limit(0)).collect()
    assert len(out) == len(ODD) and all(r["kept"] == (r["perplexity"] is not None) for r in out)


def test_texts_without_letters_have_no_language(spark):
    texts = spark.createDataFrame([("½ ①",), ("² ³",), ("12 :-)",), ("a ½",)], "text string")
    found = identify_language(texts, {"de": [b"ein text"], "en": [b"a text"]})
    assert [r["lang_pred"] == "und" for r in found.collect()] == [True, True, True, False]
