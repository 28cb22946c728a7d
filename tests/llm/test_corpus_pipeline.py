"""The pipeline's stages on the stored documents and on odd and empty ones."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import ODD


def test_all_stages_keep_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    out = corpus_pipeline.run(spark, sf_small)
    assert 0.7 * docs.count() < out.count() < docs.count() and out.where(F.size("piece_ids") == 0).count() == 0
    # Most texts can be cut in many ways, so they have more than one sample, each with its weight.
    sizes = out.select(*[F.size(c).alias(c) for c in ("piece_ids", "log_probs", "inclusions")])
    assert sizes.where("piece_ids > 1").count() > 0.9 * out.count() and sizes.where("piece_ids != log_probs or piece_ids != inclusions").isEmpty()


def test_stages_take_odd_and_empty_tables(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    for c in docs.columns[2:]:
        odd = odd.withColumn(c, F.lit(None).cast(docs.schema[c].dataType))
    for name, stage in corpus_pipeline.STAGES:
        for table in (odd.select(docs.columns), docs.limit(0)):
            out = stage(spark, table, sf_small)
            assert out.count() <= table.count()
            assert name == corpus_pipeline.STAGES[-1][0] or out.columns == docs.columns


def test_stages_leave_own_columns_alone(spark, sf_small):
    """Columns named like those that stages compute come back with the values they had."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("doc_id % 20 = 0")
    names = ["score", "evidence", "lang_pred", "rejected", "n_words", "n_hit", "spans", "items"]
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_small)
        rows = out.select("doc_id", *names).collect()
        assert out.columns == docs.columns and rows
        assert all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
