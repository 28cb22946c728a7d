"""From raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before kept; ``data_dir``
holds the labels and the benchmark items. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.decontamination import remove_contamination
from docframe.llm.language import identify_language, language_samples
from docframe.llm.near_duplicates import drop_near_duplicates
from docframe.llm.segmentation import sample_segmentations
from docframe.llm.toxicity import labelled_examples, score_toxicity
from docframe.session import read_table, stored


def _packed(docs: DataFrame) -> DataFrame:
    """The texts beside their whole rows, so that what a stage adds never replaces a document's own column."""
    return docs.select(F.struct("*").alias("_row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    index = labelled_examples(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(_packed(docs), index).where("score < 0.5").select("_row.*")


def drop_unclear_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is clearly in one of the known languages."""
    return identify_language(_packed(docs), language_samples(docs)).where("not rejected").select("_row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return remove_contamination(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and the sampled segmentations of each text: ``piece_ids``, ``log_probs`` and ``inclusions``."""
    return sample_segmentations(docs.select("doc_id", "text"), "doc_id").drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unclear_language),
    ("near duplicates", drop_copies),
    ("decontamination", remove_benchmark),
    ("segmentation", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
