"""The learned jobs over activities: what they learn from, and how their work is dealt."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from docframe.operators.similar import similar_texts
from docframe.session import Workspace, spread


def test_rows_are_spread_by_number_and_size(spark):
    rows = spark.range(0, 1000, 1, 1)
    parts = spread(rows, most=50).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 20 and max(r["count"] for r in parts) <= 60
    assert spread(rows, "id", size=F.lit(10), most=100).rdd.getNumPartitions() == 100
    assert spread(rows).rdd.getNumPartitions() == 1


def test_all_similar_texts_are_found(spark):
    # Made-up names and lists of them, some with a letter changed, left out or added.
    luck = random.Random(3)
    names = [" ".join("".join(luck.choice(["ka", "mi", "tor", "vel", "su"]) for _ in range(3)) for _ in range(2)) for _ in range(30)]
    texts = {*names, "a", "b", "ab", *(", ".join(luck.choices(names, k=luck.choice([2, 3, 5]))) for _ in range(120))}
    for text in sorted(texts):
        for _ in range(luck.choice([1, 2, 3])):
            at = luck.randrange(max(len(text), 1))
            text = text[:at] + luck.choice(["", "x", text[at : at + 1] + "y"]) + text[at + 1 :]
        texts.add(text)
    df = spark.createDataFrame([(t,) for t in sorted(texts)], "t string")
    with Workspace(spark, "similar") as kept:
        found = similar_texts(df.withColumn("key", F.col("t")), "key", "t", 0.1, 0.6, kept).collect()

    def runs(text):
        return {f"  {text}  "[i : i + 3] for i in range(len(text) + 2)}

    pairs = df.alias("a").join(df.alias("b"), F.expr("a.t < b.t and levenshtein(a.t, b.t) <= greatest(1, floor(greatest(length(a.t), length(b.t)) * 0.1D))"))
    expected = {
        (a, b) for a, b in pairs.collect() if a and a.count(" ") == b.count(" ") and 1 - len(runs(a) & runs(b)) / len(runs(a) | runs(b)) < 0.6
    }
    assert len(expected) > 100 and sorted(map(tuple, found)) == sorted(expected)
