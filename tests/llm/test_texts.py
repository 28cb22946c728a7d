"""Page texts, segmentations and shards: known pages, exact round trips, exact sizes."""

from __future__ import annotations

from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from docframe.llm.pages import extract_main_text
from docframe.llm.segmentation import decode_pieces, default_model, document_segmentations, sample_segmentations
from docframe.llm.sharding import communication_matrix, document_shards, shuffle_into_shards
from tests.llm.texts import ODD, words


def page(body: str) -> str:
    """A made-up page with the parts that sites put around an article."""
    return f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article>{body}</article><section class="comments"><p>First!</p></section><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(i, "http://a.example/x", page(f"<h1>Title {i}</h1><p>{words(40, i)} &amp;\n more<p>End <b>b</b>old")) for i in range(8)]
    odd = [(20, None, None), (21, "http://b.example", ""), (22, "http://b.example", "plain text"), (23, "x", "<p>open <i>tags"), (24, "http://a.example/y", "<div>" * 3000 + "deep")]
    df = spark.createDataFrame(rows + odd, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert all(got[i] == f"Title {i} {words(40, i)} & more End bold" for i in range(8))
    assert [got[i] for i in (20, 21, 22, 23, 24)] == ["", "", "plain text", "open tags", "deep"]


def test_copied_articles_and_shared_subheadings_are_not_template(spark):
    """Made-up pages: on one host most are copies of one article, on the other all share a subheading."""
    copied = [(i, "http://a.example/x", page(f"<h1>Copy</h1><p>{words(40, 1)}</p>")) for i in range(6)]
    other = [(9, "http://a.example/y", page(f"<h1>Other</h1><p>{words(40, 2)}</p><ul><li>{words(30, 3)}</li></ul>"))]
    shared = [(20 + i, "http://b.example/x", page(f"<h1>Title {i}</h1><p>{words(30, i)}</p><h2>Background</h2><p>{words(30, 50 + i)}</p>")) for i in range(8)]
    df = spark.createDataFrame(copied + other + shared, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert all(got[i] == f"Copy {words(40, 1)}" for i in range(6))
    assert got[9] == f"Other {words(40, 2)} {words(30, 3)}"
    assert all(got[20 + i] == f"Title {i} {words(30, i)} Background {words(30, 50 + i)}" for i in range(8))


def test_segmentations_decode_to_the_text(spark):
    rows = [(i, words(30, i)) for i in range(20)] + [r for r in ODD if r[0] != 906]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = sample_segmentations(df, "doc_id", count=3)
    one = drawn.select("text", F.explode("piece_ids").alias("ids"))
    assert decode_pieces(one, "ids").where("coalesce(text, '') != decoded").count() == 0
    again = {r["doc_id"]: r["piece_ids"] for r in sample_segmentations(df.repartition(5), "doc_id", count=3).collect()}
    for r in drawn.collect():
        assert len(set(map(tuple, r["piece_ids"]))) == len(r["piece_ids"]) >= 1 and again[r["doc_id"]] == r["piece_ids"]
        assert all(0 < x <= 1 for x in r["inclusions"]) and all(x <= 1e-6 for x in r["log_probs"])


def test_first_samples_follow_their_probabilities(spark):
    drawn = sample_segmentations(spark.range(4000).withColumn("text", F.lit("the")), "id", count=1)
    found = drawn.select(F.col("piece_ids")[0].alias("ids"), F.exp(F.col("log_probs")[0]).alias("p")).groupBy("ids").agg(F.count("*").alias("n"), F.first("p").alias("p")).collect()
    assert all(abs(r["n"] / 4000 - r["p"]) < 0.03 for r in found)
    known = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert {known.decode(r["ids"]) for r in found} == {"the"}


def test_samples_have_the_probabilities_of_all_ways_listed(spark):
    """Every way to cut a short text is listed; drawn ways are among them, with their share of the whole weight."""
    known, text = sentencepiece.SentencePieceProcessor(model_file=default_model()), "▁others"
    rank = {known.id_to_piece(i): (i, -known.get_score(i) if known.get_score(i) > -1e8 else 0) for i in range(known.get_piece_size()) if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i))}

    def ways(rest: str):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in rank:
                i, r = rank[rest[:k]]
                yield from (((i, *more), w / (max(r, 0) + 10) ** 2) for more, w in ways(rest[k:]))

    weight = dict(ways(text))
    drawn = sample_segmentations(spark.range(50).withColumn("text", F.lit("others")), "id", count=4).collect()
    for r in drawn:
        for ids, logp in zip(r["piece_ids"], r["log_probs"]):
            assert abs(np.exp(logp) / (weight[tuple(ids)] / sum(weight.values())) - 1) < 1e-3


def test_decoding_equals_that_of_the_model(spark):
    known, rng = sentencepiece.SentencePieceProcessor(model_file=default_model()), np.random.default_rng(4)
    lists = [[int(i) for i in rng.integers(0, known.get_piece_size(), 8)] for _ in range(200)] + [[]]
    rows = spark.createDataFrame([(x,) for x in lists] + [(None,)], "ids array<int>")
    assert all(r["decoded"] == (None if r["ids"] is None else known.decode(r["ids"])) for r in decode_pieces(rows, "ids").collect())


def test_every_document_is_restored(spark, sf_small):
    assert document_segmentations(spark, sf_small).where("restored is not true").count() == 0


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    df = spark.createDataFrame([(i % 300, "same") for i in range(1003)] + ODD, "doc_id long, text string").withColumn("slot", F.lit("clash"))
    rows = shuffle_into_shards(df, "doc_id", 7, group_rows=100).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 1003 + len(ODD) and set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert shuffle_into_shards(df.limit(0), "doc_id", 7).count() == 0


def test_communication_matrix_has_the_mean_of_a_uniform_shuffle():
    drawn = [communication_matrix([30, 50, 20], [40, 60], seed) for seed in range(400)]
    assert all((m.sum(1) == [30, 50, 20]).all() and (m.sum(0) == [40, 60]).all() for m in drawn)
    assert np.allclose(np.mean(drawn, 0), [[12, 18], [20, 30], [8, 12]], atol=0.6)


def test_documents_keep_their_sizes_in_shards(spark, sf_small):
    shards = document_shards(spark, sf_small)
    assert shards.select("shard").distinct().count() == 24 and shards.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()


def test_shards_hold_the_whole_documents(spark, sf_small):
    shards, documents = document_shards(spark, sf_small), spark.read.parquet(f"{sf_small}/documents.parquet")
    files = shards.inputFiles()
    assert files and all("/shard=" in f for f in files)
    arrived = spark.read.parquet(*files).select(documents.columns)
    assert arrived.count() == documents.count() and arrived.exceptAll(documents).isEmpty()
    sums = documents.select("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    assert shards.select("doc_id", "text_crc32").exceptAll(sums).isEmpty()


def test_only_inputs_travel_to_the_workers(spark):
    """A column of a type that workers cannot read stays beside what they add."""
    from docframe.llm.batches import with_columns

    rows = spark.range(3000).selectExpr("id", "cast(id as string) text", "make_interval(0, 0, 0, int(id)) span").coalesce(1)
    out = with_columns(rows, ["text", "id"], "size long, TEXT string", lambda: lambda text, n: (n, [t.as_py() + "!" for t in text]))
    assert out.columns == ["id", "span", "size", "TEXT"]
    assert out.where("size = id and TEXT = concat(id, '!') and cast(span as string) = cast(make_interval(0, 0, 0, int(id)) as string)").count() == 3000
