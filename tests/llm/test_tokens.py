"""Encoding by byte pairs and aligned tokens, against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from itertools import accumulate

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docframe.llm.byte_pairs import SPLIT, BytePairs, decode_ids, encode_texts, printed_bytes, read_ranks
from docframe.llm.token_alignment import ByteLevel, Pieces, TokenAligner, align_tokens, count_links, rate_links
from tests.llm.texts import ODD, words

LETTERS = "abcdeéè ü東京かな'st \n\t12345.,!🙂\x85\x1c ́²½"


def mixed(n: int, seed: int, letters: str = LETTERS, most: int = 200) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [(i, "".join(rng.choices(letters, k=rng.randint(1, most)))) for i in range(n)]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, ranks):
    long = [(1, "aab" * 400), (2, "a" * 5000), (3, "東" * 2000), (4, "<|endoftext|> it's  the\n\n end "), (5, "x" + " " * 300 + "y")]
    rows = ODD + long + mixed(600, 1) + mixed(60, 2, "abest", 900) + [(i, words(200, i, "fr")) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("token_ids", F.lit("clash")).withColumn("decoded", F.lit(1))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = decode_ids(encode_texts(df, ranks), ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["token_ids"] == library.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_no_rows_to_encode_and_null_ids(spark, ranks):
    assert encode_texts(spark.createDataFrame([], "text string"), ranks).count() == 0
    lists = spark.createDataFrame([(None,), ([],), ([ranks[b"a"], ranks[b"b"]],)], "token_ids array<int>")
    assert [bytes(r["decoded"]) for r in decode_ids(lists, ranks).collect()] == [b"", b"", b"ab"]


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError):
        BytePairs({b"a": 0})


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(text: str | None, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> tuple[list, list, list]:
    """Ids of both and the groups between bytes where both end, by the libraries and a scan over all ends."""
    if not text:
        return [], [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    spelled = [printed_bytes(first.id_to_token(i)) for i in a], [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if any(b"".join(s) != f" {text}".encode() for s in spelled):
        return [], [], []
    ends = [list(accumulate(map(len, s))) for s in spelled]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[i:x], b[j:y]))
        i, j = x, y
    return a, b, groups


def test_alignment_equals_a_plain_scan(spark, files):
    rows = [r for r in ODD if r[0] != 906] + mixed(300, 3) + [(1, "two ▁ marks"), (2, "<|endoftext|> <s> x"), (3, "  lead"), (4, "é" * 60), (5, " ")] + [(i, words(80, i % 12)) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("links", F.lit("clash")).withColumn("groups", F.lit(0))
    aligner = TokenAligner(ByteLevel(files[0]), Pieces(files[1]))
    aligned = align_tokens(df, aligner).cache()
    got = rate_links(aligned, aligner, count_links(aligned, aligner)).collect()

    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    plain = {t: plain_alignment(t, first, second) for _, t in rows}
    counts: dict[tuple[int, int], int] = {}
    for _, t in rows:
        for a, b in plain[t][2]:
            counts[a[-1], b[-1]] = counts.get((a[-1], b[-1]), 0) + 1
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert len(got) == len(rows) and plain["two ▁ marks"] == ([], [], [])
    for r in got:
        a, b, groups = plain[r["text"]]
        held = [(counts[x[-1], y[-1]], most[y[-1]]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"]) == (len(a), len(b), len(groups), text)
        assert (r["n_best"], r["count_sum"]) == (sum(n == m for n, m in held), sum(n for n, _ in held))


def test_no_rows_to_align(spark, files):
    aligner = TokenAligner(ByteLevel(files[0]), Pieces(files[1]))
    aligned = align_tokens(spark.createDataFrame([], "text string"), aligner)
    assert rate_links(aligned, aligner, count_links(aligned, aligner)).count() == 0
