"""Which texts are spelled almost alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.plans.common import shuffle_width
from docframe.session import Workspace

#: Letters of the pieces by which texts meet, and of those that say how much two texts share.
_MEET, _SHARE = 5, 3


def _pieces(text: Column, size: int) -> Column:
    """All runs of ``size`` characters of a text with blanks around it, each once."""
    padded = F.concat(F.lit(" " * (size - 1)), text, F.lit(" " * (size - 1)))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) + size - 1), lambda i: F.substring(padded, i, F.lit(size))))


def _parities(text: Column) -> Column:
    """256 bits, as four numbers, that tell which pairs of letters occur an odd number of times; an edit changes at most four."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    pairs = F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.pmod(F.xxhash64(F.substring(padded, i, F.lit(2))), F.lit(256)).cast("int"))

    def flip(bits: Column, at: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)))
        return F.struct(*[F.when(F.floor(at / 64) == i, bits[f"b{i}"].bitwiseXOR(bit)).otherwise(bits[f"b{i}"]).alias(f"b{i}") for i in range(4)])

    return F.aggregate(pairs, F.struct(*[F.lit(0).cast("long").alias(f"b{i}") for i in range(4)]), flip)


def similar_texts(texts: DataFrame, key: str, text: str, max_edit_share: float, max_jaccard_distance: float, kept: Workspace) -> DataFrame:
    """All pairs of keys whose texts differ by few edits: ``src`` and ``dst``, the smaller key first.

    Texts are alike when they have the same number of words, an edit distance of at most
    ``max_edit_share`` of the longer one, at least one edit, and a Jaccard distance of their runs of three
    letters below ``max_jaccard_distance``. No such pair is missed: an edit changes at most ``_MEET``
    of a text's runs of ``_MEET`` letters, so two texts that are ``e`` edits apart share one of the
    ``_MEET * e + 1`` rarest of either. Texts meet by these alone, and a name that is part of very many
    texts brings none of them together as long as they also hold rarer ones.
    """
    length = F.length("text")
    # The longest text that can be alike sets how many edits are allowed.
    longest = F.greatest(length + 1, length / (1 - max_edit_share))
    known = texts.where(F.length(text) > 0).select(F.monotonically_increasing_id().alias("id"), F.col(key).alias("key"), F.col(text).alias("text"), _parities(F.col(text)).alias("bits"))
    known = kept.store(known)
    pieces = kept.store(known.select("id", F.explode(F.transform(_pieces(F.col("text"), _MEET), lambda p: F.xxhash64(p))).alias("piece")))
    seen = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A piece of one text alone is among its rarest but brings it to no other.
    alone = F.size(_pieces(F.col("text"), _MEET))
    ranked = pieces.join(seen, "piece").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("rarest"))
    most = F.greatest(F.lit(1), F.floor(longest * max_edit_share + 1e-9)) * _MEET + 1
    met = known.join(ranked, "id").withColumn("most", (most - alone + F.size("rarest")).cast("int")).where("most > 0")
    facts = ["id", length.alias("length"), F.size(F.split("text", " ")).alias("words"), "bits.*"]
    met = kept.store(met.select(*facts, F.explode(F.slice("rarest", F.lit(1), F.col("most"))["piece"]).alias("piece")))

    # Few bytes meet in many pairs here, so the number of tasks is set and not left to the size of the rows.
    met = met.repartition(shuffle_width(texts.sparkSession), "piece", "words")
    a, b = met.alias("a"), met.alias("b")
    edits = F.greatest(F.lit(1), F.floor(F.greatest("a.length", "b.length") * F.lit(max_edit_share)))
    changed = sum((F.bit_count(F.col(f"a.b{i}").bitwiseXOR(F.col(f"b.b{i}"))) for i in range(4)), F.lit(0))
    close = (F.abs(F.col("a.length") - F.col("b.length")) <= edits) & (changed <= 4 * edits)
    same = (F.col("a.piece") == F.col("b.piece")) & (F.col("a.words") == F.col("b.words")) & (F.col("a.id") < F.col("b.id"))
    pairs = a.join(b, same & close).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()

    for side in "ab":
        pairs = pairs.join(known.select(F.col("id").alias(side), F.struct("key", "text").alias(f"_{side}")), side)
    one, other = F.col("_a.text"), F.col("_b.text")
    allowed = F.greatest(F.lit(1), F.floor(F.greatest(F.length(one), F.length(other)) * F.lit(max_edit_share)))
    shared, all_pieces = (F.size(f(_pieces(one, _SHARE), _pieces(other, _SHARE))) for f in (F.array_intersect, F.array_union))
    alike = pairs.where(F.levenshtein(one, other) <= allowed).where(1 - shared / all_pieces < max_jaccard_distance)
    return alike.select(F.least("_a.key", "_b.key").alias("src"), F.greatest("_a.key", "_b.key").alias("dst"))
