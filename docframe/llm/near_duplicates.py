"""Near-duplicate documents: MinHash bands for candidates, odd sketches to sift them, full sets to confirm.

No pair of a large group is formed for its own sake. Copies with equal shingle sets are folded
into one first. In each band bucket every member is compared with one centre, and only where the
links found leave a bucket in several components are the members outside its largest component
compared with the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.batches import release_memory, with_columns
from docframe.llm.words import Piece, mix, pieces
from docframe.operators.graph import connected_components
from docframe.session import read_table, stored

#: 40 bands of 5 values: a pair at similarity 0.75 shares no band once in 50,000 times.
BANDS, BAND_ROWS = 40, 5
#: Bits of an odd sketch, and the largest set that it takes whole.
SKETCH_BITS, SKETCH_ROOM = 1024, 512
_SEEDS = np.random.default_rng(20).integers(0, 1 << 32, (2, BANDS * BAND_ROWS), np.uint64).astype(np.uint32)


def shingles(p: Piece, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and where each text's begin; fewer words make one run."""
    n = np.diff(p.first)
    made = np.where(n >= width, n - width + 1, (n > 0).astype(n.dtype))
    first = np.concatenate([[0], np.cumsum(made)])
    start = np.repeat(p.first[:-1] - first[:-1], made) + np.arange(first[-1])
    length = np.repeat(np.minimum(n, width), made)
    code = length.astype(np.uint64)
    for j in range(width):
        more = j < length
        code = np.where(more, code * np.uint64(0x9E3779B97F4A7C15) + p.hash[np.minimum(start + j, len(p.hash) - 1)], code) if len(code) else code
    return mix(code), first


def distinct_shingles(p: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingles in order, as 48-bit hashes, and where each set begins."""
    code, first = shingles(p)
    owner = np.repeat(np.arange(p.texts, dtype=np.uint64), np.diff(first)) << np.uint64(48)
    found = np.sort(owner | (code >> np.uint64(16)))
    found = found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
    begin = np.searchsorted(found, np.arange(p.texts + 1, dtype=np.uint64) << np.uint64(48))
    return found & np.uint64((1 << 48) - 1), begin


def _signatures(column: pa.Array):
    """Set size, two set digests, band keys, and odd sketches of each text.

    An odd sketch has the parities of a MinHash sample: of the shingles whose hashes are small
    enough to leave at most about ``SKETCH_ROOM``, so short texts are taken whole. ``level`` says how often the
    limit was halved; a second sketch is one level up, for texts that meet slightly longer ones.
    """
    sizes, digests, levels, keys, sketches = [], [], [], [], []
    for p in pieces(column):
        sets, begin = distinct_shingles(p)
        size = np.diff(begin)
        some = np.flatnonzero(size)
        low = np.zeros((BANDS * BAND_ROWS, len(some)), np.uint32)
        short = mix(sets).astype(np.uint32)
        digest = np.zeros((p.texts, 2), np.uint64)
        key, odd = np.zeros((BANDS, len(some)), np.uint64), np.zeros((len(some), 2, SKETCH_BITS // 64), np.uint64)
        level = np.ceil(np.log2(np.maximum(size, SKETCH_ROOM) / SKETCH_ROOM)).astype(np.uint64)
        if len(some):
            for k, (a, b) in enumerate(_SEEDS.T):
                low[k] = np.minimum.reduceat(short * (a | np.uint32(1)) + b, begin[some])
            for j in (0, 1):
                digest[some, j] = np.add.reduceat(mix(sets + np.uint64(j << 50)), begin[some])
            for r in range(BAND_ROWS):
                key = mix(key * np.uint64(31) + low[r::BAND_ROWS])
            key += np.arange(BANDS, dtype=np.uint64)[:, None]
            drawn, owner = mix(sets + np.uint64(3)), np.repeat(np.arange(len(some)), size[some])
            for up in (0, 1):
                small = np.flatnonzero(drawn & ((np.uint64(1) << (level[some][owner] + np.uint64(up))) - np.uint64(1)) == 0)
                place = (drawn[small] >> np.uint64(32)) % np.uint64(SKETCH_BITS)
                np.bitwise_xor.at(odd, (owner[small], up, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
        sizes.append(size.astype(np.int64)), digests.append(digest.view(np.int64)), levels.append(level.astype(np.int32))
        for made, width, all_made in ((mix(key).T, BANDS, keys), (odd, SKETCH_BITS // 32, sketches)):
            ends = np.concatenate([[0], np.cumsum(size > 0) * width]).astype(np.int32)
            all_made.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(made).view(np.int64).ravel())))
    digest = np.concatenate(digests)
    return np.concatenate(sizes), digest[:, 0], digest[:, 1], np.concatenate(levels), pa.concat_arrays(keys), pa.concat_arrays(sketches)


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int = 75, broadcast_rows: int = 500_000, hub_rows: int = 1000) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough.

    The text of ``a`` meets those of all its partners in one sorted run, where only its set is held;
    every ``hub_rows`` partners or so make a run of their own. ``docs`` has ``id`` and ``text``.
    """
    runs = pairs.groupBy("a").agg(F.ceil(F.count("*") / hub_rows).cast("int").alias("runs"))
    hubs = runs.select(F.col("a").alias("id"), "a", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)).alias("run"), F.lit(0).alias("partner"))
    partners = pairs.join(runs, "a").select(F.col("b").alias("id"), "a", F.pmod(F.xxhash64("b"), "runs").cast("int").alias("run"), F.lit(1).alias("partner"))
    wanted = stored(hubs.unionByName(partners), "pair-texts")
    small = wanted.count() <= broadcast_rows
    texts = docs.join(F.broadcast(wanted) if small else wanted, "id")
    lined_up = texts.repartition("a", "run").sortWithinPartitions("a", "run", "partner", "id")

    def run(batches):
        hub, own = None, []
        for batch in batches:
            ids, hubs_, runs_, partner = (batch[c].to_pylist() for c in ("id", "a", "run", "partner"))
            a, b = [], []
            for p in pieces(batch["text"]):
                sets, begin = distinct_shingles(p)
                for i in range(p.texts):
                    row, found = p.row + i, sets[begin[i] : begin[i + 1]]
                    if (hubs_[row], runs_[row]) != hub:
                        hub, own = (hubs_[row], runs_[row]), []
                    if not partner[row]:
                        own.append(found.copy())
                        continue
                    for x in own:
                        both = len(np.intersect1d(x, found, assume_unique=True))
                        if 100 * both >= percent * (len(x) + len(found) - both) > 0:
                            a.append(hubs_[row]), b.append(ids[row])
                            break
            yield pa.RecordBatch.from_arrays([pa.array(a, batch["a"].type), pa.array(b, batch["id"].type)], ["a", "b"])
        release_memory()

    kind = docs.schema["id"].dataType.simpleString()
    return lined_up.select("id", "a", "run", "partner", "text").mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents are near copies of which: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Words are runs of non-blank characters, A-Z in lower case. A document's set holds its distinct
    runs of five words, or all its words if there are fewer. Documents are linked if their sets
    share at least 75 of 100 members of their union, and ``component_id`` is the smallest id that
    links lead to; ``kept`` marks that document. Null, empty and blank texts have no set and are
    linked with nothing. Rows that repeat an id are one document for links, and each comes back.
    Rows with a null id are compared with nothing and kept.
    """
    docs = df.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    signed = stored(with_columns(docs, ["text"], "n long, set1 long, set2 long, level int, keys array<long>, sketch array<long>", lambda: _signatures).drop("text"), "signatures")
    real = signed.where("n > 0 and id is not null")
    firsts = real.groupBy("set1", "set2", "n").agg(F.min("id").alias("first"))
    members = stored(real.select("id", "set1", "set2", "n").join(firsts, ["set1", "set2", "n"]).select("id", "first"), "members")

    ones = signed.join(members.where("id = first").select("id").distinct(), "id", "left_semi")
    banded = ones.select("id", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(banded.join(shared, "key"), "buckets")
    liked = buckets.groupBy("id").agg(F.sum("size").alias("liked"))
    centres = buckets.join(liked, "id").groupBy("key").agg(F.max_by("id", F.struct("liked", "id")).alias("centre"))
    stars = buckets.join(centres, "key").where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    stars = stored(stars, "star-pairs")
    links = stored(confirmed(stars, docs), "links")

    nodes = stored(members.select(F.col("first").alias("id")).distinct().join(buckets.select("id").distinct(), "id", "left_semi"), "nodes")
    labels = connected_components(nodes, _both_ways(links))
    placed = buckets.select("id", "key").join(labels, "id")
    parts = placed.groupBy("key", "label").agg(F.count("*").alias("rows"))
    split = parts.groupBy("key").agg(F.max_by("label", F.struct("rows", "label")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    open_ = placed.join(split, "key").join(ones.select("id", "n", "level", "sketch"), "id")
    open_ = stored(open_.select("key", "id", "label", "main", "n", "level", "sketch"), "open-buckets")
    x, y = open_.where("label != main").alias("x"), open_.alias("y")
    level = F.greatest("x.level", "y.level")
    words = range(SKETCH_BITS // 64)
    own, other = ([F.get(f"{t}.sketch", (level - F.col(f"{t}.level")) * len(words) + i) for i in words] for t in "xy")
    apart = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(own, other)), F.lit(0))
    # At similarity 0.75 a seventh of both sizes differs, and odd bits never count more than that.
    most = (F.col("x.n") + F.col("y.n")) / 7 / F.pow(F.lit(2.0), level)
    most += F.when(level > 0, 5 * F.sqrt(most)).otherwise(0)
    once = (F.col("y.label") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    near_size = (100 * F.col("x.n") >= 75 * F.col("y.n")) & (100 * F.col("y.n") >= 75 * F.col("x.n"))
    same = F.col("x.key") == F.col("y.key")
    rest = x.join(y, same & (F.col("x.label") != F.col("y.label")) & once & near_size & (apart <= most))
    rest = rest.select(F.col("y.id").alias("a"), F.col("x.id").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
    more = stored(confirmed(stored(rest, "other-pairs"), docs), "links")

    if more.limit(1).count():
        labels = connected_components(nodes, _both_ways(links.unionByName(more)))
    ids = members.join(labels.select(F.col("id").alias("first"), "label"), "first", "left")
    ids = ids.groupBy("id").agg(F.min(F.coalesce("label", "first")).alias("label"))
    out = signed.select("id", "n").join(ids, "id", "left")
    component = F.coalesce("label", "id")
    return out.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    return stored(links.select(F.explode(ends).alias("e")).select("e.*").distinct(), "link-ends")


def drop_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one document of each group of near copies: that with the smallest id."""
    gone = stored(near_duplicates(df, doc_id, text).where("not kept").select(F.col(doc_id).alias("_gone")).distinct(), "dropped")
    return df.join(gone, df[doc_id] == gone["_gone"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size, component and whether to keep it, for every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
