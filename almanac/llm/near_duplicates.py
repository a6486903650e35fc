"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.frames import documents, temporary_tables, written

SHINGLE = 5
SIMILARITY = 75
# A signature has 8 chunks of 4 symbols. The index takes 15 bits of each symbol, distances take 4.
CHUNKS, SYMBOLS, LANE, NIBBLE = 8, 4, 15, 4
# With at most 15 different symbols, some chunk has at most one: 8 chunks with two each would make 16. Pairs with a few
# more usually share a key too. Similar texts reach 20 or so, and only the full sets decide about them.
DISTANCE = 20
MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 63, CHUNKS * SYMBOLS, np.uint64) | np.uint64(1)
ODD = np.uint64(0x9E3779B97F4A7C15)
MEMORY = 500_000
BROADCAST_IDS = 1_000_000
SKETCH = "struct<n: bigint, print: binary, chunks: array<bigint>, low: bigint, high: bigint>"


class Shingles:
    """Hashes of the distinct five-word shingles of texts."""

    def __init__(self) -> None:
        import xxhash

        self.digest, self.words = xxhash.xxh3_64_intdigest, {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes; a text of fewer words is one shingle, one without words none."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(self.words) > MEMORY:
            self.words.clear()
        known = self.words
        hashes = np.array([known.get(w) or known.setdefault(w, self.digest(w) | 1) for w in words], np.uint64)
        count = max(1, len(words) - SHINGLE + 1)
        mixed = np.zeros(count, np.uint64)
        for at in range(min(SHINGLE, len(words))):
            mixed = (mixed ^ hashes[at : at + count]) * ODD
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def signature(shingles: np.ndarray) -> tuple[list[int], int, int]:
    """The 32 MinHash values: 15 bits of each, four to a long, then 4 bits of each, sixteen to a long."""
    lowest = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (MULTIPLIERS[:, None] * shingles[start : start + 4096]).min(axis=1))
    symbols = (lowest * ODD >> np.uint64(64 - LANE)).astype(np.int64)
    chunks = (symbols.reshape(CHUNKS, SYMBOLS) << np.arange(SYMBOLS) * LANE).sum(axis=1)
    low, high = ((symbols & 15).reshape(2, 16) << np.arange(16) * NIBBLE).sum(axis=1).tolist()
    return chunks.tolist(), low, high


def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    import xxhash

    shingles = Shingles()
    for texts in batches:
        rows = []
        for text in texts:
            found = shingles(text.as_py())
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), *signature(found)) if len(found) else (0, *[None] * 4))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64())
        yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n", "print", "chunks", "low", "high"])


def _shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    shingles = Shingles()
    for texts in batches:
        yield pa.array([shingles(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))


def _keys(chunks: Column) -> Column:
    """For each chunk and each symbol left out of it, the chunk's number, that symbol's and the others."""
    full = (1 << LANE * SYMBOLS) - 1
    found = []
    for chunk in range(CHUNKS):
        for left_out in range(SYMBOLS):
            others = full ^ ((1 << LANE) - 1 << LANE * left_out)
            found.append(F.struct(F.lit(chunk * SYMBOLS + left_out).alias("part"), chunks[chunk].bitwiseAND(F.lit(others)).alias("symbols")))
    return F.array(*found)


def _distance(low_a: Column, high_a: Column, low_b: Column, high_b: Column) -> Column:
    """How many symbols of two signatures differ in their 4 bits: at most as many as differ at all."""
    ones = F.lit(sum(1 << NIBBLE * i for i in range(16)))

    def differ(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        any_bit = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseOR(F.shiftrightunsigned(x, 3))
        return F.bit_count(any_bit.bitwiseAND(ones))

    return differ(low_a, low_b) + differ(high_a, high_b)


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` for a join that deals out both sides by key.

    Spark would send many of these tables whole to every worker, as they are
    small in files. Unpacked on the driver, one after the other, they outgrow it.
    """
    return df.hint("merge")


def components(links: DataFrame) -> DataFrame:
    """The smallest ``node`` reachable from each linked node, as ``root``.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Each step is a grouping and a join, and its result is written.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        edges = both.join(_dealt(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(_dealt(least), "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(smaller.union(least).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the texts whose ``id`` is ``wanted``, written.

    A list of ids of at most ``BROADCAST_IDS`` is sent to the texts; with a
    longer one the texts are shuffled.
    """
    wanted = written(wanted, "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = rows.join(wanted, "id", "left_semi")
    return written(texts.select("id", F.arrow_udf(_shingles, "array<bigint>")(F.col("row.text").cast("string")).alias("shingles")), "shingles")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - both
    return pairs.join(_dealt(side("a")), "a").join(_dealt(side("b")), "b").where(100 * both >= SIMILARITY * either).select("a", "b")


def _rarest(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each set, one of which any two similar sets share, written.

    Sets of n shingles that are similar enough share at least 75 % of n, so
    among any n - 75 % of n + 1 shingles of one, in an order common to all,
    one lies among those of the other. ``at`` is a shingle's place in that
    order, and ``typical`` how many sets hold a shingle of this one on average.
    """
    single = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    ranked = single.join(_dealt(common), "shingle").groupBy("id", "n").agg(F.avg("times").alias("typical"), F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("x"))
    rare = F.slice("x", F.lit(1), (F.col("n") - F.ceil(F.col("n") * SIMILARITY / 100) + 1).cast("int"))
    heads = ranked.select("id", "n", "typical", F.posexplode(rare).alias("at", "x")).where("x.times > 1")
    return written(heads.select("id", "n", "typical", "at", "x.shingle"), "rarest")


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the ``root`` of each ``id``, which is the id itself where nothing is linked to it."""
    return rows.join(_dealt(roots.withColumnRenamed("node", "id")), "id", "left").withColumn("root", F.coalesce("root", "id"))


def _typical(heads: DataFrame) -> DataFrame:
    """Each set with the most typical one of another group that shares a rare shingle with it: one pair per row at most."""
    centers = heads.groupBy("shingle").agg(F.max_by(F.struct("id", "root"), F.struct("typical", "id")).alias("center"))
    found = heads.join(_dealt(centers), "shingle").where(F.col("root") != F.col("center.root"))
    return found.select(F.least("id", "center.id").alias("a"), F.greatest("id", "center.id").alias("b")).distinct()


def _sharing(heads: DataFrame) -> DataFrame:
    """Pairs in different groups that share one of their rarest shingles.

    The first that two sets share leaves each as many to share as follow it,
    which must be enough.
    """
    side = lambda of: heads.select("shingle", *[F.col(c).alias(f"{c}_{of}") for c in ("id", "root", "n", "at")])
    most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    sized = (100 + SIMILARITY) * most >= SIMILARITY * (F.col("n_a") + F.col("n_b"))
    found = side("a").join(_dealt(side("b")), "shingle").where((F.col("id_a") < F.col("id_b")) & (F.col("root_a") != F.col("root_b")) & sized)
    return found.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def group(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The group of near copies of each document: ``row``, ``n_shingles``, ``component_id`` and ``first``.

    ``row`` holds the ``carried`` columns and ``text``. Two documents are linked when their
    sets of five-word shingles (ASCII letters in lower case) have a Jaccard
    similarity of at least 0.75; groups are what links connect.
    ``component_id`` is the smallest ``doc_id`` of the group and ``first``
    marks one row of it that has it. A text without words is a group of its
    own. Missing ids come after all others.

    1. One pass makes each text's signature. Texts with equal sets form one
       node, so exact copies cost nothing from here on.
    2. Nodes meet under the keys of a multi-index: three equal symbols of a
       chunk of four. Each pair of signatures with at most 15 different
       symbols shares one.
    3. Under each key, every node is compared with one other. A node meets few
       different ones, as the keys choose by one of four fixed orders. That
       joins large groups without forming their pairs.
    4. A node may still be within ``DISTANCE`` of one in another group. Such
       nodes are found without listing their pairs. To be similar enough two
       of them must share one of their rarest shingles, as many as may be
       missing from the other set and one more. Under each such shingle every
       node is first compared with the most typical one, which joins most of
       what belongs together; pairs still in different groups come last.

    Comparisons first take the signatures' distance, then the full sets.
    Of texts with a similarity of exactly 0.75, about one pair in 40,000
    shares no key and is not compared; more similar ones are missed less.
    An empty table gives no rows, and a very long text is one set like others.
    """
    columns = [F.col(f"`{c}`") for c in dict.fromkeys([*carried, "text"])]
    identity = (F.monotonically_increasing_id().alias("id"), F.struct(*columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    text = F.col("text").cast("string")
    rows = written(docs.select(*identity, F.arrow_udf(_sketch, SKETCH)(text).alias("sketch")), "sketches")
    with temporary_tables(docs.sparkSession):
        found = written(_groups(rows), "groups", keep=True)
    worded = rows.where("sketch.n > 0").select("id", "row", F.col("sketch.n").alias("n_shingles"), F.col("sketch.print").alias("print"))
    result = worded.join(_dealt(found), "print").select("row", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("id") == F.col("first.id")).alias("first"))
    empty = rows.where("sketch.n = 0").select("row", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(True).alias("first"))
    return result.unionByName(empty)


def _groups(rows: DataFrame) -> DataFrame:
    """The first row (``first``) of the group of each different set (``print``)."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "id")).alias("first")
    signature_ = F.any_value(F.struct("sketch.chunks", "sketch.low", "sketch.high")).alias("s")
    nodes = rows.where("sketch.n > 0").groupBy("sketch.print").agg(F.min("id").alias("node"), first, signature_)
    nodes = written(nodes.select("print", "node", "first", "s.*"), "nodes")

    keyed = nodes.select("node", "low", "high", F.explode(_keys(F.col("chunks"))).alias("key")).select("node", "low", "high", "key.*")
    key = ["part", "symbols"]
    center = F.min_by(F.struct("node", "low", "high"), F.xxhash64("node", F.col("part") % SYMBOLS)).alias("center")
    shared = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), center).where("n > 1").drop("n")
    members = written(keyed.join(_dealt(shared), key), "members")
    near = _distance(F.col("low"), F.col("high"), F.col("center.low"), F.col("center.high")) <= DISTANCE
    ends = members.where(F.col("node") != F.col("center.node")).where(near)
    pairs = written(ends.select(F.least("node", "center.node").alias("a"), F.greatest("node", "center.node").alias("b")).distinct(), "pairs")
    joined = components(_similar(pairs, _sets(rows, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())))

    grouped = members.drop("center").join(_dealt(joined), "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = grouped.groupBy(*key, "root").agg(F.count(F.lit(1)).alias("n"))
    split = parts.groupBy(*key).agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    open_ = written(grouped.join(_dealt(split.drop("parts")), key), "open-keys")
    side = lambda of: open_.select(*key, *[F.col(c).alias(f"{c}_{of}") for c in ("node", "root", "low", "high", "largest")])
    close = _distance(*[F.col(c) for c in ("low_a", "high_a", "low_b", "high_b")]) <= DISTANCE
    apart = (F.col("root_a") != F.col("root_b")) & close
    # Of two groups under a key, one is not its largest: these nodes look at all others, the largest group's only at them.
    a, b = side("a").withColumnsRenamed({k: f"{k}_a" for k in key}), side("b")
    same = (F.col("part_a") == F.col("part")) & (F.col("symbols_a") == F.col("symbols"))
    outside, inside = a.where("root_a <> largest_a"), a.where("root_a = largest_a")
    seen = outside.join(_dealt(b), same & apart, "left_semi").union(inside.join(_dealt(b.where("root_b <> largest_b")), same & apart, "left_semi"))
    sets = _sets(rows, seen.select(F.col("node_a").alias("id")).distinct())
    heads = _rarest(sets)
    linked = lambda more: components(joined.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    joined = linked(_similar(_typical(_rooted(heads, joined)), sets))
    roots = linked(_similar(_sharing(_rooted(heads, joined)), sets))

    placed = nodes.select("print", "node", "first").join(_dealt(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = placed.groupBy("root").agg(F.min("first").alias("first"))
    return placed.drop("first").join(_dealt(firsts), "root").select("print", "first")


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, columns unchanged."""
    return group(docs, docs.columns).where("first").select("row.*")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and whether it stands for the group."""
    found = group(documents(spark, folder), ["doc_id"]).select("row.doc_id", "n_shingles", "component_id")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
