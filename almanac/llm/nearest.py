"""Exact nearest vectors by inner product, with branch and bound over blocks of dimensions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.sources.tables import read_table

# Vectors and queries that meet in one task at most, about.
VECTOR_BLOCK, QUERY_BLOCK = 8_192, 4_096
DIMENSIONS = 16
# Sums below this are exact as doubles.
EXACT = 2.0**53
# The range of scores.
LEAST, MOST = -(2**63), 2**63 - 1


def whole_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as Python integers, exact at any size."""
    whole = [int(x) for x in query]
    return np.array([sum(a * int(b) for a, b in zip(whole, v, strict=True)) for v in vectors], dtype=object)


def top(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the positions and scores of its ``k`` best vectors; ties go to the smaller id.

    The vectors lie dimension by dimension. After each block of dimensions a
    score lies within the norms of what remains (Cauchy-Schwarz) of its
    partial sum. Vectors that can't reach the k-th best lower bound are
    dropped before the next block. Where components are too large for exact
    sums of doubles, the bounds also cover rounding, and the vectors left at
    the end are scored in whole numbers.
    """
    n, width = vectors.shape
    largest = np.abs(vectors).max(axis=1, initial=0)
    columns = np.ascontiguousarray(vectors.T)
    cuts = list(range(0, width, DIMENSIONS))
    rest = lambda x: [np.sqrt((x[:, cut + DIMENSIONS :] ** 2).sum(axis=1)) for cut in cuts]
    masses, query_masses = rest(vectors), rest(queries)
    norms = np.sqrt((vectors**2).sum(axis=1))
    found = []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(rows != own[q])
        sums = np.zeros(len(alive))
        reach = np.abs(query).max(initial=0) * width
        exact = reach * largest.max(initial=0) < EXACT
        # Each of the additions and products rounds by 2^-53 of the norms' product at most.
        rounding = np.zeros(n) if exact else norms * (np.sqrt((query**2).sum()) * (width + 2) * 2.0**-52)
        for cut, mass, query_mass in zip(cuts, masses, query_masses, strict=True):
            block = columns[cut : cut + DIMENSIONS]
            sums = sums + query[cut : cut + DIMENSIONS] @ (block[:, alive] if len(alive) < n else block)
            if len(alive) > k:
                slack = mass[alive] * (query_mass[q] * (1 + 1e-9)) + (0.5 if query_mass[q] else 0) + rounding[alive]
                least = np.partition(sums - slack, len(alive) - k)[len(alive) - k]
                stays = sums + slack >= least
                alive, sums = alive[stays], sums[stays]
        if not exact:
            sums = whole_scores(query, vectors[alive])
        best = np.lexsort((ids[alive], -sums))[:k] if exact else np.array(sorted(range(len(alive)), key=lambda i: (-sums[i], ids[alive[i]]))[:k], int)
        found.append((alive[best], sums[best]))
    return found


def nearest(vectors: DataFrame, k: int = 5, scale: int = 256, every: int = 50) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components become ``floor(scale * x)``. Queries are the rows whose
    ``vec_id`` is divisible by ``every``, candidates all other rows, copies
    of the query's row included; vectors of another length don't compare.
    Rows without an id or vector, or with a missing or non-finite component,
    take no part; an empty table gives no rows. Components and scores beyond
    the range of a long become its ends.

    Vectors and queries are dealt into blocks by hash, and each pair of blocks
    is one group, so every group is bounded and none depends on a frequent
    vector. Each gives ``k`` rows per query, which are then merged.
    """
    parts = F.col("embedding").cast("array<double>")
    whole = F.transform(parts, lambda x: F.floor(x * scale).cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and embedding is not null").where(usable)
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("vec_id") % every == 0).alias("queries")).first()
    blocks, query_blocks = (max(1, -(-n // block)) for n, block in ((sizes["n"], VECTOR_BLOCK), (sizes["queries"], QUERY_BLOCK)))

    dealt = rows.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))
    block, query_block = F.pmod(F.xxhash64("row"), F.lit(blocks)), F.pmod(F.xxhash64("row", F.lit("query")), F.lit(query_blocks))
    cell = lambda a, b, role: F.struct(a.cast("long").alias("block"), b.cast("long").alias("query_block"), F.lit(role).alias("query"))
    each = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    roles = F.transform(each(query_blocks), lambda b: cell(block, b, False))
    asked = F.when(F.col("vec_id") % every == 0, F.transform(each(blocks), lambda b: cell(b, query_block, True)))
    cells = dealt.select("row", "vec_id", "x", F.explode(F.concat(roles, F.coalesce(asked, F.array().cast(asked_type())))).alias("cell"))

    def search(table: pa.Table) -> pa.Table:
        row, ids = table["row"].to_numpy(), table["vec_id"].to_numpy()
        asks = table["query"].to_numpy()
        lists = table["x"].combine_chunks()
        widths = lists.value_lengths().to_numpy()
        out: list[tuple[np.ndarray, ...]] = []
        for width in np.unique(widths[asks]):
            q, v = np.flatnonzero(asks & (widths == width)), np.flatnonzero(~asks & (widths == width))
            take = lambda at, w=int(width): lists.take(pa.array(at)).flatten().to_numpy().reshape(len(at), w)
            if len(v):
                for at, (best, scores) in zip(q, top(take(q), row[q], take(v), row[v], ids[v], k), strict=True):
                    out.append((np.full(len(best), row[at]), np.full(len(best), ids[at]), ids[v][best], np.clip(scores, LEAST, MOST).astype(np.int64) if scores.dtype == object else scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(("row", "query_id", "vec_id", "score"), columns, strict=True)))

    found = cells.select("row", "vec_id", "x", "cell.*").groupBy("block", "query_block").applyInArrow(
        search, "row long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def asked_type() -> str:
    return "array<struct<block: bigint, query_block: bigint, query: boolean>>"


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every 50th one."""
    return nearest(read_table(spark, folder, "embeddings"))
