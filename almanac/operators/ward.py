"""Exact Ward clustering of any number of points.

Clusters that are each other's cheapest partner merge in any order of the
tree, so each round merges all such pairs at once. The search for partners is
a blocked join; no group holds more than two blocks of clusters.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.session import work_path

BLOCK = 1_024
# Once no more clusters are left, the driver works out the last merges.
DRIVER_CLUSTERS = 1_000


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table of its own, so that later plans know its size and not its history."""
    path = work_path(df.sparkSession, "ward")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def merges(points: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, float]]:
    """All merges ``(into, gone, cost)`` of a Ward agglomeration, in order.

    The cost of clusters A and B is the increase of the within-cluster sum of
    squares, ``nA nB / (nA + nB) * |cA - cB|^2``. A merge changes only the
    costs of the merged cluster, which stays at the smaller position, so only
    rows whose cheapest partner it was are searched again. Ties go to the
    smaller positions.
    """
    centre, size = points.astype(float), sizes.astype(float)
    gone = np.zeros(len(points), bool)

    def costs(i: int) -> np.ndarray:
        away = centre - centre[i]
        found = size * size[i] / (size + size[i]) * np.einsum("ij,ij->i", away, away)
        found[gone] = found[i] = np.inf
        return found

    table = np.array([costs(i) for i in range(len(points))]).reshape(len(points), len(points))
    least, partner = table.min(axis=1, initial=np.inf), table.argmin(axis=1) if len(points) else None
    done = []
    while len(done) < len(points) - 1:
        i = int(least.argmin())
        j = int(partner[i])
        done.append((i, j, float(least[i])))
        centre[i] = (size[i] * centre[i] + size[j] * centre[j]) / (size[i] + size[j])
        size[i] += size[j]
        gone[j] = True
        table[j], table[:, j] = np.inf, np.inf
        table[i] = table[:, i] = row = costs(i)
        closer = (row < least) | ((row == least) & (i < partner))
        least[closer], partner[closer] = row[closer], i
        stale = np.flatnonzero(~gone & ~closer & ((partner == i) | (partner == j)) | (np.arange(len(points)) == i))
        least[stale], partner[stale] = table[stale].min(axis=1), table[stale].argmin(axis=1)
        least[j] = np.inf
    return done


def _cheapest(lower: pa.Table, upper: pa.Table, same: bool) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each cluster of either table its cheapest partner in the other, the smaller id on ties, and the cost."""
    sides = []
    for table in (lower, upper):
        table = table.sort_by("id")
        centre = np.array(table["centre"].to_pylist(), float).reshape(len(table), -1)
        sides.append((table["id"].to_numpy(), table["size"].to_numpy(), centre))
    (a, size_a, centre_a), (b, size_b, centre_b) = sides
    if not len(a) or not len(b):
        return []
    cost = np.zeros((len(a), len(b)))
    for x, y in zip(centre_a.T, centre_b.T, strict=True):
        cost += (x[:, None] - y[None, :]) ** 2
    cost *= size_a[:, None] * size_b[None, :] / (size_a[:, None] + size_b[None, :])
    if same:
        np.fill_diagonal(cost, np.inf)
    found = [(a, b[cost.argmin(axis=1)], cost.min(axis=1))]
    return found if same else [*found, (b, a[cost.argmin(axis=0)], cost.min(axis=0))]


def partners(clusters: DataFrame, count: int, block: int) -> DataFrame:
    """The cheapest partner of every cluster: ``id``, ``partner`` and ``cost``.

    Clusters are dealt into blocks by hash, and each pair of blocks meets in
    one group.
    """
    blocks = math.ceil(count / block)
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    pair = lambda other: F.struct(F.least("own", other).alias("lower"), F.greatest("own", other).alias("upper"))
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), pair)).alias("pair")
    met = clusters.withColumn("own", own).select("id", "size", "centre", "own", pairs).select("id", "size", "centre", "own", "pair.*")

    def search(table: pa.Table) -> pa.Table:
        lower, upper, own = (table[name].to_numpy() for name in ("lower", "upper", "own"))
        found = _cheapest(table.filter(pa.array(own == lower)), table.filter(pa.array(own == upper)), lower[0] == upper[0])
        found = [pa.table({"id": pa.array(i, pa.string()), "partner": pa.array(p, pa.string()), "cost": c}) for i, p, c in found]
        empty = pa.schema([("id", pa.string()), ("partner", pa.string()), ("cost", pa.float64())]).empty_table()
        return pa.concat_tables([empty, *found])

    best = met.groupBy("lower", "upper").applyInArrow(search, "id string, partner string, cost double")
    least = F.min(F.struct("cost", "partner")).alias("least")
    return best.where("cost < double('infinity')").groupBy("id").agg(least).select("id", "least.partner", "least.cost")


def _merged(clusters: DataFrame, count: int, block: int) -> DataFrame:
    """The clusters after all pairs that are each other's cheapest partner merged; ``gone`` names the one taken in."""
    best = _written(partners(clusters, count, block))
    other = best.select(F.col("id").alias("partner"), F.col("partner").alias("id"))
    pairs = best.join(other, ["id", "partner"]).where("id < partner").select(F.col("id").alias("into"), F.col("partner").alias("id"), "cost")
    parts = F.sort_array(F.collect_list(F.struct("id", "size", "centre", "height", F.coalesce("cost", F.lit(0.0)).alias("cost"))))
    joined = clusters.join(pairs, "id", "left").groupBy(F.coalesce("into", "id").alias("into")).agg(parts.alias("parts"))
    one, two = F.col("parts")[0], F.get("parts", F.lit(1))
    weighted = F.zip_with(one["centre"], two["centre"], lambda x, y: (one["size"] * x + two["size"] * y) / (one["size"] + two["size"]))
    merged = joined.select(
        F.col("into").alias("id"),
        (one["size"] + F.coalesce(two["size"], F.lit(0.0))).alias("size"),
        F.when(two.isNull(), one["centre"]).otherwise(weighted).alias("centre"),
        F.greatest(one["height"], two["height"], two["cost"]).alias("height"),
        two["id"].alias("gone"),
    )
    return _written(merged)


def cuts(points: DataFrame, ks: list[int], block: int = BLOCK, driver_clusters: int = DRIVER_CLUSTERS) -> DataFrame:
    """Ward labels ``id``, ``k`` and ``cluster`` of ``points`` (``id``, ``size``, ``centre``) for each number of clusters.

    Repeatedly merging the two clusters whose merge least increases the
    within-cluster sum of squares gives a tree whose merges cost ever more.
    Taking back its ``k - 1`` costliest ones leaves ``k`` clusters, which are
    numbered by their smallest id. A ``k`` above the number of points gives
    each point a cluster of its own.

    A merged cluster keeps its smaller id. So merges are links from an id to
    a smaller one, and following those that stay, in steps that double,
    leads to a cluster's smallest id.
    """
    clusters = _written(points.select("id", "size", "centre", F.lit(0.0).alias("height")))
    ids, count = clusters.select("id"), clusters.count()
    rounds: list[DataFrame] = []
    while count > driver_clusters:
        after = _merged(clusters, count, block)
        rounds.append(after.where("gone is not null").select("gone", F.col("id").alias("into"), "height", F.lit(len(rounds)).alias("round")))
        clusters, before, count = after.drop("gone"), count, after.count()
        if count == before:
            raise ValueError("some distances can't be compared")

    # At most driver_clusters rows.
    left = sorted(clusters.collect(), key=lambda row: row["id"])
    heights = [row["height"] for row in left]
    tree = []
    for step, (i, j, cost) in enumerate(merges(np.array([row["centre"] for row in left]), np.array([row["size"] for row in left]))):
        tree.append((max(cost, heights[i], heights[j]), len(rounds) + step, left[j]["id"], left[i]["id"]))
        heights[i] = heights[j] = tree[-1][0]
    links = None
    if rounds:
        links = rounds[0]
        for more in rounds[1:]:
            links = links.union(more)
        costliest = links.orderBy(F.desc("height"), F.desc("round")).limit(max(ks) - 1)
        last = [(row["height"], row["round"], row["gone"], row["into"]) for row in costliest.collect()]
    else:
        last = []
    order = sorted([*tree, *last], reverse=True)
    numbers, taken_back = [], []
    for k in ks:
        back = {gone for _, _, gone, _ in order[: k - 1]}
        split = [gone for _, _, gone, _ in last if gone in back]
        taken_back += [(k, gone) for gone in split]
        root = {name: name for name in [row["id"] for row in left] + split}
        for _, _, gone, into in reversed(tree):
            if gone not in back:
                root[gone] = root[into]
        number = {name: at for at, name in enumerate(sorted(set(root.values())))}
        numbers += [(k, name, number[end]) for name, end in root.items()]
    spark = points.sparkSession
    ends = ids.select("id", F.explode(F.array(*map(F.lit, ks))).alias("k")).withColumn("end", F.col("id"))
    if links is not None:
        split = spark.createDataFrame(taken_back, "k int, id string")
        kept = links.select(F.explode(F.array(*map(F.lit, ks))).alias("k"), F.col("gone").alias("id"), "into").join(F.broadcast(split), ["k", "id"], "left_anti")
        ends = _written(ends.join(kept, ["k", "id"], "left").select("id", "k", F.coalesce("into", "end").alias("end")))
        for _ in range(math.ceil(math.log2(len(rounds)))):
            further = ends.select("k", F.col("id").alias("end"), F.col("end").alias("next"))
            ends = _written(ends.join(further, ["k", "end"]).select("id", "k", F.col("next").alias("end")))
    named = spark.createDataFrame(numbers, "k int, end string, cluster int")
    return ends.join(F.broadcast(named), ["k", "end"]).select("id", "k", "cluster")
