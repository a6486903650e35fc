"""Vectors as short codes: one codebook per part, learned and applied through value dictionaries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from almanac.llm.frames import slices, written
from almanac.sources.tables import read_table

# Vectors that share their dictionaries.
BLOCK = 8_192
# Whole numbers of more digits are an error.
WHOLE = pa.decimal128(38, 0)
SALTS = 32
Codebooks = dict[int, np.ndarray]


def edges(width: int, parts: int) -> list[int]:
    """Where the consecutive parts of a vector begin, and its end."""
    return [part * width // parts for part in range(parts + 1)]


class Block:
    """Vectors of whole numbers as places in a dictionary of each dimension's distinct values."""

    def __init__(self, values: list[np.ndarray], places: np.ndarray):
        self.values, self.places = values, places

    @classmethod
    def build(cls, whole: np.ndarray) -> Block:
        found = [np.unique(column, return_inverse=True) for column in whole.T]
        places = np.array([place for _, place in found], np.uint16).reshape(whole.shape[1], len(whole))
        return cls([values for values, _ in found], places)

    def exact(self, entries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Values and entries as 64-bit integers, or as Python's where sums of squares might not fit."""
        most = max([abs(int(v)) for values in self.values for v in (values[0], values[-1])] + [abs(int(e)) for e in entries.flat], default=0)
        if 4 * most * most * max(1, len(self.values)) < 1 << 62 and most * self.places.shape[1] < 1 << 62:
            return [values.astype(np.int64) for values in self.values], entries.astype(np.int64)
        return [np.array([int(v) for v in values], object) for values in self.values], entries

    def nearest(self, entries: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the first on ties (a row per part), and each vector's summed squared distance.

        The squared difference of every distinct value to every entry is
        computed once. A part's distances are then looked up by the vectors'
        places in the dictionaries, and added.
        """
        values, entries = self.exact(entries)
        n = self.places.shape[1]
        chosen, error = np.zeros((parts, n), np.uint8), np.zeros(n, entries.dtype)
        bounds = edges(len(values), parts)
        for part in range(parts):
            distance = np.zeros((n, len(entries)), entries.dtype)
            for at in range(bounds[part], bounds[part + 1]):
                distance += ((values[at][:, None] - entries[:, at]) ** 2)[self.places[at]]
            chosen[part] = distance.argmin(axis=1)
            error += distance[np.arange(n), chosen[part]]
        return chosen, error

    def totals(self, entries: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """For each entry and dimension, how many vectors chose the entry there, and the sum of their values."""
        chosen, _ = self.nearest(entries, parts)
        values, entries = self.exact(entries)
        count, total = np.zeros(entries.shape, np.int64), np.zeros(entries.shape, object)
        bounds = edges(len(values), parts)
        for part in range(parts):
            for at in range(bounds[part], bounds[part + 1]):
                size = len(values[at]) * len(entries)
                times = np.bincount(self.places[at].astype(np.int64) * len(entries) + chosen[part], minlength=size).reshape(-1, len(entries))
                count[:, at], total[:, at] = times.sum(axis=0), values[at] @ times
        return count, total


def _blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """The vectors as dictionary blocks, one row each, written: ``rows``, ``width``, ``values`` and ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            rows, lists = batch.columns
            sizes = lists.value_lengths().to_numpy()
            for width in np.unique(sizes).tolist():
                at = pa.array(np.flatnonzero(sizes == width))
                whole = np.floor(scale * lists.take(at).flatten().to_numpy(zero_copy_only=False).reshape(len(at), width))
                block = Block.build(whole)
                columns = [
                    pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), rows.take(at)),
                    pa.array([width]),
                    pa.array([block.values], pa.list_(pa.list_(pa.float64()))),
                    pa.array([block.places.tobytes()]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["rows", "width", "values", "places"])

    places = StructType().add("rows", ArrayType(vectors.schema["row"].dataType)).add("width", "long")
    places = places.add("values", ArrayType(ArrayType(DoubleType()))).add("places", "binary")
    return written(vectors.mapInArrow(run, places), "vector-blocks")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, int, Block]]:
    for batch in slices(batches, 1):
        width, values, places = (column[0].as_py() for column in batch.columns[1:])
        rows = batch.column(0).flatten()
        yield rows, width, Block([np.array(v) for v in values], np.frombuffer(places, np.uint16).reshape(width, len(rows)))


def _first(vectors: DataFrame, size: int, scale: int) -> Codebooks:
    """The vectors of the smallest ids, for each width."""
    order = Window.partitionBy("width").orderBy(F.col("row.vec_id").asc_nulls_last(), F.xxhash64("x"))
    found = vectors.withColumn("width", F.size("x")).withColumn("at", F.row_number().over(order)).where(F.col("at") <= size)
    books: dict[int, list[list[int]]] = {}
    for row in found.orderBy("width", "at").select("width", "x").collect():
        books.setdefault(row["width"], []).append([int(v) for v in np.floor(scale * np.array(row["x"]))])
    return {width: np.array(entries, object).reshape(len(entries), width) for width, entries in books.items()}


def _moved(blocks: DataFrame, books: Codebooks, parts: int) -> Codebooks:
    """The codebooks with each used entry replaced by the mean of the parts nearest to it, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for _, width, block in _read(batches):
            count, total = block.totals(books[width], parts)
            held = sums.setdefault(width, [np.zeros_like(count), np.zeros_like(total)])
            held[0] += count
            held[1] += total
        for width, (count, total) in sums.items():
            entry, at = np.indices(count.shape).reshape(2, -1)
            columns = [pa.array(np.full(len(at), width)), pa.array(entry), pa.array(at), pa.array(count.ravel()), pa.array(total.ravel().tolist(), WHOLE)]
            yield pa.RecordBatch.from_arrays(columns, ["width", "entry", "at", "n", "total"])

    sums = blocks.mapInArrow(run, "width long, entry long, at long, n long, total decimal(38,0)")
    sums = sums.groupBy("width", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
    moved = {width: entries.copy() for width, entries in books.items()}
    # One row for each component of the codebooks.
    for row in sums.collect():
        moved[row["width"]][row["entry"], row["at"]] = int(row["total"]) // row["n"]
    return moved


def encode(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Codes for the rows of ``vectors``, and the codebooks they refer to.

    The components of ``embedding`` become ``floor(scale * x)``, and each
    vector is cut into ``parts`` consecutive parts. A part's codebook starts
    with that part of the ``size`` smallest ``vec_id`` (missing ones last),
    fewer if there are fewer, and is moved ``rounds`` times to the means of
    the parts nearest to its entries. Vectors of different lengths have
    codebooks of their own.

    Returns the rows ``row`` (all columns), ``code`` (one byte per part) and
    ``error``, the summed squared distance to the chosen entries. Rows whose
    vector is missing or has a missing or non-finite component are left out;
    repeated rows stay. An empty table gives no rows and no codebooks.

    The vectors are stored once as blocks of dictionary places, which every
    round reads. A round returns one row for each component of the codebooks.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.where("embedding is not null").where(usable).select(F.struct("*").alias("row"), x.alias("x"))
    books = _first(kept, size, scale)
    blocks = _blocks(kept.withColumn("row", F.col("row").dropFields("embedding")), scale)
    for _ in range(rounds):
        books = _moved(blocks, books, parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, width, block in _read(batches):
            chosen, error = block.nearest(books[width], parts)
            codes = [code.tobytes() for code in np.ascontiguousarray(chosen.T)]
            yield pa.RecordBatch.from_arrays([rows, pa.array(codes, pa.binary()), pa.array(error.tolist(), WHOLE)], ["row", "code", "error"])

    coded = StructType().add("row", blocks.schema["rows"].dataType.elementType).add("code", "binary").add("error", "decimal(38,0)")
    return blocks.mapInArrow(run, coded), books


def digest(books: Codebooks, parts: int) -> str:
    """A sha256 of all components in decimal, by width, part, entry and place."""
    numbers = []
    for width, entries in sorted(books.items()):
        bounds = edges(width, parts)
        numbers += [str(v) for a, b in zip(bounds, bounds[1:]) for entry in entries for v in entry[a:b]]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's code and error, the error of all with its label, and a digest of the codebooks.

    Errors too large for a long are missing.
    """
    coded, books = encode(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = written(coded.select("row.*", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    # A label may hold many of the rows, which the salt spreads over tasks.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select(F.col("label").alias("of"), "label_error", salts)
    rows = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    whole = lambda name: F.col(name).try_cast("bigint").alias(name)
    joined = rows.join(sums, F.col("label").eqNullSafe(F.col("of")) & (rows["salt"] == sums["salt"]))
    return joined.select("vec_id", "code", whole("error"), whole("label_error"), F.lit(digest(books, 8)).alias("codebooks_sha256"))
