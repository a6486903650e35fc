"""Quality rules whose thresholds come from quantile sketches per language and source."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.frames import documents, written
from almanac.llm.measures import counts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each measure of a text: its count, the least count of one occurrence (a repeated phrase of three words marks
# six), and the quantile of the group's ratios to words that is still ordinary. Lists and markup full of symbols are frequent.
MEASURES = {
    "symbols": ("n_symbols", 1, 0.85),
    "repeats": ("n_repeat_words", 6, 0.9),
    "repeated_lines": ("n_dup_lines", 1, 0.9),
    "word_length": ("word_chars", 1, 0.9),
}
# How far beyond the ordinary quantile a ratio may lie, in distances from the median to that quantile.
REACH = 4.0
# Standard deviations by which a text's count may exceed what a text of its length has at its group's limit.
DEVIATIONS = 5.0
# A group's limits are averaged with its language's as if that had this many documents, and those with the limits of all.
BLEND = 50


def _count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = [counts(text.as_py()) for text in texts]
        columns = zip(*rows, strict=True) if rows else [()] * len(COUNTS)
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def text_counts(text: Column) -> Column:
    """A struct of the counts named in ``COUNTS`` for each whole text."""
    return F.arrow_udf(_count, "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">")(text)


def base_failed(count) -> Column:
    """Too short, or more than half of it repeated phrases."""
    return (count("n_words") < 50) | (100 * count("n_repeat_words") > 50 * count("n_words"))


def _key(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def judge(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Rows ``row`` (the ``carried`` columns of a document), ``counts``, ``base_failed`` and ``kept``.

    One pass counts every whole text, and its result is written. From it each
    (language, source) group gets a KLL sketch of each measure's ratio to
    words, built from partial sketches of the tasks, so a large source never
    meets in one task. Sketches are merged for languages and for all.

    A group's limit of a ratio lies ``REACH`` distances from the median to the
    ordinary quantile beyond that quantile. Small groups lean on the limits of
    their language, small languages on those of all documents. A text fails
    when a count exceeds the one expected at the limit by ``DEVIATIONS``
    standard deviations. They are taken between square roots, where a count's
    deviation is one half whatever its mean, so a few symbols in a short text
    are no reason even where the limit is 0.

    Missing languages and sources form groups of their own, and missing texts
    count as empty, which fail the base conditions. Repeated rows are judged
    alike, each row counting for its group; an empty table gives no rows.
    """
    columns = [F.col(f"`{c}`") for c in carried]
    counted = written(
        docs.select(F.struct(*columns).alias("row"), _key("lang"), _key("source"), text_counts(F.col("text").cast("string")).alias("counts")),
        "text-counts",
    )
    count = lambda name: F.col(f"counts.{name}")
    ratios = [(count(column) / count("n_words")).alias(name) for name, (column, _, _) in MEASURES.items()]
    sketches = written(
        counted.where(~base_failed(count))
        .select("lang", "source", *ratios)
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES]),
        "ratio-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.expr(f"kll_merge_agg_double({m})").alias(m) for m in MEASURES]]

    def limits(table: DataFrame, prefix: str, *keys: str) -> DataFrame:
        bounds = []
        for name, (_, _, ordinary) in MEASURES.items():
            middle, high = (F.expr(f"kll_sketch_get_quantile_double({name}, {q}D)") for q in (0.5, ordinary))
            bounds.append((high + REACH * (high - middle)).alias(prefix + name))
        return table.where(F.col("n") > 0).select(*keys, F.col("n").alias(prefix + "n"), *bounds)

    def blended(own: str, wider: Column, name: str) -> Column:
        return (F.col(own + name) * F.col(own + "n") + wider * BLEND) / (F.col(own + "n") + BLEND)

    for_all = limits(sketches.agg(*merged), "").first() or dict.fromkeys(MEASURES, 0.0)
    groups = limits(sketches, "own_", "lang", "source").join(limits(sketches.groupBy("lang").agg(*merged), "lang_", "lang"), "lang")
    chosen = written(
        groups.select("lang", "source", F.struct(*[blended("own_", blended("lang_", F.lit(for_all[m]), m), m).alias(m) for m in MEASURES]).alias("limits")),
        "ratio-limits",
    )
    within = F.lit(True)
    for name, (column, least, _) in MEASURES.items():
        occurrences = lambda n, least=least: F.sqrt(n / least)
        within &= occurrences(count(column)) - occurrences(F.col(f"limits.{name}") * count("n_words")) <= DEVIATIONS / 2
    # A group without limits has only texts that fail the base conditions.
    return counted.join(chosen, ["lang", "source"], "left").select(
        "row", "counts", base_failed(count).alias("base_failed"), (~base_failed(count) & F.coalesce(within, F.lit(False))).alias("kept")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, columns unchanged."""
    return judge(docs, docs.columns).where("kept").select("row.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and the rules' verdict on it."""
    judged = judge(documents(spark, folder), ["doc_id"])
    return judged.select("row.doc_id", "counts.*", "base_failed", "kept")
