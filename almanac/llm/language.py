"""Language identification by compression against one dictionary per language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.frames import documents, fold, share

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
# Excerpts per language, characters in each, and the dictionary bytes they fill at most.
EXCERPTS, EXCERPT_CHARS, DICTIONARY_BYTES = 600, 1000, 131_072
LEVEL = 6
# A text is compressed in pieces of this many bytes, as a dictionary helps only near the start of what it compresses.
PIECE = 65_536
LANGUAGE = "struct<lang: string, score: double, margin: double>"


def letters(text: str | None) -> bytes:
    """The words of a text in lower case, single spaces between them."""
    return NOT_LETTERS.sub(" ", (text or "").lower()).strip().encode("utf-8", "surrogatepass")


def dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Raw-content dictionaries of the languages in ``lang``, the most frequent language first.

    Each is made of about ``EXCERPTS`` excerpts from documents picked by hash,
    a bounded sample however large the collection is. Rows without a language
    or a text teach nothing.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", "doc_id")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, EXCERPTS / n))])
    room = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))
    start = (F.pmod(F.xxhash64("text"), room) + 1).cast("int")
    excerpts = (
        known.where(share("doc_id", "text") < rate[F.col("lang")])
        .select("lang", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("part"))
        .distinct()
        .collect()
    )
    found: dict[str, list[bytes]] = {lang: [] for lang in sorted(sizes, key=lambda lang: (-sizes[lang], lang))}
    for row in sorted(excerpts):
        found[row["lang"]].append(letters(row["part"]))
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in found.items()}


def classify(text: Column, known: dict[str, bytes]) -> Column:
    """The language whose dictionary compresses the whole ``text`` best.

    Every piece of a long text starts from the dictionary, and the sizes are
    added up, so all of the text counts and the margin does not shrink with it.
    ``margin`` is how much larger the second-best size is, as a share of it;
    ``score`` weighs all sizes against each other. Equal sizes go to the more
    frequent language. A text that is missing or has no letter, and any text
    when no language is known, gets ``und`` with a score and margin of 0.
    """

    @F.arrow_udf(LANGUAGE)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import zstandard

        compressors = []
        for content in known.values():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False))
        names = list(known)
        for texts in batches:
            rows = []
            for text in texts:
                words = letters(text.as_py())
                if not words or not names:
                    rows.append((UNKNOWN, 0.0, 0.0))
                    continue
                pieces = [words[at : at + PIECE] for at in range(0, len(words), PIECE)]
                sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in compressors], float)
                best = int(sizes.argmin())
                second = np.delete(sizes, best).min(initial=np.inf)
                score = 1 / np.exp2(np.maximum(sizes[best] - sizes, -60.0)).sum()
                rows.append((names[best], float(score), 1.0 if np.isinf(second) else float(1 - sizes[best] / second)))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            types = (pa.string(), pa.float64(), pa.float64())
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "score", "margin"])

    return find(text)


def keep_known(docs: DataFrame, min_margin: float = 0.002) -> DataFrame:
    """The documents whose language is clear: not ``und``, and ahead of the next by ``min_margin``.

    The columns stay as they are; ``lang`` is not overwritten.
    """
    found = classify(F.col("text").cast("string"), dictionaries(docs))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), found.alias("found"))
    return row.where((F.col("found.lang") != UNKNOWN) & (F.col("found.margin") >= min_margin)).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the two thirds of the documents outside the held-out fold."""
    docs = documents(spark, folder)
    held_out = fold("doc_id", 3) == 1
    known = dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), classify(F.col("text").cast("string"), known).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.margin").alias("margin")
    )
