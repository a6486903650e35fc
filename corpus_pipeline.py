"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.llm import language, near_duplicates, packing, personal_data, rules
from almanac.llm.frames import documents, temporary_tables, written
from almanac.llm.tokenizer_files import vocabulary


def clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear."""
    return language.keep_known(docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_first(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return personal_data.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in sequences of 2048."""
    # The workers also hold what the other stages keep in memory.
    return packing.pack(docs, vocabulary("word_bpe_49k.json"), memory=340_000)


STAGES = [
    ("language", clear_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the folder's documents to training sequences.

    A stage's own tables are deleted when its result is written. Missing and
    empty texts have no clear language and go in the first stage, and so does
    a table's every row if all are; an empty table gives no sequences.
    Repeated rows count as copies, of which one stays. Other columns than
    ``doc_id``, ``text``, ``lang`` and ``source`` are carried up to packing.
    """
    docs = documents(spark, folder)
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = written(stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return docs
