"""Toxic texts by a learned lexicon, its misspellings, and what surrounds them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.frames import documents, fold, labels, share, written

# Labelled documents that the lexicon is learned from, about.
SAMPLE = 20_000
# Different preceding words a term needs in toxic texts, and how many it may have in others for each of these.
MIN_CONTEXTS, CLEAN_RATE = 8, 0.02
# A word is in common use if it stands in texts without terms at least this often, as a share of a term's average count.
COMMON = 0.05
# Terms are matched with one edit from this length on.
FUZZY_LENGTH = 5
WORD = re.compile(r"[^\W_]+(?:[*@$!|][^\W_]+)*")
SPLIT = r"[^\p{L}\p{N}]+"
QUOTES = "\"“”„«»"
OPENED, CLOSED = re.compile(f"[{QUOTES}][^{QUOTES}\n]*$"), re.compile(f"^[^{QUOTES}\n]*[{QUOTES}]")
# Words that announce a quotation or a mention.
REPORTING = frozenset("said says wrote writes quote quoted quotes called word words term terms sagte schrieb zitat wort dit écrit citation mot dijo escribió cita palabra".split())
# What a hit counts: as abuse, after an edit, inside quotation marks, near a reporting word.
EXACT, EDITED, QUOTED, REPORTED = 1.0, 0.7, 0.3, 0.5
WINDOW = 60
MEMORY = 500_000


class Lexicon:
    """Terms in a trie, searched with a Levenshtein automaton of one edit.

    The automaton's state for a word is the row of edit distances between its
    prefixes and the path walked so far. The walk goes down the trie only
    while some distance is within the limit, so the trie and the automaton are
    intersected without listing misspellings. ``known`` are ordinary words
    that would match and do not count.
    """

    def __init__(self, terms: list[str], known: list[str] = ()):
        self.terms, self.known = frozenset(terms), frozenset(known)
        self.trie: dict = {}
        self.halves: set[tuple[bool, str]] = set()
        for term in terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
            if len(term) >= FUZZY_LENGTH:
                # One edit leaves the first or the last half of a term as it is, unless it swaps the letters between them.
                half = len(term) // 2
                swapped = term[: half - 1] + term[half] + term[half - 1]
                self.halves |= {(True, term[:half]), (False, term[half:]), (True, swapped[:half])}
        self.starts = sorted({len(half) for first, half in self.halves if first})
        self.ends = sorted({len(half) for first, half in self.halves if not first})

    def edits(self, word: str) -> int | None:
        """0 for a term, 1 for a term with one letter changed, added, left out or swapped with the next, else None."""
        if word in self.terms:
            return 0
        if len(word) < FUZZY_LENGTH - 1 or word in self.known:
            return None
        if not any((True, word[:n]) in self.halves for n in self.starts) and not any((False, word[-n:]) in self.halves for n in self.ends):
            return None
        return 1 if self._walk(word, self.trie, "", list(range(len(word) + 1)), None) else None

    def _walk(self, word: str, node: dict, last: str, row: list[int], before: list[int] | None) -> bool:
        term = node.get("")
        if term and len(term) >= FUZZY_LENGTH and row[-1] <= 1:
            return True
        for letter, child in node.items():
            if not letter:
                continue
            reached = [row[0] + 1]
            for i, own in enumerate(word):
                cost = min(reached[i] + 1, row[i + 1] + 1, row[i] + (own != letter))
                if before and i and own == last and word[i - 1] == letter:
                    cost = min(cost, before[i - 1] + 1)
                reached.append(cost)
            if min(reached) <= 1 and self._walk(word, child, letter, reached, row):
                return True
        return False


def _in_use(docs: DataFrame, terms: list[str]) -> DataFrame:
    """The words of all documents that may be one edit from a term, and whether each is in ``common`` use.

    Such a word stands mostly in texts without any term, after different words
    there, and not much more rarely than terms do. One misspelling is far
    rarer than the terms, however large the collection is.
    """
    words = F.split(F.lower(F.col("text").cast("string")), SPLIT)
    # ``accused`` has its own step before the words are listed, or it would be computed for each word.
    single = (
        docs.select(words.alias("words"))
        .select("words", F.arrays_overlap("words", F.lit(terms)).alias("accused"))
        .select(
            "accused",
            F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))).alias("x"),
        )
        .where(F.length("x.word").between(FUZZY_LENGTH - 1, max(map(len, terms)) + 1))
    )
    before = F.when(~F.col("accused"), F.xxhash64("x.before"))
    counts = F.count(F.lit(1)).alias("n"), F.count(before).alias("apart"), (F.min(before) < F.max(before)).alias("varied")
    counted = written(single.groupBy(F.col("x.word").alias("word")).agg(*counts), "words-in-use")
    usual = counted.where(F.col("word").isin(terms)).agg(F.avg("n")).first()[0] or 0.0
    common = F.col("varied") & (2 * F.col("apart") > F.col("n")) & (F.col("apart") >= COMMON * usual)
    return counted.select("word", F.coalesce(common, F.lit(False)).alias("common"))


def learn(docs: DataFrame, marked: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Terms that stand in toxic documents after many different words, and hardly in others.

    Counting the different words before a term, not its documents, keeps out
    the words of texts that were copied often. About ``sample`` labelled
    documents, picked by hash, are read. Without toxic ones the lexicon is
    empty. A word near a term is an ordinary one if it stands in labelled
    texts that are not toxic, or, where no toxic one has it either, if it is in
    common use in all documents.
    """
    marked = marked.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = marked.count()
    picked = marked.where(share("doc_id") < min(1.0, sample / max(n, 1)))
    words = F.split(F.lower(F.col("text").cast("string")), SPLIT)
    pairs = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .select("toxic", F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("x"))
        .select("toxic", "x.word", "x.before")
        .where("length(word) >= 3")
    )
    contexts = pairs.groupBy("word", "before").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("clean"))
    counted = written(contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("clean")).alias("clean")), "word-contexts")
    terms = [r["word"] for r in counted.where((F.col("toxic") >= MIN_CONTEXTS) & (F.col("clean") <= CLEAN_RATE * F.col("toxic"))).select("word").collect()]
    lexicon = Lexicon(sorted(terms))
    if not terms:
        return lexicon

    @F.arrow_udf("boolean")
    def near(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([lexicon.edits(word.as_py()) == 1 for word in batch], pa.bool_())

    known = _in_use(docs, terms).join(counted, "word", "left").where("clean > 0 or common and coalesce(toxic, 0) = 0")
    ordinary = known.where(near(F.col("word"))).select("word")
    return Lexicon(sorted(terms), [r["word"] for r in ordinary.collect()])


def abuse(text: str, hits: dict[str, int]) -> float:
    """The hits of a text, each weighted by its window: quoted and reported terms count less."""
    total = 0.0
    for found in WORD.finditer(text):
        edits = hits.get(found[0].lower())
        if edits is None:
            continue
        before, after = text[max(0, found.start() - WINDOW) : found.start()], text[found.end() : found.end() + WINDOW]
        weight = EDITED if edits else EXACT
        if OPENED.search(before) and CLOSED.search(after):
            weight *= QUOTED
        if REPORTING & set(re.findall(r"\w+", before.lower())[-4:]):
            weight *= REPORTED
        total += weight
    return total


def score(text: Column, lexicon: Lexicon) -> Column:
    """How likely a whole ``text`` is abusive, from 0 to 1: one minus e to the minus of its weighted hits.

    One term passes 0.5, plain or misspelled; one quoted or reported
    misspelling and one quoted term do not. Missing and empty texts score 0.
    """

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hits: dict[str, int] = {}
        seen: set[str] = set()
        for texts in batches:
            found = []
            for row in texts:
                text = row.as_py() or ""
                words = set(WORD.findall(text.lower()))
                new = words - seen
                for word in new:
                    if (edits := lexicon.edits(word)) is not None:
                        hits[word] = edits
                if len(seen) > MEMORY:
                    seen.clear()
                seen |= new
                found.append(-np.expm1(-abuse(text, hits)) if not hits.keys().isdisjoint(words) else 0.0)
            yield pa.array(found, pa.float64())

    return scores(text)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; the labels of one fold in five are held out."""
    docs, marked = documents(spark, folder), labels(spark, folder)
    lexicon = learn(docs, marked.where(fold("doc_id", 5) != 0))
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score(F.col("text").cast("string"), lexicon).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
