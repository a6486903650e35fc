"""Personal data in texts: fixed patterns, and identifiers found by the one or two words before them.

Everything here is a DataFrame expression, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.frames import documents, written

# Possessive runs and look-behinds keep each search linear in the text; they change no match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "other")
# A word with a digit in it, from the first visible character to the last.
IDENTIFIER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# A random-looking string, as keys and passwords are: letters and digits that take turns at least four times.
RANDOM = r"^[^A-Za-z0-9]*+[0-9]*+(?:[A-Za-z]++[0-9]++){4,}+[A-Za-z]*+[^A-Za-z0-9]*+$"
MIN_RANDOM = 20
# The one or two whole words before a value. Longer words are no context.
CONTEXT = r"\s(\S{1,40}(?:\s{1,9}\S{1,40})?)\s{0,9}$"
CONTEXT_LENGTH = 100
MARK, STAND_IN = "\u0001", "\u0002"
# An identifier has at least this many digits.
MIN_DIGITS = 5
# A lexical pattern needs this many different known values, and this share of its weight and its occurrences.
MIN_KNOWN, MIN_CONFIDENCE, MIN_USE = 5, 0.8, 0.5
ROUNDS = 3
LETTERED = r"^[^0-9]*[\p{L}][^0-9]*$"
SPAN = "array<struct<start: int, kind: int, end: int, value: string, before: string>>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return bind(_digits(value), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "other":
        return F.length(_digits(value)) >= MIN_DIGITS
    return F.lit(True)


def _parts(text: Column, pattern: str) -> Column:
    """``text`` cut around each match: matches stand at the odd positions, counted from 0."""
    marked = F.regexp_replace(F.translate(text, MARK, STAND_IN), pattern, f"{MARK}$0{MARK}")
    return F.split(marked, MARK)


def _ends(parts: Column) -> Column:
    """The running total of the parts' lengths, by doubling steps."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(parts))).cast("int"))
    back = lambda step: F.call_function("shiftleft", F.lit(1), step)
    reach = lambda total, step: F.transform(total, lambda x, i: x + F.when(i >= back(step), F.get(total, i - back(step))).otherwise(0))
    return F.aggregate(steps, F.transform(parts, lambda p: F.length(p)), reach)


def _context(part: Column) -> Column:
    """The last one or two words of ``part``, in lower case and one space apart."""
    # The line break stands for the text's start, so that a word cut by the length limit doesn't count.
    near = F.right(F.concat(F.lit("\n"), part), F.lit(CONTEXT_LENGTH))
    return F.regexp_replace(F.lower(F.regexp_extract(near, CONTEXT, 1)), r"\s+", " ")


def _contexts(before: Column) -> Column:
    """The possible patterns in the words before a value: the last word, and both if there are two. Each holds a letter and no digit."""
    both = F.array_distinct(F.array(F.substring_index(before, " ", -1), before))
    return F.filter(both, lambda p: p.rlike(LETTERED))


def spans(text: Column, kind: str) -> Column:
    """The valid matches of a kind in ``text``, with their places in code points and the words before each."""
    number = KINDS.index(kind)
    pattern = PATTERNS.get(kind, IDENTIFIER)

    def placed(parts: Column) -> Column:
        def found(ends: Column) -> Column:
            every = F.transform(
                F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)),
                lambda i: F.struct(
                    F.get(ends, i - 1).alias("start"),
                    F.lit(number).alias("kind"),
                    F.get(ends, i).alias("end"),
                    F.get(parts, i).alias("value"),
                    _context(F.get(parts, i - 1)).alias("before"),
                ),
            )
            return F.filter(every, lambda span: _valid(kind, span["value"]))

        return F.when(F.size(parts) > 1, bind(_ends(parts), found)).otherwise(F.array().cast(SPAN))

    return bind(_parts(text, pattern), placed)


def _named(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then by kind."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _trusted(graph: DataFrame) -> DataFrame:
    """The patterns of ``graph`` that enough known values follow and whose confidence is high enough, written.

    A pattern's confidence is the mean score of the values after it, a value's
    score the chance that one of its patterns is right; known values score 1.
    Both are computed in turns, so a pattern that shares values with good ones
    gains.
    """
    likely = graph.groupBy("before").agg(F.sum("known").alias("n")).where(F.col("n") >= MIN_KNOWN).select("before")
    graph = written(graph.join(likely, "before"), "likely-values")
    scores = graph.groupBy("value").agg(F.max("known").alias("score"))
    for turn in range(ROUNDS):
        trust = graph.join(scores, "value").groupBy("before").agg(F.avg("score").alias("trust"))
        trust = written(trust, "pattern-trust")
        if turn < ROUNDS - 1:
            doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
            scores = graph.join(trust, "before").groupBy("value").agg(F.greatest(F.max("known"), 1 - doubt).alias("score"))
    return written(trust.where(F.col("trust") >= MIN_CONFIDENCE).select("before"), "patterns")


def patterns(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The patterns (``before``) after which identifiers stand, learned from known personal data.

    A pattern is a word or two words in a row, signs such as ``=`` included.
    Known values are at first the valid matches of the fixed patterns and
    random-looking strings. A pattern needs at least ``MIN_KNOWN`` different
    known values after it, most of its occurrences in the texts before an
    identifier, and a confidence that is high enough. All values after it then
    count as known, and the patterns are chosen again until no new one
    appears, so one that only new identifiers follow is found through the
    patterns it shares them with. Ordinary words fail by their other
    occurrences.
    """
    value = F.col("s.value")
    known = (F.col("s.kind") < len(PATTERNS)) | ((F.length(value) >= MIN_RANDOM) & value.rlike(RANDOM))
    edges = written(
        found.select(F.explode(F.concat("base", "others")).alias("s"))
        .select(F.explode(_contexts(F.col("s.before"))).alias("before"), value.alias("value"), known.cast("double").alias("known"))
        .groupBy("before", "value")
        .agg(F.max("known").alias("known"), F.count(F.lit(1)).alias("n")),
        "pattern-values",
    )
    # Any value may become known, so only patterns with too few values of any kind are left out.
    counts = edges.groupBy("before").agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("followed"))
    possible = written(counts.where(F.col("values") >= MIN_KNOWN).select("before", "followed"), "possible-patterns")
    # Most words end no possible pattern and go before any is put together with the word before it.
    last = possible.select(F.substring_index("before", " ", -1).alias("word")).distinct()
    pair = lambda words: F.transform(words, lambda w, i: F.struct(w.alias("word"), F.get(words, i - 1).alias("previous")))
    pairs = docs.select(F.explode(bind(F.split(F.lower(F.col("text").cast("string")), r"\s+"), pair)).alias("p")).select("p.*")
    uses = (
        pairs.join(last, "word", "left_semi")
        .select(F.explode(F.array_distinct(F.array("word", F.ltrim(F.concat_ws(" ", "previous", "word"))))).alias("before"))
        .join(possible, "before", "left_semi")
        .groupBy("before")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    useful = possible.join(uses, "before").where(F.col("followed") >= MIN_USE * F.col("uses")).select("before")
    graph = written(edges.join(useful, "before").select("before", "value", "known"), "pattern-values")
    count = 0
    # A pattern stays one, as all its values are known from then on: an equal count means the same patterns.
    while (n := (chosen := _trusted(graph)).count()) > count:
        count = n
        met = graph.join(chosen, "before").select("value", F.lit(1.0).alias("met")).distinct()
        graph = written(graph.join(met, "value", "left").select("before", "value", F.coalesce("met", "known").alias("known")), "pattern-values")
    return chosen


def detect(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Rows ``row`` (the ``carried`` columns), ``base`` and ``extra``: the spans of personal data in each whole text.

    ``base`` holds the valid matches of the fixed patterns, ``extra`` further
    identifiers that follow a learned pattern and touch no base span. Missing
    and empty texts have neither; places count code points. Texts are searched
    whole, however long. Repeated rows are searched each for itself, and
    repeat no value as evidence; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    possible = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.array().cast(SPAN)
    base = [F.when(possible[kind], spans(text, kind)).otherwise(none) if kind in possible else spans(text, kind) for kind in PATTERNS]
    row = F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row")
    found = written(
        docs.select(F.monotonically_increasing_id().alias("id"), row, F.concat(*base).alias("base"), spans(text, "other").alias("others")), "spans"
    )
    apart = ~F.exists("base", lambda b: (b["start"] < F.col("s.end")) & (F.col("s.start") < b["end"]))
    learned = patterns(docs, found).withColumnRenamed("before", "pattern")
    new = found.select("id", "base", F.explode("others").alias("s")).where(apart)
    new = new.select("id", "s", F.explode(_contexts(F.col("s.before"))).alias("pattern")).join(learned, "pattern", "left_semi")
    # A value may follow a pattern of one word and one of two.
    extra = new.groupBy("id").agg(F.collect_set("s").alias("extra"))
    return found.join(extra, "id", "left").select("row", "base", F.coalesce("extra", none).alias("extra"))


def _hide(text: Column, kind: str) -> Column:
    """``text`` with the valid matches of a kind replaced, where ``base`` has any."""
    number = KINDS.index(kind)

    def hidden(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda p, i: F.when((i % 2 == 1) & _valid(kind, p), f"[{kind}]").otherwise(p)), "")

    present = F.exists("base", lambda s: s["kind"] == number)
    return bind(text, lambda t: F.when(present, bind(_parts(t, PATTERNS[kind]), hidden)).otherwise(t))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each piece of personal data in ``text`` replaced by its kind in brackets; all rows stay.

    A control character U+0001 in a text with personal data becomes U+0002.
    """
    found = detect(docs, docs.columns)
    text = F.col("row.text").cast("string")
    for kind in PATTERNS:
        text = _hide(text, kind)
    text = F.aggregate("extra", text, lambda t, s: F.replace(t, s["value"], F.lit("[other]")))
    return found.withColumn("row", F.col("row").withField("text", text)).select("row.*")


def documents_with_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = detect(documents(spark, folder), ["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    digest = F.sha2(_named(F.col("base")).cast("binary"), 256).alias("base_sha256")
    return found.select("row.doc_id", *[count(kind) for kind in PATTERNS], digest, _named(F.concat("base", "extra")).alias("spans"))
