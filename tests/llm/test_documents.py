"""Language, quality, toxicity, personal data and near copies on small made-up texts."""

import itertools
import random

import numpy as np
import pytest

from almanac.llm import language, near_duplicates, nearest, personal_data, quality, rules, toxicity
from almanac.llm.frames import documents, labels


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_groups_equal_brute_force(spark):
    # Made-up word lists: families of copies with more and more words replaced.
    rng = random.Random(5)
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for _ in range(6):
        base = words(rng, 120, 10_000)
        for edits in (0, 0, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for at in rng.sample(range(120), edits):
                copy[at] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, print string")
    found = near_duplicates.group(docs, ["doc_id"]).select("row.doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group[i]) for i in range(len(texts))]
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 40)).round(1)
    vectors[250:] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(50, None, 1), (100, [float("nan")] * 40, 1), (None, [0.0] * 40, 1)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")).collect()
    whole = np.floor(256 * vectors)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found)) == want


def test_personal_data_places_and_learned_pattern(spark):
    # Made-up addresses and numbers; the local numbers match no fixed pattern.
    texts = [f"word {i} account: user{i}@mail.example.com and more" for i in range(20)]
    texts += ["é\u0001 account: 555-01234 x", "4111 1111 1111 1111 or 4111 1111 1111 1112", "1.2.3.4 1.2.3.400", "+1 (212) 555-0100", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.detect(docs, ["doc_id"]).selectExpr("row.doc_id", "base", "extra").collect()}
    place = lambda spans: [(personal_data.KINDS[s["kind"]], s["start"], s["end"]) for s in spans]
    assert place(found[0]["base"]) == [("email", 16, 38)]
    assert place(found[20]["base"]) == [] and place(found[20]["extra"]) == [("other", 12, 21)]
    assert place(found[21]["base"]) == [("card", 0, 19)]
    assert place(found[22]["base"]) == [("ip", 0, 7)]
    assert place(found[23]["base"]) == [("phone", 0, 17)]
    assert place(found[24]["base"]) == place(found[25]["base"]) == []
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert hidden[0] == "word 0 account: [email] and more" and hidden[22] == "[ip] 1.2.3.400" and hidden[25] is None


def test_patterns_learned_from_new_identifiers(spark):
    # Made-up addresses and numbers: only customer numbers follow "customer:", and only some of those and tickets follow "ticket:".
    texts = [f"word {i} account: user{i}@mail.example.com and more" for i in range(20)]
    texts += [f"the account: 555-010{i} here" for i in range(10, 18)] + [f"the customer: 555-010{i} here" for i in range(10, 24)]
    texts += [f"a ticket: 555-010{i} there" for i in range(18, 30)] + [f"room 70000{i} of the house, of the city" for i in range(10, 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"] for r in personal_data.detect(docs, ["doc_id"]).where("size(extra) > 0").select("row.doc_id").collect()}
    assert found == set(range(20, 54))
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert hidden[41] == "the customer: [other] here" and hidden[53] == "a ticket: [other] there" and hidden[54] == texts[54]


def test_secrets_learned_from_random_strings(spark):
    # Made-up secrets: no fixed pattern knows them, and the last ones are too short to look random.
    rng = random.Random(4)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'{" ".join(words(rng, 5))} here token = "{secret()}" and on' for _ in range(30)]
    texts += ['the token = "12345abc" ends', "x" * 200 + " token =\n 1234567 ends", "a = 1234567 plain", "token 1234567 of many", "broken = 1234567"]
    texts += ["one token of many", f"checksum {secret()} of a file"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.detect(docs, ["doc_id"]).where("size(extra) > 0").selectExpr("row.doc_id", "size(extra) n").collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in range(32)]
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert hidden[30] == "the token = [other] ends" and hidden[32] == texts[32]


def test_language_of_held_out_documents(spark, data_dir):
    found = language.document_languages(spark, f"{data_dir}/sf0.01").join(documents(spark, f"{data_dir}/sf0.01"), "doc_id")
    assert found.where("held_out").selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r[0]["lang"] for r in odd.select(language.classify(odd.text, {"en": b"the"})).collect()} == {"und"}


def test_long_texts_keep_their_margin(spark):
    # Made-up words of two languages.
    rng = random.Random(2)
    one, two = ([("".join(rng.choices(letters_, k=7))) for _ in range(3000)] for letters_ in ("abcdefghij", "klmnopqrst"))
    known = {"one": " ".join(one).encode(), "two": " ".join(two).encode()}
    texts = [(n, " ".join(rng.choices(one, k=n))) for n in (5_000, 250_000)]
    docs = spark.createDataFrame(texts, "n int, text string")
    short, long = (r["found"] for r in docs.select("n", language.classify(docs.text, known).alias("found")).orderBy("n").collect())
    assert short["lang"] == long["lang"] == "one" and long["margin"] > 0.5 * short["margin"]


@pytest.mark.parametrize("job, mark, least", [(quality, "quality", 0.93), (toxicity, "toxic", 0.93)])
def test_held_out_labels(spark, data_dir, job, mark, least):
    folder = f"{data_dir}/sf0.01"
    found = job.scored_documents(spark, folder).join(labels(spark, folder), "doc_id").where("held_out")
    assert found.selectExpr(f"avg(int(predicted = {mark}))").first()[0] > least


def test_misspellings_and_quotations():
    lexicon = toxicity.Lexicon(["moron", "pathetic"], ["moran"])
    assert [lexicon.edits(w) for w in ("moron", "morom", "mroon", "patetic", "patheticc", "moran", "mor", "word")] == [0, 1, 1, 1, 1, None, None, None]
    hits = {"moron": 0}
    assert toxicity.abuse("you moron", hits) > toxicity.abuse('he said "you moron" twice', hits)


def test_one_misspelling_is_enough(spark):
    # Made-up texts: "moron" is learned as toxic; "boron" is an ordinary word that only unlabelled texts hold.
    toxic = [f"a{i} moron spoke" for i in range(80)]
    clean = [f"the c{i} river runs" for i in range(80)]
    other = [f"some d{i} boron melts" for i in range(9)] + ["what a morron", "what a morron", 'they said "morron" once', "a plain text"]
    docs = spark.createDataFrame(list(enumerate(toxic + clean + other)), "doc_id long, text string")
    marked = spark.createDataFrame([(i, int(i < 80)) for i in range(160)], "doc_id long, toxic int")
    found = docs.select("doc_id", toxicity.score(docs.text, toxicity.learn(docs, marked)).alias("score")).where("score >= 0.5")
    assert {r["doc_id"] for r in found.collect()} == {*range(80), 169, 170}


def test_rules_drop_symbols_and_repeats(spark):
    rng = random.Random(1)
    good = [" ".join(words(rng, 80)) for _ in range(60)]
    bad = [" ".join(w + "###" for w in words(rng, 80)), "again and again " * 40, "short", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(good + bad)], "doc_id long, text string, lang string, source string, n_words int")
    assert sorted(r["doc_id"] for r in rules.keep_good(docs).collect()) == list(range(60))
    assert rules.keep_good(docs.limit(0)).count() == 0


def test_groups_learn_their_own_limits(spark):
    # Made-up sources: one of notes full of signs, one of prose. The same text is ordinary in the first only.
    rng = random.Random(6)
    marked = lambda share: " ".join(w + "#" * (rng.random() < share) for w in words(rng, 200, 10_000))
    rows = [(marked(rng.uniform(0.2, 0.5)), "en", "notes") for _ in range(600)] + [(marked(0), "en", "prose") for _ in range(600)]
    probe = marked(0.4)
    rows += [(probe, "en", "notes"), (probe, "en", "prose"), (marked(0) + " one#", "en", "prose")]
    # Four equal lines are no reason in prose without any, twelve are.
    lines = lambda n: marked(0) + f"\n{rng.random()}" + "".join(f"\nline{i // 2}" for i in range(2 * n))
    rows += [(lines(4), "en", "prose"), (lines(12), "en", "prose"), (marked(0), None, None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    dropped = {r["doc_id"] for r in rules.judge(docs, ["doc_id"]).where("not kept").select("row.doc_id").collect()}
    assert dropped == {1201, 1204}
