"""Vector codes against the same rounds in plain whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from almanac.llm import vector_codes


def brute(rows, parts=8, size=16, rounds=6):
    """Codes, errors and codebooks of ``rows`` (id, whole components), by comparing every part with every entry."""
    width = len(rows[0][1]) if rows else 0
    cut = lambda v, p: v[p * width // parts : (p + 1) * width // parts]
    first = [v for _, v in sorted(rows, key=lambda r: (r[0] is None, r[0]))[:size]]
    books = [[cut(v, p) for v in first] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v, p: min((distance(cut(v, p), entry), i) for i, entry in enumerate(books[p]))
    for _ in range(rounds):
        chosen = [[nearest(v, p)[1] for _, v in rows] for p in range(parts)]
        for p in range(parts):
            for entry in range(len(first)):
                own = [cut(v, p) for (_, v), c in zip(rows, chosen[p], strict=True) if c == entry]
                if own:
                    books[p][entry] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    final = [[nearest(v, p) for p in range(parts)] for _, v in rows]
    codes = ["".join(f"{i:02x}" for _, i in row) for row in final]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return codes, [sum(d for d, _ in row) for row in final], digest


@pytest.mark.parametrize("n, scale", [(400, 1.0), (400, 1e5), (9, 1.0)])
def test_codes_equal_brute_force(spark, tmp_path, monkeypatch, n, scale):
    monkeypatch.setattr(vector_codes, "BLOCK", 90)
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 24)).round(2) * scale
    x[n // 2 : n // 2 + n // 3] = x[0]
    good = [(i if i else None, None if i % 5 == 0 else i % 3, v.tolist()) for i, v in enumerate(x)]
    bad = [(900, 1, None), (901, 1, [math.nan] * 24), (902, 1, [1.0, None] * 12), (903, 1, [math.inf] * 24)]
    rows = [(*r, "x") for r in good + bad]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, code string").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, digest = brute([(i, [math.floor(4096 * v) for v in vector]) for i, _, vector in good])
    by_label = {}
    for (_, label, _), error in zip(good, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    fits = lambda value: value if value < 1 << 63 else None
    want = [(i, code, fits(error), fits(by_label[label]), digest) for (i, label, _), code, error in zip(good, codes, errors, strict=True)]
    found = vector_codes.coded_embeddings(spark, str(tmp_path)).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)


def test_lengths_have_their_own_codebooks(spark):
    rows = [(i, [float(i)] * (8 if i % 2 else 3)) for i in range(40)] + [(99, [])]
    coded, books = vector_codes.encode(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert coded.count() == 41 and {width: entries.shape for width, entries in books.items()} == {0: (1, 0), 3: (16, 3), 8: (16, 8)}


def test_empty_table(spark):
    coded, books = vector_codes.encode(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert coded.count() == 0 and books == {}
