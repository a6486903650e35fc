"""The search within one block of vectors."""

import numpy as np

from almanac.llm.nearest import top


def test_query_from_elsewhere_drops_a_single_vector():
    vectors = np.zeros((3, 32))
    vectors[:2, :16] = [[3.0], [5.0]]
    query = np.ones((1, 32))
    [(best, scores)] = top(query, np.array([9]), vectors, np.arange(3), np.arange(3), 2)
    assert best.tolist() == [1, 0] and scores.tolist() == [80.0, 48.0]


def test_large_vectors_are_scored_exactly():
    # Sums of such products need more digits than doubles have.
    rng = np.random.default_rng(7)
    vectors = np.floor(rng.normal(size=(80, 48)) * 256)
    vectors[:20] = np.floor(rng.normal(size=(20, 48)) * 3) + 256_000_000.0
    vectors[5] = vectors[4]
    vectors[20] = 9.2e18
    found = top(vectors, np.arange(80), vectors, np.arange(80), np.arange(80), 5)
    for q, (best, scores) in enumerate(found):
        exact = {i: sum(int(a) * int(b) for a, b in zip(vectors[q], v, strict=True)) for i, v in enumerate(vectors) if i != q}
        assert best.tolist() == sorted(exact, key=lambda i: (-exact[i], i))[:5]
        assert [int(s) for s in scores] == [exact[i] for i in best]
