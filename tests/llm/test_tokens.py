"""Encoding, packing and indexing of token ids, against the tokenizer libraries and the ids themselves."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from almanac.llm import packing, sentencepiece_bytes, token_index
from almanac.llm.tokenizer_files import json_encoder, vocabulary
from almanac.llm.wavelet import WaveletMatrix

# Made-up texts with odd white space, marks and letters.
TEXTS = [
    None, "", " ", "\n\n a  b\t\tc ", "it's I'll  'S", "a b \x1c c!\x1c", "é ́x", "x" * 3000, "日本語 テスト🙂 ok",
    "<|endoftext|> hi", "Σ ΑΣ İI", "3.5,a ,b .c _.d \"x\".", "word " * 5000, "same", "same",
]
SCHEMA = "doc_id long, text string, start string"


def rows():
    """Texts under ids from 1 on, an id that repeats, a missing one, and a column whose name clashes."""
    return [(i + 1, text, "x") for i, text in enumerate(TEXTS)] + [(3, "again", None), (None, "no id", None)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_ids_equal_whole_text_ids(name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    for text, ids in zip(TEXTS, json_encoder(vocabulary(name)).texts(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sentencepiece_ids_equal_tiktoken_ids():
    import tiktoken

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding(
        "ranks", pat_str=sentencepiece_bytes.PATTERN, mergeable_ranks=sentencepiece_bytes.read_ranks(path), special_tokens={}
    )
    for text, ids in zip(TEXTS, sentencepiece_bytes.encoder(path).texts(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text or "")


def test_decoding_gives_the_text_back(spark):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame(rows(), SCHEMA)
    ids = docs.select("text", sentencepiece_bytes.encode(docs.text, path).alias("ids"))
    for row in ids.select("text", sentencepiece_bytes.decode(ids.ids, path).alias("bytes")).collect():
        assert bytes(row["bytes"]).decode() == (row["text"] or "")


def test_pieces_cover_every_token_once(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    pieces = packing.pack(docs, vocabulary("word_bpe_49k.json"), length=64).collect()
    assert sum(p["length"] for p in pieces if p["doc_id"] == 13) == 5001
    sequences = {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at & (at - 1) == 0 and at <= 64
    assert packing.pack(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_balance_prefers_the_cheapest_sequence():
    pieces = packing.balance(np.array([6, 5, 3, 2]), 8, 1.0, 1.0)
    assert sorted((doc, size) for doc, _, size, _, _ in pieces) == [(0, 6), (1, 5), (2, 3), (3, 2)]
    together = {}
    for doc, _, _, sequence, _ in pieces:
        together.setdefault(sequence, set()).add(doc)
    assert sorted(map(sorted, together.values())) == [[0, 3], [1, 2]]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_wavelet_matrix_against_the_ids(n):
    ids = np.random.default_rng(n).integers(0, 40, n)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 6).to_bytes())
    assert matrix.ids().tolist() == ids.tolist()
    assert [matrix.access(i) for i in range(0, n, 97)] == ids[::97].tolist()
    for token in (0, 7, 39, 63):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, n // 3, n // 2) == ((places >= n // 3) & (places < n // 2)).sum()
        assert [matrix.occurrence(token, i) for i in range(len(places))] == places.tolist()


def test_index_reads_back_in_document_order(spark):
    path = vocabulary("byte_bpe_50k.json")
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = token_index.token_digests(token_index.index(docs, path)).orderBy("start").collect()
    ids = [row["doc_id"] for row in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    at = 0
    sums = {}
    for row in found:
        assert row["start"] == at
        at += row["n_tokens"]
        sums.setdefault(row["doc_id"], set()).add(row["ids_crc32"])
    encoded = json_encoder(path).texts(TEXTS)
    for i, ids in enumerate(encoded):
        assert zlib.crc32(ids + np.array([2], "<u4").tobytes()) in sums[i + 1]
    assert token_index.token_digests(token_index.index(docs.limit(0), path)).count() == 0
