"""Aligned tokens of two tokenizers against whole texts encoded by the libraries and compared end by end."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from almanac.llm import token_alignment
from almanac.llm.tokenizer_files import vocabulary

# Made-up texts with odd white space, marks and letters.
TEXTS = [
    None, "", " ", "a", "\n\n a  b\t\tc ", "a\t  b \n c\r\n\td;\r\n  e", "it's I'll  'S", "x" * 3000, "日本語 テスト🙂 ok", "<|endoftext|> <s> <0x0A>",
    "a ▁ b", "x². y²,z a².b,", "word " * 3000, "é ́x\x1c y\x00z", "the same words", "the same words", "if (x) {\r\n    return [];\r\n}",
]


def brute(text, a, b):
    """Ids of the whole text by both tokenizers, cut wherever both have produced the same bytes."""
    if not text:
        return 0, 0, [], []
    whole = (" " + text).encode()
    letters = {chr(letter): byte for byte, letter in token_alignment.byte_letters().items()}
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = b.encode(text)
    a_parts = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_parts = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_parts) == b"".join(b_parts) == whole:
        return 0, 0, [], []
    ends = lambda parts: list(itertools.accumulate(map(len, parts)))
    a_ends, b_ends = ends(a_parts), ends(b_parts)
    groups, links, last = [], [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        inside = lambda ids, at, last=last, end=end: ",".join(str(i) for i, e in zip(ids, at, strict=True) if last < e <= end)
        groups.append(inside(a_ids, a_ends) + "|" + inside(b_ids, b_ends))
        links.append((a_ids[a_ends.index(end)], b_ids[b_ends.index(end)]))
        last = end
    return len(a_ids), len(b_ids), groups, links


def test_cuts_of_made_up_lists():
    rng = random.Random(4)
    for size in [0, 1, 2, 3, 5, 9, 30] * 30:
        a, b = (sorted(rng.sample(range(60), rng.randint(0, size))) for _ in range(2))
        want = [(a.index(x), b.index(x)) for x in sorted(set(a) & set(b))]
        assert list(zip(*token_alignment.shared_cuts(np.array(a), np.array(b)), strict=True)) == want


@pytest.mark.parametrize("rows", [TEXTS, []])
def test_alignment_of_whole_texts(spark, tmp_path, rows):
    a = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(rows)], "doc_id long, text string, links string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = [brute(text, a, b) for text in rows]
    count = Counter(link for *_, links in want for link in links)
    highest = {}
    for (_, token), n in count.items():
        highest[token] = max(highest.get(token, 0), n)
    expected = []
    for i, (n_a, n_b, groups, links) in enumerate(want):
        best = sum(count[link] == highest[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append((i, n_a, n_b, len(groups), len(links), best, sum(count[link] for link in links), digest))
    found = token_alignment.aligned_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == expected
