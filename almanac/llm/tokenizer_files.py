"""Encoders from tokenizer files, one per Python worker."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from almanac.llm.chunks import ChunkMemory


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return dict(zip([*visible, *hidden], [*visible, *range(256, 256 + len(hidden))], strict=True))


@lru_cache(maxsize=4)
def json_encoder(path: str, memory: int = 1_000_000) -> ChunkMemory:
    """Encodes by a byte-level ``tokenizers`` JSON file, without special tokens, and remembers up to ``memory`` chunks.

    A chunk of letters after at most one space is a single pre-token. It goes
    straight to the model, which takes half the time of the whole pipeline.
    Where the tokenizer changes letters, only ASCII ones do, in lower case.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenize, folds = tokenizer.model.tokenize, tokenizer.normalizer is not None
    drops_space = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0] == "a"
    table = byte_letters()

    def is_word(chunk: str) -> bool:
        word = chunk[1:] if chunk[0] == " " else chunk
        return word.isalpha() and (word.isascii() or not folds)

    def word_ids(chunk: str) -> bytes:
        word = chunk.lower() if folds else chunk
        if drops_space:
            word = word.lstrip(" ")
        return array("I", [token.id for token in tokenize(word.encode().decode("latin-1").translate(table))]).tobytes()

    def encode(chunks: list[str]) -> list[bytes]:
        other = [chunk for chunk in chunks if not is_word(chunk)]
        found = dict(zip(other, tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True))
        return [array("I", found[chunk].ids).tobytes() if chunk in found else word_ids(chunk) for chunk in chunks]

    return ChunkMemory(encode, memory)
