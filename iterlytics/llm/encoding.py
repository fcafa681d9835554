"""Byte-level token ids from a rank file, equal to those of the tokenizers library for the same vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The string that the vocabulary reads as one token wherever it stands, and its id.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: White space too long for that pattern's lookahead; its last character goes with the word behind it.
LONG_SPACE = regex.compile(r"((?<!\p{White_Space})\p{White_Space}{100000,}(?!\P{White_Space}))")


class Encoder:
    """Byte-level BPE from a rank file: lines of a base64 token and its id."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.text, self.unsplit = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (SPLIT, "(?s).+")
        )
        #: UTF-8 bytes of each token.
        self.n_bytes = np.zeros(max(max(ranks.values()), END_OF_TEXT_ID) + 1, np.int64)
        self.n_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.n_bytes[END_OF_TEXT_ID] = len(END_OF_TEXT)

    def __call__(self, text: str) -> list[int]:
        if END_OF_TEXT not in text:
            return self._ordinary(text)
        first, *rest = map(self._ordinary, text.split(END_OF_TEXT))
        return first + [i for part in rest for i in (END_OF_TEXT_ID, *part)]

    def _ordinary(self, text: str) -> list[int]:
        if len(text) < 100_000:
            return self.text.encode_ordinary(text)
        parts = LONG_SPACE.split(text)
        return [i for k, part in enumerate(parts) for i in (self.unsplit if k % 2 else self.text).encode_ordinary(part)]


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> Encoder:
    """The same encoder for all tasks of a worker."""
    return Encoder(vocabulary)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
