"""Token ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os

import tiktoken

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for the end of a text; its id follows the ranks.
SPECIAL = "<|endoftext|>"


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file (a base64 token and its rank per line) of the folder, by default TOKENIZER_DIR.

    Read on the driver and shipped to tasks with their code: under a megabyte.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return lines.read()


class TokenIds:
    """Encodes texts to lists of ids."""

    def __init__(self, ranks: bytes) -> None:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={SPECIAL: len(known)})

    def __call__(self, text: str) -> list[int]:
        if SPECIAL in text:
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)
