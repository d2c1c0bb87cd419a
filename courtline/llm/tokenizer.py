"""Byte-level BPE token ids from a public vocabulary file."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.json"
#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def tokenizer_dir(path: str | None = None) -> str:
    """The folder of vocabulary files: the argument, or else the TOKENIZER_DIR setting."""
    return path or os.environ["TOKENIZER_DIR"]


def byte_symbols() -> dict[str, int]:
    """The byte that each printable character stands for in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the code points from 256 on for all
    other bytes in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes whole texts; `end_id` is the id of the end-of-text marker."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as file:
            tokenizer = json.load(file)
        self.end_id = next(t["id"] for t in tokenizer["added_tokens"] if t["content"] == END_OF_TEXT)
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in t): i for t, i in tokenizer["model"]["vocab"].items() if t != END_OF_TEXT}
        self._coder = tiktoken.Encoding(
            "byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: self.end_id}
        )

    def ids(self, text: str, specials: bool = True) -> np.ndarray:
        """The ids of a text.  A marker written out in it becomes `end_id` only with `specials`."""
        allowed = {END_OF_TEXT} if specials else set()
        return self._coder.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
