"""Words of very long texts, a bounded piece at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE_BYTES = 1 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def text_pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """The text cut at white space into pieces of about `size` bytes; a longer word stays whole."""
    begin = 0
    while begin < len(text):
        blank = BLANK.search(text, begin + size)
        end = blank.end() if blank else len(text)
        yield text[begin:end]
        begin = end
