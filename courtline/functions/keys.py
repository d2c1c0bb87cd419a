"""Surrogate keys hashed from natural-key text.

The default key is Spark's 32-bit Murmur3 (seed 42) of the key's UTF-8 text, so every
table that hashes the same text gets the same key without a lookup.  A NULL key text,
or a composite with a NULL part, hashes to the seed, 42.  The hash is of text, so `10`
and `10.0` give different keys.  About n^2 / 2^33 pairs of n distinct texts collide;
the 64-bit xxHash64 variant makes that practically impossible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the parts of a composite natural key before hashing.
KEY_SEPARATOR = ":"


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def surrogate_key(c: Column | str) -> Column:
    """Signed 32-bit Murmur3 hash (seed 42) of the text; NULL gives 42."""
    return F.hash(_text(c))


def composite_key(*parts: Column | str) -> Column:
    """32-bit key of the parts joined by ':'; any NULL part gives 42."""
    return F.hash(_joined(parts))


def wide_key(c: Column | str) -> Column:
    """Signed 64-bit xxHash64 (seed 42) of the text; NULL gives 42."""
    return F.xxhash64(_text(c))


def wide_composite_key(*parts: Column | str) -> Column:
    """64-bit key of the parts joined by ':'; any NULL part gives 42."""
    return F.xxhash64(_joined(parts))


def _joined(parts) -> Column:
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(KEY_SEPARATOR))
        cols.append(_text(p))
    # concat (not concat_ws) so that a NULL part makes the whole text NULL.
    return F.concat(*cols)
