"""Stretches of text that repeat the same few words over and over, found by seeds and extension.

Where a stretch repeats with period q, each of its words equals the one q places on.  Short grams
of words are indexed at the length that every long enough stretch is sure to share with itself, and
each gram is paired with its next occurrence in the document: their distance, the lag, is the period.
A pair is extended to the right as far as the words agree, unless an earlier extension at the same
lag has covered it.  Grams double in length for longer periods, and only places whose grams
occur again are looked at, so the work grows with the text and not with its repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.arrays import STEP, mix, text_slices, utf8_buffer
from courtline.llm.words import text_pieces
from courtline.session import share_package_with_workers

#: A stretch counts from this many repetitions of its period and this many words.
LEAST_EXPONENT, LEAST_WORDS = 4, 6
#: What a stretch of six equal words shares with itself one place on; longer periods share more.
SEED_WORDS = LEAST_WORDS - 1


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of grams from those of their two parts; the order of the parts counts."""
    return mix(mix(left + STEP) + right)


def agreement(words: np.ndarray, begin: int, lag: int) -> int:
    """The first place from `begin` on whose word differs from the one `lag` places further."""
    size = 64
    while begin + lag < len(words):
        ahead = words[begin + lag : begin + lag + size]
        differs = words[begin : begin + len(ahead)] != ahead
        if differs.any():
            return begin + int(differs.argmax())
        begin += len(ahead)
        size *= 2
    return begin


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of all maximal periodic stretches of the numbered words, by start, then period."""
    found = []
    size = SEED_WORDS
    grams = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for shift in range(size if len(grams) else 0):
        grams = joined(grams, words[shift : shift + len(grams)].astype(np.uint64))
    places = np.arange(len(grams))
    shortest = 1
    while len(places) and LEAST_EXPONENT * shortest <= len(words):
        order = places[np.argsort(grams[places], kind="stable")]
        again = grams[order[1:]] == grams[order[:-1]]
        seed, following = order[:-1][again], order[1:][again]
        lag = following - seed
        # A gram at least as long as the period occurs next exactly one period on.
        fits = np.flatnonzero((lag >= shortest) & (lag <= size))
        fits = fits[np.argsort(seed[fits])]
        covered: dict[int, int] = {}
        for begin, period in zip(seed[fits].tolist(), lag[fits].tolist(), strict=True):
            if begin >= covered.get(period, 0):
                end = covered[period] = agreement(words, begin, period)
                length = end - begin + period
                if length >= max(LEAST_WORDS, LEAST_EXPONENT * period):
                    found.append((begin, length, period))
        repeated = np.zeros(len(grams) + size, bool)
        repeated[seed] = repeated[following] = True
        grams = joined(grams[:-size], grams[size:])
        places = np.flatnonzero(repeated[: len(grams)] & repeated[size : size + len(grams)])
        shortest, size = size + 1, 2 * size
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def word_numbers(text: bytes) -> np.ndarray:
    """A number for every word of the text, equal for equal words."""
    numbers: dict[bytes, int] = {}
    parts = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in piece.split()), np.int32) for piece in text_pieces(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def without_repetitions(text: bytes, runs: np.ndarray, n_words: int) -> bytes:
    """The words joined by spaces, less those that only repeat the first period of a stretch."""
    edges = np.zeros(n_words + 1, np.int64)
    start, length, period = runs.T
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = (np.cumsum(edges[:-1]) == 0).tolist()
    left, seen = [], 0
    for piece in text_pieces(text):
        words = piece.split()
        left.append(b" ".join(compress(words, kept[seen : seen + len(words)])))
        seen += len(words)
    return b" ".join(filter(None, left))


def collapse_periodic_text(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every text.

    `runs` lists (start, length, period), counted in words, of every stretch of at least six words and four
    periods in which words one period apart are equal, the period being the smallest and no neighbouring
    word continuing it.  `collapsed` holds the words joined by spaces, with only the first period of each
    stretch left.  Words are runs without white space, and case counts.  Null, empty and blank
    texts have no runs and collapse to an empty text.  Rows count one by one, whatever their ids.
    """
    share_package_with_workers(df.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = utf8_buffer(batch.column("text"))
            runs, left = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                document = data[a:b].tobytes()
                words = word_numbers(document)
                runs.append(periodic_runs(words))
                left.append(without_repetitions(document, runs[-1], len(words)))
            ends = np.cumsum([0, *map(len, runs)])
            fields = [pa.array(c) for c in np.ascontiguousarray(np.concatenate(runs).T)]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(left, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(find, "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic stretches, the one with most repetitions, and digests of all and of the collapsed text."""
    found = collapse_periodic_text(docs)
    # Most repetitions first; among equals the least start, then the least period.
    order = F.transform("runs", lambda r: F.struct(
        (-(r["length"] / r["period"])).alias("exponent"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")
    ))
    top = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        F.col("id").alias("doc_id"), "n_runs", "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
