"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton is built over a sample of its text.  A new text is
cut greedily into phrases, each the longest match with anything in the sample; text of the
same language needs few long phrases, other text many short ones.  The phrases per byte
estimate the cross entropy, and the language that needs fewest wins.  How many phrases are usual
in a language is measured on sampled text parsed against the rest of the sample; a text that
needs far more than that does not read like the language at all.

The automata of all languages are merged into one transition table, so a whole batch of texts
advances one byte per vectorised step.  Long texts are parsed in spans of `SPAN` bytes,
side by side; a span border costs at most one extra phrase in every language alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.arrays import text_slices, utf8_buffer
from courtline.session import share_package_with_workers

UNDETERMINED = "und"
SPAN = 512
LANES = 8192
BREAK = 1 << 30
#: Text reads like a language up to this many times its usual phrases, and some more as short texts vary.
FAR, SPARE = 2, 8
#: Text that copies nothing needs at least about this many phrases per byte in any language.
LEAST_USUAL = 1 / 8


def suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 spell every substring."""
    edges: list[dict[int, int]] = [{}]
    suffix, depth, last = [-1], [0], 0
    for symbol in symbols:
        new = len(edges)
        edges.append({})
        depth.append(depth[last] + 1)
        suffix.append(0)
        state = last
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new
            state = suffix[state]
        if state >= 0:
            target = edges[state][symbol]
            if depth[target] != depth[state] + 1:
                split = len(edges)
                edges.append(dict(edges[target]))
                depth.append(depth[state] + 1)
                suffix.append(suffix[target])
                suffix[target] = split
                while state >= 0 and edges[state].get(symbol) == target:
                    edges[state][symbol] = split
                    state = suffix[state]
                target = split
            suffix[new] = target
        last = new
    return edges


class CrossParser:
    """Counts the phrases that texts need in each learned language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = [samples[name].encode() for name in self.languages]
        seen = np.unique(np.frombuffer(b"".join(texts), np.uint8))
        seen = seen[~self._is_gap(seen)]
        self.width = len(seen) + 2
        self.codes = np.full(256, self.width - 1, np.int64)
        self.codes[self._is_gap(np.arange(256))] = 0
        self.codes[seen] = np.arange(1, len(seen) + 1)
        tables, self.roots, size = [], [], 0
        for text in texts:
            edges = suffix_automaton(self.codes[np.frombuffer(text, np.uint8)].astype(np.uint8).tobytes())
            root = size * self.width
            restart = np.full(self.width, root | BREAK, np.int64)
            for symbol, target in edges[0].items():
                restart[symbol] = (root + target * self.width) | BREAK
            table = np.tile(restart.astype(np.int32), (len(edges), 1))
            state = np.repeat(np.arange(len(edges)), [len(e) for e in edges])
            symbol = np.fromiter((s for e in edges for s in e), np.int64, len(state))
            table[state, symbol] = root + self.width * np.fromiter((t for e in edges for t in e.values()), np.int64, len(state))
            tables.append(table.ravel())
            self.roots.append(root)
            size += len(edges)
        self.table = np.concatenate(tables) if tables else np.zeros(0, np.int32)

    @staticmethod
    def _is_gap(byte: np.ndarray) -> np.ndarray:
        """ASCII that is no letter; all of it counts as one separating symbol."""
        return (byte < 128) & ~(((byte | 32) >= 97) & ((byte | 32) <= 122))

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        texts = len(offsets) - 1
        spans = -(-np.diff(offsets) // SPAN)
        owner = np.repeat(np.arange(texts), spans)
        start = offsets[owner] + SPAN * (np.arange(len(owner)) - np.repeat(np.cumsum(spans) - spans, spans))
        length = np.minimum(offsets[owner + 1] - start, SPAN) if texts else start
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        codes = self.codes[data]
        totals = np.zeros((texts, len(self.languages)), np.int64)
        for first in range(0, len(order), LANES):
            at, left = start[first : first + LANES], length[first : first + LANES]
            live = np.searchsorted(-left, -np.arange(left[0]), "left")
            for column, root in enumerate(self.roots):
                state = np.full(len(at), root, np.int64)
                count = np.ones(len(at), np.int64)
                for step, n in enumerate(live):
                    moved = self.table.take(state[:n] + codes[at[:n] + step])
                    count[:n] += moved >> 30
                    state[:n] = moved & (BREAK - 1)
                totals[:, column] += np.bincount(owner[first : first + LANES], count, texts).astype(np.int64)
        return totals

    @staticmethod
    def predict(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text and its share of the evidence, by the phrases needed.

        Every phrase more than the best language needs divides a language's weight by e.
        Ties go to the language that sorts first.
        """
        best = counts.argmin(axis=1)
        weight = np.exp(np.maximum(counts.min(axis=1, keepdims=True) - counts, -700).astype(float))
        return best, 1 / weight.sum(axis=1)


def most_phrases(usual: np.ndarray | float, size: np.ndarray) -> np.ndarray:
    """Phrases up to which texts of `size` bytes read like a language."""
    return FAR * usual * size + SPARE


def cross_checked(samples: dict[str, str]) -> tuple[dict[str, str], dict[str, float]]:
    """The samples without lines that do not read like the others, and each language's usual phrases per byte.

    Every second line is parsed against the lines between; a single line is cut in two.  The
    upper quartile is taken as usual, so that neither near copies nor a few misfits decide.
    """
    lines = {n: t.split("\n") if "\n" in t else [t[: len(t) // 2], t[len(t) // 2 :]] for n, t in samples.items()}
    needed = {n: np.zeros(len(found)) for n, found in lines.items()}
    for part in (0, 1):
        parser = CrossParser({n: "\n".join(found[1 - part :: 2]) for n, found in lines.items()})
        tested = [(column, line) for column, n in enumerate(parser.languages) for line in lines[n][part::2]]
        owner = np.array([column for column, _ in tested], np.int64)
        counts = parser.phrases(*utf8_buffer(pa.array([line for _, line in tested], pa.string())))[np.arange(len(owner)), owner]
        for column, n in enumerate(parser.languages):
            needed[n][part::2] = counts[owner == column]
    kept, usual = dict(samples), {}
    for n, found in lines.items():
        size = np.array([len(line.encode()) for line in found])
        usual[n] = max(LEAST_USUAL, float(np.quantile(needed[n] / np.maximum(size, 1), 0.75)))
        if "\n" in samples[n]:
            fits = needed[n] <= most_phrases(usual[n], size)
            kept[n] = "\n".join(line for line, fit in zip(found, fits, strict=True) if fit)
    return kept, usual


def sample_languages(
    labelled: DataFrame, text: str, lang: str, texts: int = 60, chars: int = 1000
) -> dict[str, str]:
    """Up to `texts` different excerpts of `chars` characters for every language, picked by text hash.

    Copies of an excerpt have the same hash and would take places side by side, so each excerpt
    counts once.  The ranking keeps only the first rows of each language before the shuffle.  At
    most texts x chars characters per language reach the driver.  Each excerpt is one line.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.translate(F.lower(F.substring(text, 1, chars)), "\n", " ").alias("excerpt")
    ).dropDuplicates(["lang", "excerpt"]).withColumn("pick", F.xxhash64("excerpt"))
    order = Window.partitionBy("lang").orderBy("pick", "excerpt")
    picked = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)
    samples: dict[str, list[str]] = {}
    for row in picked.select("lang", "place", "excerpt").orderBy("lang", "place").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["excerpt"])
    return {name: "\n".join(excerpts) for name, excerpts in samples.items()}


def identify_language(
    df: DataFrame, samples: dict[str, str], text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The columns `keep` of every row with `lang_pred`, `score` (0 to 1) and `reads_like` of its whole text.

    `samples` maps each language to text written in it, one excerpt a line.  `reads_like` lists
    the languages in which the text needs no more phrases than their own text may; letter junk and
    text in a language that was not learned have none.  Null texts, texts without a letter,
    and every text when nothing was learned, get `und`, score 0 and no such language.
    """
    spark = df.sparkSession
    share_package_with_workers(spark)
    samples, usual = cross_checked(samples)
    model = spark.sparkContext.broadcast(CrossParser(samples))
    rows = df.select(*keep, F.when(F.col(text).rlike(r"\p{L}"), F.lower(text)).alias("_lowered"))
    schema = T.StructType(rows.schema.fields[:-1]).add("lang_pred", "string").add("score", "double").add("reads_like", T.ArrayType(T.StringType()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = model.value
        names = np.array([*parser.languages, UNDETERMINED], object)
        rates = np.array([usual[n] for n in parser.languages])
        for batch in text_slices(batches, "_lowered"):
            texts = batch.column("_lowered")
            known = ~np.asarray(texts.is_null().to_numpy(zero_copy_only=False))
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            fits = np.zeros((batch.num_rows, len(rates)), bool)
            if parser.languages:
                data, offsets = utf8_buffer(texts)
                counts = parser.phrases(data, offsets)
                found, share = parser.predict(counts)
                best[known], score[known] = found[known], share[known]
                fits = known[:, None] & (counts <= most_phrases(rates, np.diff(offsets)[:, None]))
            ends = pa.array(np.append(0, np.cumsum(fits.sum(axis=1))), pa.int32())
            reads_like = pa.ListArray.from_arrays(ends, pa.array(names[np.nonzero(fits)[1]], pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keep), pa.array(names[best], pa.string()), pa.array(score), reads_like],
                [*keep, "lang_pred", "score", "reads_like"],
            )

    return rows.mapInArrow(predict, schema)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    samples = sample_languages(docs.where(~held_out), "text", "lang")
    found = identify_language(docs, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
