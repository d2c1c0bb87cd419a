"""A quality score learned from trusted good documents and unlabelled web text.

Only positives are trusted, so a classifier cannot simply be fitted against negatives.  The
share of good documents among the unlabelled is estimated first.  A logistic model then
minimises the non-negative unbiased risk: the loss on positives, plus the loss on unlabelled
text as if it were bad, less the part of it that the positives explain, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.arrays import text_slices, utf8_buffer, word_hashes
from courtline.session import share_package_with_workers

#: Characters whose share of a text is a feature; the last group is everything not ASCII.
GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"()-", "!?", "|<>{}[]\\/_=", "#$%&*@~^+`")
#: Texts much shorter than this many bytes say little, so their features count less.
FEW_BYTES = 100
LEARNING_RATE, STEPS, PENALTY = 0.05, 600, 1e-3


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: shares of character groups and repeated words, lengths, and last its reliability."""
    texts, lengths = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(texts), lengths)
    group = np.full(256, len(GROUPS), np.int64)
    for i, characters in enumerate(GROUPS):
        group[[ord(c) for c in characters]] = i
    width = len(GROUPS) + 1
    shares = np.bincount(owner * width + group[data], minlength=texts * width).reshape(texts, width) / np.maximum(lengths, 1)[:, None]
    words, ends = word_hashes(data, offsets)
    count = np.diff(ends)
    word_owner = np.repeat(np.arange(texts), count)
    again = (words[1:] == words[:-1]) & (word_owner[1:] == word_owner[:-1])
    repeated = np.bincount(word_owner[1:][again], minlength=texts) / np.maximum(count, 1)
    return np.column_stack([
        np.sqrt(shares), np.sqrt(repeated), np.minimum(lengths / np.maximum(count, 1), 40), lengths / (lengths + FEW_BYTES)
    ])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def descend(x: np.ndarray, gradient_of, steps: int = STEPS) -> np.ndarray:
    """Minimise by gradient steps scaled to each weight's recent gradients."""
    weights, mean, square = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        gradient = gradient_of(weights)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled scores.

    Above any threshold, unlabelled text holds at least the prior's share of what the
    positives hold, so the smallest ratio bounds the prior from above; thin tails are
    offset by a margin for chance.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.95, 96))
    held = (positive[:, None] >= cuts).mean(axis=0)
    also = (unlabelled[:, None] >= cuts).mean(axis=0)
    margin = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    best = ((also + margin) / held).argmin()
    return float(np.clip(also[best] / held[best], 0.01, 0.99))


class QualityModel:
    """A fitted linear model; `score` gives the probability that a text is good."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray):
        self.centre = self.scale = self.weights = None
        self.prior = 0.5
        if not len(positive) or not len(unlabelled):
            return
        both = np.vstack([positive, unlabelled])
        self.centre, self.scale = both.mean(axis=0), both.std(axis=0) + 1e-3
        p, u = self._scaled(positive), self._scaled(unlabelled)
        x = np.vstack([p, u])

        def told_apart(w: np.ndarray) -> np.ndarray:
            return -(p.T @ sigmoid(-p @ w)) / len(p) + (u.T @ sigmoid(u @ w)) / len(u) + PENALTY * w

        first = descend(x, told_apart, STEPS // 2)
        self.prior = prior = class_prior(p @ first, u @ first)

        def risk_gradient(w: np.ndarray) -> np.ndarray:
            on_p, on_u = p @ w, u @ w
            negative = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
            falling = (u.T @ sigmoid(on_u)) / len(u) - prior * (p.T @ sigmoid(on_p)) / len(p)
            if negative < 0:
                return -falling + PENALTY * w
            return falling - prior * (p.T @ sigmoid(-on_p)) / len(p) + PENALTY * w

        self.weights = descend(x, risk_gradient)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.centre) / self.scale, -8, 8) * x[:, -1:], np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.prior) if self.weights is None else sigmoid(self._scaled(x) @ self.weights)


def in_share(hashed: Column, share: float) -> Column:
    """Whether a 64-bit hash falls into a share of all hashes; shares down to a trillionth are told apart."""
    million = F.lit(1_000_000)
    return F.pmod(hashed, million) + F.pmod(F.floor(hashed / million), million) / million < share * 1_000_000


def collect_features(df: DataFrame, text: str, at_most: int, key: str = "doc_id") -> np.ndarray:
    """Features of about `at_most` texts; fewer if there are fewer.

    Rows are picked by a hash of key and text, so copies of a text are picked one by one.
    """
    share = min(1.0, at_most / max(1, df.count()))
    picked = df.where(in_share(F.xxhash64(key, text, F.lit(8)), share)).select(
        F.coalesce(F.col(text), F.lit("")).alias("text")
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = features(*utf8_buffer(batch.column("text"))).astype("<f4")
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["x"])

    found = [r["x"] for r in picked.mapInArrow(measure, "x binary").collect()]
    return np.array([np.frombuffer(x, "<f4") for x in found], float)


def learn_quality(trusted: DataFrame, unlabelled: DataFrame, text: str = "text", at_most: int = 8_000) -> QualityModel:
    """Fit on about `at_most` trusted and as many unlabelled texts; the bound keeps it on one machine."""
    share_package_with_workers(trusted.sparkSession)
    return QualityModel(collect_features(trusted, text, at_most), collect_features(unlabelled, text, at_most))


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row and the `score` of its whole text (null: empty)."""
    share_package_with_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    rows = df.select(*keep, F.col(text).alias("_text"))
    schema = T.StructType(rows.schema.fields[:-1]).add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            scores = shared.value.score(features(*utf8_buffer(batch.column("_text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*keep, "score"])

    return rows.mapInArrow(score, schema)


def learn_document_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents marked good and from unmarked ones; a fifth of all is never used."""
    used = docs.select("doc_id", "text").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    marks = labels.select("doc_id", "quality")
    trusted = used.join(marks.where("quality = 1"), "doc_id", "left_semi")
    return learn_quality(trusted, used.join(marks.where("quality IS NOT NULL"), "doc_id", "left_anti"))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_document_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
