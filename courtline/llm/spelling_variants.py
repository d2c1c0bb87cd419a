"""Words that look like misspellings of much more frequent ones.

Words that differ by one letter are found with pivotal grams.  Letter pairs are ordered from rare
to common; a word's prefix is its three rarest ones, and its pivots are two of these that do not
overlap.  One edit spoils one pivot at most, so the other stands in the near word as well, at
the same place or one beside it, and within that word's prefix if its prefix reaches as far.
Pivots are therefore joined with prefixes on the pair, its place and the word's length.  As the edit lies to
one side of the pivot, the words agree on its other side; what passes that test is verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.arrays import text_slices, utf8_buffer
from courtline.llm.words import text_pieces
from courtline.session import run_dir, share_package_with_workers

#: Letters after A to Z are made lower case; with 90 of them there are at most 8,100 pairs.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Different words a task counts before it passes them on.
HELD_WORDS = 200_000
#: Pivots that meet the prefixes of one key in one task; more are split into blocks.
BLOCK_PIVOTS = 2_000
#: How much longer the near word is, and how much later the pivot stands in it.
SHIFTS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))


def count_words(df: DataFrame, text: str, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) of all words of the column, counted within tasks before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            long = [(w, n) for w, n in counts.items() if len(w) >= least_letters]
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in long], pa.string()), "n": pa.array([n for _, n in long], pa.int64())})

        for batch in text_slices(batches, "text"):
            data, offsets = utf8_buffer(batch.column("text"))
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                for piece in text_pieces(data[a:b].tobytes().lower()):
                    counts.update(LETTERS.findall(piece.decode()))
            if len(counts) >= HELD_WORDS:
                yield rows()
                counts.clear()
        yield rows()

    counted = df.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def prefix_and_pivots(word: str, ranks: dict[str, int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """The (place, rank) of the word's three rarest letter pairs, ties included, and of its two pivots.

    The pivots are the two pairs of the prefix that do not overlap and are rarest together: going
    through the places, each pair is joined with the rarest one that ended before it.
    """
    pairs = [(place, ranks[word[place : place + 2]]) for place in range(len(word) - 1)]
    last = sorted(rank for _, rank in pairs)[2]
    prefix = [pair for pair in pairs if pair[1] <= last]
    rarest: list[tuple[int, int] | None] = [None] * (len(word) + 1)
    best: tuple[int, list[tuple[int, int]]] | None = None
    at = dict(prefix)
    for place in range(len(word) - 1):
        before, rank = rarest[place], at.get(place)
        if before and rank is not None and (best is None or rank + before[1] < best[0]):
            best = rank + before[1], [before, (place, rank)]
        # rarest[p] is the rarest pair that ends before place p
        rarest[place + 2] = min(filter(None, (rarest[place + 1], (place, rank) if rank is not None else None)), key=lambda pair: pair[1], default=None)
    return prefix, best[1]


def sides(word: str, place: int) -> tuple[int, int]:
    """Checksums of what stands before and after the letter pair at the place."""
    return zlib.crc32(word[:place].encode()), zlib.crc32(word[place + 2 :].encode())


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of different words, of four letters or more, that differ by one letter put in, left out or replaced."""
    spark = words.sparkSession
    folder = run_dir(spark, "near-words")
    pair = F.expr("explode(array_distinct(transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))))")
    frequency = words.select(pair.alias("pair")).groupBy("pair").count().orderBy("count", "pair")
    ranks = {row["pair"]: rank for rank, row in enumerate(frequency.collect())}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                prefix, pivots = prefix_and_pivots(word, ranks)
                last = max(rank for _, rank in prefix)
                for place, rank in prefix:
                    rows.append((word, last, *sides(word, place), False, rank, place, len(word)))
                for place, rank in pivots:
                    around = sides(word, place)
                    rows += [(word, last, *around, True, rank, place + later, len(word) + longer) for longer, later in SHIFTS]
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    key = ["gram", "place", "letters"]
    types = [("word", pa.string()), ("last", pa.int32()), ("left", pa.int64()), ("right", pa.int64()), ("pivot", pa.bool_()), *((c, pa.int32()) for c in key)]
    schema = pa.schema(types)
    words.select("word").mapInArrow(
        index, "word string, last int, left long, right long, pivot boolean, gram int, place int, letters int"
    ).write.parquet(f"{folder}/index")
    indexed = spark.read.parquet(f"{folder}/index")
    sizes = indexed.groupBy(*key).agg(F.count_if("pivot").alias("pivots"), F.count_if(~F.col("pivot")).alias("others")).where("pivots > 0 AND others > 0")
    indexed = indexed.join(sizes.select(*key, F.ceil(F.col("pivots") / BLOCK_PIVOTS).cast("int").alias("blocks")), key)
    # A stated number of partitions keeps small rows with much work from being gathered into few tasks.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pivots, others = (
        rows.select(*key, number.alias("block"), F.col("word").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("last", "left", "right")))
        for rows, number, name in ((indexed.where("pivot"), block, "a"), (indexed.where("NOT pivot"), all_blocks, "b"))
    )
    key = [*key, "block"]
    met = pivots.repartition(partitions, *key).hint("merge").join(others.repartition(partitions, *key), key)
    one_side = (F.col("left_a") == F.col("left_b")) | (F.col("right_a") == F.col("right_b"))
    found = met.where((F.col("last_a") <= F.col("last_b")) & one_side & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")
    return found.union(found.select("b", "a")).distinct()


def spelling_variants(df: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts with enough letters and occurrences.

    Words are runs of Latin letters (A to Z in lower case, others as they are), counted over all texts.
    `n_near` counts the words that differ by one letter put in, left out or replaced.  The most frequent of them, the
    first in code-point order among equals, is the word's `form` if it occurs at least `times` as often; `root` is
    where following the forms ends, the word itself if it has none.  Null and empty texts have no words.
    """
    if least_letters < 4 or times < 2:
        raise ValueError("words need at least 4 letters, and forms at least twice the occurrences")
    spark = df.sparkSession
    share_package_with_workers(spark)
    folder = run_dir(spark, "spelling")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(count_words(df, text, least_letters, least_count), "words")
    near = near_words(words).join(words.withColumnsRenamed({"word": "b", "n": "n_b"}), "b")
    # The least of (-n, word) is the most frequent word, the first in code-point order among equals.
    best = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), "b")).alias("best"))
    likely = -F.col("best.less") >= times * F.col("n")
    rows = stored(
        words.join(best.withColumnRenamed("a", "word"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(likely, F.col("best.b")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n"),
        ), "rows"
    )
    # Every round doubles how far the forms are followed; each step multiplies the occurrences, so few rounds end it.
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    attempt, moved = 0, True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{attempt}")
        roots, moved = followed.select("word", "root"), not followed.where("moved").isEmpty()
        attempt += 1
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
