"""BPE encoding as a streaming transducer with bounded lookahead, and incremental decoding.

Merges are applied in order of rank, so what follows a token can only change it through a
chain of merges of falling rank.  The longest such chain, computed once from the merge list,
bounds how many symbols must be seen before a token is final.  A word of any length is
therefore encoded with a buffer of constant size.  Words that fit the buffer whole need no
lookahead, so the new ones of a batch are merged side by side.  Decoding feeds the bytes of each token
to an incremental UTF-8 decoder, which holds back a character until it is complete.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.arrays import text_slices
from courtline.llm.tokenizer import byte_symbols, tokenizer_dir
from courtline.session import share_package_with_workers

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
REMEMBERED = 300_000
#: Words of at most this many characters fit the buffer whole; they are encoded together and remembered.
SHORT = 64
#: The rank of symbols that never merge.
NEVER = 1 << 30
#: Characters that end a word; Python also counts U+001C to U+001F, which are symbols here.
SPACES = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATOR_CONTROLS = regex.compile(r"[\x1c-\x1f]")


def sufficient_lookahead(merges: Iterable[tuple[str, str]], length: dict[str, int]) -> int:
    """Symbols after a token's end that can still change it, at most, for merges in rank order.

    A token is lost when it merges with what follows, which must exist by then; and it
    exists only if its own right part did.  Both depend on merges of lower rank alone.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        beyond = reach.get(right, 0)
        reach[left] = max(reach.get(left, 0), length[right] + beyond)
        reach[left + right] = max(reach.get(left + right, 0), beyond)
    return max(reach.values(), default=0)


class WordBpe:
    """Encodes words into ids, holding at most `buffer` symbols of a word at a time."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as file:
            tokenizer = json.load(file)
        model = tokenizer["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        length = {t: len(t) - (len(WORD_END) - 1) * t.endswith(WORD_END) - t.endswith(WORD_END) for t in self.vocabulary}
        self.lookahead = sufficient_lookahead(merges, length)
        self.buffer = 2 * (self.lookahead + max(length.values(), default=1))
        self.symbol = {byte: character for character, byte in byte_symbols().items()}
        self.known: dict[str, list[int]] = {}
        ids = self.vocabulary
        self.plain, self.closing = (np.array([ids[self.symbol[b] + end] for b in range(256)]) for end in ("", WORD_END))
        keys = np.array([ids[a] * len(ids) + ids[b] for a, b in merges])
        self.pair_rank = np.argsort(keys)
        self.pair_key = keys[self.pair_rank]
        self.pair_token = np.array([ids[a + b] for a, b in merges])
        self.specials = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.marker = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self.word = regex.compile(next(
            step["pattern"]["Regex"] for step in tokenizer["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"
        ))
        self.tokens = {i: t for t, i in (self.vocabulary | self.specials).items()}

    def merged(self, parts: list[str]) -> list[str]:
        """Merge a few symbols in place, lowest rank first and leftmost among equals."""
        rank_of = self.ranks.get
        ranks = list(map(rank_of, zip(parts, parts[1:], strict=False), repeat(NEVER)))
        while ranks and (rank := min(ranks)) < NEVER:
            i = ranks.index(rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NEVER)
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NEVER)
        return parts

    def word_ids(self, word: str) -> Iterator[int]:
        """Emit a word's ids as soon as no later symbol can change them."""
        data, held, at = word.encode(), [], 0
        while at < len(data):
            taken = data[at : at + self.buffer - len(held)]
            at += len(taken)
            held += map(self.symbol.__getitem__, taken)
            if at == len(data):
                held[-1] += WORD_END
                yield from (self.vocabulary[t] for t in self.merged(held))
                return
            final = 0
            for token in self.merged(list(held)):
                if final + len(token) > len(held) - self.lookahead:
                    break
                final += len(token)
                yield self.vocabulary[token]
            held = held[final:]

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode the short words of many runs side by side, one merge per word and step."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = {w for c in chunks if c[0] != " " for w in self.word.findall(c) if len(w) <= SHORT}
        words = [w for w in found if w not in self.known]
        if not words:
            return
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data])
        flat = np.frombuffer(b"".join(data), np.uint8)
        tokens, ends = self.plain[flat], np.cumsum(lengths) - 1
        tokens[ends] = self.closing[flat[ends]]
        owner = np.repeat(np.arange(len(words)), lengths)
        done = []
        while len(tokens):
            key = tokens[:-1] * len(self.vocabulary) + tokens[1:]
            place = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
            merges = (self.pair_key[place] == key) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(merges, self.pair_rank[place], NEVER), NEVER)
            start = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(owner))))
            at = np.flatnonzero((rank == best) & (rank < NEVER))
            at = at[np.diff(owner[at], prepend=-1) > 0]
            tokens[at] = self.pair_token[rank[at]]
            final = best == NEVER
            done.append((owner[final], tokens[final]))
            left = ~final
            left[at + 1] = False
            tokens, owner = tokens[left], owner[left]
        owner, tokens = (np.concatenate(part) for part in zip(*done, strict=True))
        ids = tokens[np.argsort(owner, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(owner)).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, [0, *ends], ends, strict=False))

    def chunks(self, text: str) -> list[str]:
        """The text's runs without white space, normalised; a special token follows a space."""
        found: list[str] = []
        for i, part in enumerate(self.marker.split(text)):
            if i % 2:
                found.append(" " + part)
                continue
            part = part if part.isascii() else unicodedata.normalize("NFC", part)
            lowered = part.replace("Σ", "σ").lower()
            found += filter(None, SPACES.split(lowered)) if SEPARATOR_CONTROLS.search(lowered) else lowered.split()
        return found

    def chunk_ids(self, chunk: str) -> list[int]:
        if chunk[0] == " ":
            return [self.specials[chunk[1:]]]
        found: list[int] = []
        for word in self.word.findall(chunk):
            ids = self.known.get(word)
            if ids is None:
                ids = list(self.word_ids(word))
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                if len(word) <= SHORT:
                    self.known[word] = ids
            found += ids
        return found

    def encode(self, text: str) -> Iterator[int]:
        """The ids of a text, one after another."""
        for chunk in self.chunks(text):
            yield from self.chunk_ids(chunk)


class TokenDecoder:
    """Turns ids into text as they arrive; a character is given out once all its bytes are in."""

    def __init__(self, pieces: dict[int, bytes], separator: bytes = b""):
        self._pieces, self._separator, self._begun = pieces, separator, False
        self._decoder = codecs.getincrementaldecoder("utf-8")("replace")

    @classmethod
    def spelling(cls, coder: WordBpe) -> TokenDecoder:
        """Writes each token as the vocabulary spells it, with a space between tokens."""
        return cls({i: t.encode() for i, t in coder.tokens.items()}, b" ")

    @classmethod
    def reading(cls, coder: WordBpe) -> TokenDecoder:
        """Writes the text that the tokens stand for, with a space after each word."""
        byte = byte_symbols()
        special = set(coder.specials)
        return cls({
            i: (t + " ").encode() if t in special else bytes(byte[c] for c in t.removesuffix(WORD_END)) + b" " * t.endswith(WORD_END)
            for i, t in coder.tokens.items()
        })

    def feed(self, ids: Iterable[int]) -> str:
        data = self._separator.join(map(self._pieces.__getitem__, ids))
        if data and self._begun:
            data = self._separator + data
        self._begun = self._begun or bool(data)
        return self._decoder.decode(data)

    def finish(self) -> str:
        """The rest; the decoder is then ready for another text."""
        self._begun = False
        return self._decoder.decode(b"", True)


class TextDigests:
    """Encodes and decodes texts; frequent runs of characters are handled once and remembered."""

    def __init__(self, folder: str):
        self._coder = WordBpe(folder)
        self._decoder = TokenDecoder.spelling(self._coder)
        self._known: dict[str, tuple[int, bytes, bytes]] = {}

    def _chunk(self, chunk: str) -> tuple[int, bytes, bytes]:
        """A run's number of ids, its ids in decimal and its decoded tokens."""
        ids = self._coder.chunk_ids(chunk)
        found = len(ids), " ".join(map(str, ids)).encode(), (self._decoder.feed(ids) + self._decoder.finish()).encode()
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        if len(chunk) <= SHORT:
            self._known[chunk] = found
        return found

    def of(self, texts: Iterable[str]) -> Iterator[tuple[int, str, str]]:
        """For each text the number of ids, and the digests of the ids and of the decoded text."""
        split = [self._coder.chunks(text) for text in texts]
        self._coder.learn({c for chunks in split for c in chunks}.difference(self._known))
        for chunks in split:
            found = [self._known.get(c) or self._chunk(c) for c in chunks]
            ids, decoded = (hashlib.sha256(b" ".join([f[i] for f in found])).hexdigest() for i in (1, 2))
            yield sum([f[0] for f in found]), ids, decoded


@lru_cache(maxsize=1)
def text_digests(folder: str) -> TextDigests:
    """One coder per Python worker, so that later tasks find the vocabulary loaded and words known."""
    return TextDigests(folder)


def encoded_documents(df: DataFrame, key: str = "doc_id", text: str = "text", vocabulary_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every whole text (null: empty).

    The digests cover the decimal ids and the decoded tokens, each joined by one space.
    """
    share_package_with_workers(df.sparkSession)
    folder = tokenizer_dir(vocabulary_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = text_digests(folder)
        for batch in text_slices(batches, "text"):
            out = list(digests.of(value.as_py() or "" for value in batch.column("text")))
            counts, ids, decoded = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents."""
    return encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
