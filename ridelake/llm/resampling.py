"""Draws documents that resemble a target collection, by importance resampling over hashed word pairs.

Features are single words and pairs of neighbours, and each falls into the
bucket of its CRC-32.  Words are found by an Aho-Corasick automaton over the
distinct words of a batch, each bounded by delimiters and carrying its CRC and
length.  A pair's CRC is composed from those of its two words, so no pair is
ever built as text or hashed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import by_length
from ridelake.llm.spans import whole_text
from ridelake.operators.ranking import number_rows

#: Bytes of UTF-8 as words see them: ASCII letters in small, digits and all that isn't ASCII stay, the rest delimits.
_SEEN = bytes(ord(c.lower()) if (c := chr(b)).isalnum() and b < 128 else b if b > 127 else 32 for b in range(256))
_END = "\n"


@cache
def _zeros_after(power: int) -> np.ndarray:
    """What appending 2**``power`` zero bytes does to a CRC-32, as a table for each of its bytes."""
    if power == 0:
        step = np.array([crc32(bytes([b])) for b in range(256)], np.uint64) ^ np.uint64(crc32(b"\0"))
        low = np.arange(256, dtype=np.uint64)
        return np.stack([step, low, low << np.uint64(8), low << np.uint64(16)])
    half = _zeros_after(power - 1)
    return np.stack([_with_zeros(_with_zeros(np.arange(256, dtype=np.uint64) << np.uint64(8 * i), half), half) for i in range(4)])


def _with_zeros(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    out = np.zeros_like(crc)
    for i in range(4):
        out ^= table[i][(crc >> np.uint64(8 * i) & np.uint64(255)).astype(np.intp)]
    return out


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts put together, from those of each and the second's length in bytes."""
    out = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        longer = (length >> power & 1).astype(bool)
        out[longer] = _with_zeros(out[longer], _zeros_after(power))
    return out ^ second


def word_payloads(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word of the texts in order: its text's number, CRC, CRC with a blank after it, and length in bytes."""
    # One character stands for one byte, so lengths are those of UTF-8.
    seen = [t.encode("utf-8", "surrogatepass").translate(_SEEN).decode("latin-1") for t in texts]
    words = sorted(set().union(*(t.split(" ") for t in seen)) - {""})
    coded = [w.encode("latin-1") for w in words]
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    dictionary.add_word(_END, 0)
    for i, word in enumerate(words, 1):
        dictionary.add_word(f" {word} ", i)
    dictionary.make_automaton()
    found = np.fromiter((i for _, i in dictionary.iter("".join(f" {t} {_END}" for t in seen))), np.int64)
    ends = found == 0
    text, found = np.cumsum(ends)[~ends], found[~ends] - 1
    crc = np.array([crc32(w) for w in coded], np.uint64)
    spaced = np.array([crc32(b" ", crc32(w)) for w in coded], np.uint64)
    length = np.array([len(w) for w in coded], np.int64)
    return text, crc[found], spaced[found], length[found]


def buckets_of(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bucket) of every feature, and the number of words of each text."""
    text, crc, spaced, length = word_payloads(texts)
    beside = text[1:] == text[:-1]
    pairs = joined_crc(spaced[:-1][beside], crc[1:][beside], length[1:][beside])
    every = np.concatenate([crc, pairs]) % np.uint64(buckets)
    return np.concatenate([text, text[1:][beside]]), every.astype(np.int64), np.bincount(text, minlength=len(texts))


def bucket_counts(documents: DataFrame, buckets: int, least_words: int = 0) -> tuple[np.ndarray, int]:
    """How many features of all ``documents`` fall into each bucket, and how many documents have ``least_words``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in by_length(batches):
            _, found, words = buckets_of(batch["text"].tolist(), buckets)
            total[:-1] += np.bincount(found, minlength=buckets)
            total[-1] += (words >= least_words).sum()
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    sums = whole_text(documents.select("text")).mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets + 1, np.int64)
    for r in sums.collect():  # one row per bucket
        out[r["bucket"]] = r["n"]
    return out[:-1], int(out[-1])


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket says for the target, in thousandths of a natural logarithm, rounded down."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every document; ``rank`` is null for those not drawn.

    A document's weight is the mean gain of its features, and a random share
    fixed by its id turns the weights into a draw without replacement (the
    Gumbel top-k trick).  ``percent`` of the documents with ``least_words``
    are drawn, by descending score, then by id.  A null text has no features
    and weight 0.  Repeated rows each count.
    """
    corpus, eligible = bucket_counts(documents, buckets, least_words)
    gain = gains(corpus, bucket_counts(target, buckets)[0])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_length(batches):
            text, found, words = buckets_of(batch["text"].tolist(), buckets)
            n = np.bincount(text, minlength=len(batch))
            sums = np.zeros(len(batch), np.int64)
            np.add.at(sums, text, gain[found])
            weight = sums // np.maximum(n, 1)
            chance = (batch["h"].to_numpy(np.int64) + 0.5) / 4294967296
            luck = [math.floor(-1000 * math.log(-math.log(c))) for c in chance.tolist()]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_features": n, "weight": weight, "score": weight + luck, "long_enough": words >= least_words})

    h = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), "doc_id"), 256), 1, 8), 16, 10).cast("long")
    rows = whole_text(documents.select(F.col("doc_id").cast("long"), "text")).withColumn("h", h)
    table = rows.mapInPandas(scored, "doc_id long, n_features long, weight long, score long, long_enough boolean")
    placed = number_rows(table, [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")], "rank", "long")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= percent * eligible // 100, F.col("rank")).alias("rank"))
