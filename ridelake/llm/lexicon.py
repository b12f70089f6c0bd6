"""A word lexicon for byte-pair encoding: a minimal acyclic transducer in one memory-mapped file.

Frequent words are compiled into an automaton whose states share common
beginnings and endings.  Each edge carries how many words come before it, so
the path of a word adds up to its number, which leads to its token ids.  Words
outside the lexicon are merged exactly.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import by_length
from ridelake.llm.bpe import as_bytes, encoder
from ridelake.llm.spans import whole_text


def compile_lexicon(entries: dict[str, bytes]) -> np.ndarray:
    """The automaton for words and their ids (little-endian unsigned 32-bit) as one array of integers."""
    known: dict[tuple, int] = {}
    states: list[tuple[bool, list[tuple[int, int]]]] = []
    counts: list[int] = []

    def settle(node: list) -> int:
        """The number of the state equal to ``node``; its own children are settled already."""
        final, edges = node
        key = (final, tuple(edges))
        if key not in known:
            known[key] = len(states)
            states.append((final, edges))
            counts.append(final + sum(counts[to] for _, to in edges))
        return known[key]

    path: list[list] = [[False, []]]  # the nodes of the latest word, not yet settled
    last = b""
    coded = {w.encode(): ids for w, ids in entries.items() if w}
    words = sorted(coded)
    for word in [*words, b""]:
        shared = len(os.path.commonprefix([word, last]))
        for at in range(len(last), shared, -1):
            path[at - 1][1].append((last[at - 1], settle(path.pop())))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = path[-1][0] or bool(word)
        last = word
    root = settle(path[0])
    keys, targets, skips = [], [], []
    for state, (final, edges) in enumerate(states):
        before = int(final)
        for byte, to in edges:
            keys.append(state * 256 + byte)
            targets.append(to)
            skips.append(before)
            before += counts[to]
    ids = [np.frombuffer(coded[w], "<u4") for w in words]
    starts = np.cumsum([0, *map(len, ids)])
    finals = [final for final, _ in states]
    head = [root, len(keys), len(states), len(words)]
    return np.concatenate([np.asarray(x, np.int64) for x in (head, keys, targets, skips, finals, starts, np.concatenate(ids) if ids else [])])


class Lexicon:
    """Looks many words up at once in a compiled array, which may be memory-mapped."""

    def __init__(self, data: np.ndarray):
        self.root, edges, states, words = data[:4].tolist()
        parts = np.cumsum([4, edges, edges, edges, states, words + 1])
        self.keys, self.targets, self.skips, self.finals, self.starts = (data[a:b] for a, b in zip(parts, parts[1:]))
        self.ids = data[parts[-1] :]

    def lookup(self, words: list[str]) -> dict[str, bytes]:
        """Ids of the words that the lexicon holds."""
        if not words or not len(self.keys):
            return {}
        raw, lengths = as_bytes(words)
        begins = np.cumsum(lengths) - lengths
        alive, state, number = np.flatnonzero(lengths), np.full(len(words), self.root), np.zeros(len(words), np.int64)
        found, place = [], 0
        while len(alive):
            key = state[alive] * 256 + raw[begins[alive] + place]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[at] == key
            alive, at = alive[ok], at[ok]
            state[alive] = self.targets[at]
            number[alive] += self.skips[at]
            place += 1
            ended = lengths[alive] == place
            found.append(alive[ended][self.finals[state[alive[ended]]] == 1])
            alive = alive[~ended]
        hits = np.concatenate(found)
        ids = self.ids
        return {words[w]: ids[a:b].astype("<u4").tobytes() for w, a, b in zip(hits.tolist(), self.starts[number[hits]].tolist(), self.starts[number[hits] + 1].tolist())}


def frequent_words(documents: DataFrame, tokenizer: str, size: int = 50_000) -> list[str]:
    """The most frequent pieces of text between spaces, counted over all documents.

    A piece counts where it occurs at least three times in a batch of texts,
    which spares the shuffle the long tail that could never reach the top.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = encoder(tokenizer)._pieces
        for batch in by_length(batches):
            often = [(w, n) for w, n in Counter(chain.from_iterable(pieces(t) or () for t in batch["text"])).items() if n > 2 and len(w) < 100]
            yield pd.DataFrame(often, columns=["word", "n"])

    counts = whole_text(documents.select("text")).mapInPandas(counted, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r["word"] for r in top.collect()]


def share_lexicon(documents: DataFrame, tokenizer: str, size: int = 50_000) -> str:
    """Compiles the corpus's frequent words and hands the file to every executor, also later ones; returns its name."""
    codec = encoder(tokenizer)
    split = [codec.words_of(p) for p in frequent_words(documents, tokenizer, size)]
    words = sorted({w for ws in split if ws for w in ws})
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)  # the driver serves it from here
    np.save(path, compile_lexicon(dict(zip(words, codec.merge_words(words)))))
    documents.sparkSession.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=2)
def shared_lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def encode_documents(documents: DataFrame, tokenizer: str, lexicon_size: int = 50_000) -> DataFrame:
    """(doc_id, ids, decoded): ids as little-endian unsigned 32-bit integers, and the text that they decode to.

    Ids equal those of the ``tokenizers`` library without added special
    tokens.  A null text counts as empty and has no ids.
    """
    name = share_lexicon(documents, tokenizer, lexicon_size)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, doc_ids = encoder(tokenizer), []

        def texts() -> Iterator[list[str]]:
            for batch in by_length(batches):
                doc_ids.append(batch["doc_id"])
                yield batch["text"].tolist()

        for ids in codec.encode_stream(texts(), shared_lexicon(name), remembered=300_000):
            yield pd.DataFrame({"doc_id": doc_ids.pop(), "ids": ids, "decoded": [codec.decode(np.frombuffer(i, "<u4")) for i in ids]})

    return whole_text(documents.select(F.col("doc_id").cast("long"), "text")).mapInPandas(rows, "doc_id long, ids binary, decoded string")
