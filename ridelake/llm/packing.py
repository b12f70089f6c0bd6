"""Packing of tokenized documents into sequences of a fixed length, with little left empty.

A grouping genetic algorithm works on islands: each Spark task evolves the
packings of its own documents.  A child takes whole well-filled bins from one
parent, drops the bins of the other that hold the same documents, and
best-fits the documents that lost their bin.  After an epoch each island's
elite bins are final and the documents of the others migrate: they are dealt
to new islands, together with others' leftovers, and evolve again.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import by_length
from ridelake.llm.bpe import encoder
from ridelake.llm.spans import whole_text
from ridelake.sources.tables import new_work_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long, fill double"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut into pieces of ``capacity``: doc_id, piece, start, length, ids_crc32.

    A null text counts as empty and gives one piece that holds the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of: list[pd.Series] = []

        def texts() -> Iterator[list[str]]:
            for batch in by_length(batches):
                ids_of.append(batch["doc_id"])
                yield batch["text"].tolist()

        for encoded in encoder(tokenizer).encode_stream(texts()):
            rows = []
            for doc, ids in zip(ids_of.pop(), encoded):
                ids += end
                rows += [(doc, i, at // 4, len(cut := ids[at : at + width]) // 4, zlib.crc32(cut)) for i, at in enumerate(range(0, len(ids), width))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return whole_text(documents.select(F.col("doc_id").cast("long"), "text")).mapInPandas(pieces, PIECES)


def best_fit(bins: list[list[int]], loose: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Puts each loose item, longest first, into the bin that it fills best; opens bins where none has room."""
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(loose, key=lengths.__getitem__, reverse=True):
        at = bisect_left(room, (lengths[item], -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(item)
        else:
            left, k = capacity, len(bins)
            bins.append([item])
        if left > lengths[item]:
            insort(room, (left - lengths[item], k))
    return bins


def _fitness(bins: list[list[int]], lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first; then packings whose free space lies in few bins."""
    return -len(bins), sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins)


def _crossover(giver: list[list[int]], taker: list[list[int]], lengths: list[int], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    fill = [sum(lengths[i] for i in b) for b in giver]
    # Whole bins of the giver, the fuller the likelier.
    given = [list(b) for b, f in zip(giver, fill) if rng.random() < (f / capacity) ** 8 * 0.5]
    moved = {i for b in given for i in b}
    kept, loose = [], []
    for b in taker:
        if moved.isdisjoint(b):
            kept.append(list(b))
        else:
            loose += [i for i in b if i not in moved]
    # The emptiest bins give up their items as well; this is the mutation.
    kept.sort(key=lambda b: sum(lengths[i] for i in b))
    for b in kept[: 1 + len(kept) // 50]:
        loose += b
    return best_fit(given + kept[1 + len(kept) // 50 :], loose, lengths, capacity)


def evolve(lengths: list[int], capacity: int, seed: int, population: int = 4, generations: int = 8) -> list[list[int]]:
    """A packing of items into bins of ``capacity``: lists of item numbers.

    Stops once no packing with fewer bins can exist.
    """
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    packings = [best_fit([], list(range(len(lengths))), lengths, capacity)]
    while len(packings) < population and len(packings[0]) > least:
        # Others start from random bins, so that parents differ.
        order = rng.permutation(len(lengths)).tolist()
        packings.append(best_fit([[i] for i in order[: least // 2]], order[least // 2 :], lengths, capacity))
    score = lambda p: _fitness(p, lengths, capacity)
    for _ in range(generations):
        packings.sort(key=score, reverse=True)
        if len(packings[0]) <= least:
            break
        a, b = rng.choice(len(packings), 2, replace=False)
        child = _crossover(packings[min(a, b)], packings[max(a, b)], lengths, capacity, rng)
        packings[-1] = child if score(child) > score(packings[-1]) else packings[-1]
    return max(packings, key=score)


def _islands(pieces: DataFrame, count: int, epoch: int, capacity: int) -> DataFrame:
    """Packs each island's pieces; sequence_id is unique within the epoch."""
    seeded = pieces.withColumn("island", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(epoch)), F.lit(count)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        island = int(group["island"].iloc[0])
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = group["length"].tolist()
        sequence, offset, fill = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64), np.zeros(len(group))
        for k, items in enumerate(evolve(lengths, capacity, seed=island)):
            sequence[items] = k * count + island
            offset[items] = np.cumsum([0, *(lengths[i] for i in items[:-1])])
            fill[items] = sum(lengths[i] for i in items) / capacity
        return group.assign(sequence_id=sequence, offset=offset, fill=fill).drop(columns="island")

    return seeded.groupBy("island").applyInPandas(pack, PACKED)


def pack(documents: DataFrame, tokenizer: str, capacity: int = 4096, island_size: int = 3000, elite_fill: float = 0.999, epochs: int = 2) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Documents longer than ``capacity`` are cut; all others stay whole.  Rows
    with the same doc_id are packed as separate documents, and an empty table
    gives no rows.  ``island_size`` pieces share a task, whatever the size of
    the corpus, so memory stays bounded.
    """
    spark = documents.sparkSession
    path = new_work_path(spark, "packing")
    token_pieces(documents, tokenizer, capacity).write.parquet(f"{path}/pieces")
    left = spark.read.parquet(f"{path}/pieces")
    final = []
    for epoch in range(epochs):
        islands = -(-left.count() // island_size)
        if not islands:
            break
        _islands(left, islands, epoch, capacity).write.parquet(f"{path}/epoch-{epoch}")
        packed = spark.read.parquet(f"{path}/epoch-{epoch}").withColumn("sequence_id", F.col("sequence_id") * epochs + epoch)
        if epoch == epochs - 1 or islands == 1:
            final.append(packed)
            break
        final.append(packed.where(F.col("fill") >= elite_fill))
        left = packed.where(F.col("fill") < elite_fill).select("doc_id", "piece", "start", "length", "ids_crc32")
    out = final[0] if final else left.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "fill": F.lit(0.0)})
    for more in final[1:]:
        out = out.unionByName(more)
    return out.drop("fill")
