"""Exact duplicates by recipes of content-defined chunks.

Each text is cut where its own content says so, and equal texts are cut
alike.  A chunk is known by its digest; the chunk dictionary gives every
distinct chunk one identifier.  Texts are equal when their ordered identifier
lists are.  Only digests and identifiers are shuffled, whatever the length of
the texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.tables import new_work_path
from ridelake.llm.spans import whole_text

LEAST_BYTES, MEAN_BITS, MOST_BYTES = 2048, 12, 65536
# White space that counts as one space.  Single spaces need no replacing.
_WHITE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)
_DIGEST = 32


def normalized(text: str) -> str:
    """``text`` with each run of ASCII white space as one space."""
    return _WHITE.sub(" ", text)


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks: where a hash of the last 16 bytes has MEAN_BITS low zeros, within the size limits."""
    if len(data) <= LEAST_BYTES:
        return [len(data)]
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):  # each step doubles the window
        h[width:] += h[:-width] << np.uint32(width)
    out, at = [], 0
    for place in (np.flatnonzero(h >> np.uint32(32 - MEAN_BITS) == 0) + 1).tolist():
        while place - at > MOST_BYTES:
            out.append(at := at + MOST_BYTES)
        if place - at >= LEAST_BYTES and place < len(data):
            out.append(at := place)
    while len(data) - at > MOST_BYTES:
        out.append(at := at + MOST_BYTES)
    return [*out, len(data)]


def recipes(documents: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, digests): the digests of each text's chunks, one after the other."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole, parts = [], []
            for text in batch["text"]:
                data = normalized(text).encode()
                ends = cuts(data)
                whole.append(hashlib.sha256(data).hexdigest())
                parts.append(b"".join([hashlib.sha256(data[a:b]).digest() for a, b in zip([0, *ends], ends)]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_sha256": whole, "digests": parts})

    return whole_text(documents.select(F.col("doc_id").cast("long"), "text")).mapInPandas(rows, "doc_id long, text_sha256 string, digests binary")


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, n_chunks.

    Texts are equal when they are identical after each run of white space
    became one space; null counts as empty.  The row with the lowest doc_id
    stays, and of rows that repeat it exactly one.
    """
    spark, path = documents.sparkSession, new_work_path(documents.sparkSession, "exact-duplicates")
    recipes(documents).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/recipes")
    rows = spark.read.parquet(f"{path}/recipes")  # the row numbers are data from here on
    count = (F.length("digests") / _DIGEST).cast("int")
    chunks = rows.select("row", F.explode(F.sequence(F.lit(0), count - 1)).alias("place"), "digests").select("row", "place", F.expr(f"substring(digests, place * {_DIGEST} + 1, {_DIGEST})").alias("digest"))
    # A chunk is named after the first place that holds it.
    dictionary = chunks.groupBy("digest").agg(F.min(F.struct("row", "place")).alias("chunk"))
    chunks.join(dictionary, "digest").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "chunk"))).alias("list")).select("row", F.col("list.chunk").alias("recipe")).write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists").join(rows.select("row", "doc_id", "text_sha256"), "row")
    groups = lists.groupBy("recipe").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("group_size"))
    return lists.join(groups, "recipe").select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", F.size("recipe").cast("long").alias("n_chunks"))
