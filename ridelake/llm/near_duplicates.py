"""Near-duplicate documents by order-sensitive min-hashing and alignment.

A text is its sequence of five-word shingles, each labelled with how often it
occurred before, so that no label repeats within a text.  For each of several
hash functions a sketch takes the lowest labelled shingles and keeps them in
text order; texts that share a sketch are candidates.  In each group of
candidates all compare with its most central text, never each with every
other, and a banded alignment of the shingles confirms each link.  Where groups
still fall into several classes, all texts of different classes that share one
of their rarest shingles compare too, so no link depends on who leads a group.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.components import components
from ridelake.llm.spans import whole_text
from ridelake.sources.tables import new_work_path, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12
_PER_SKETCH = 2
#: Letters of scripts that write words without spaces; each counts as a word.
_UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")
#: Texts compared with one leader in one task.
_BLOCK = 500
#: Shingles that a task keeps of the texts it has compared.
_HELD = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(1099511628211)
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))
_SEEDS = np.random.default_rng(11).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _STEP
    return x ^ (x >> np.uint64(29))


class Shingler:
    """Turns texts into labelled shingles; keeps the powers that word hashes need."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)

    def words(self, text: str) -> np.ndarray:
        """A hash for each word; bytes up to the space separate words, and letters of unspaced scripts stand alone."""
        raw = np.frombuffer(text.encode(), np.uint8)
        if ((raw >= 0xE0) & (raw != 0xE2)).any():  # other letters than those of Europe
            raw = np.frombuffer(_UNSPACED.sub(r" \g<0> ", text).encode(), np.uint8)
        if len(raw) >= len(self.powers):
            n = 2 * len(raw) + 1024
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)], dtype=np.uint64)
            self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, _BACK)], dtype=np.uint64)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = raw > 32
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.powers[: len(raw)], out=sums[1:])
        return _mixed((sums[ends] - sums[starts]) * self.inverse[starts])

    def shingles(self, text: str) -> np.ndarray:
        """Labelled shingles in text order; a text of fewer words is one shingle, an empty one has none."""
        words = self.words(text)
        if not len(words):
            return words
        n = max(1, len(words) - SHINGLE_WORDS + 1)
        joined = np.zeros(n, np.uint64)
        for k in range(min(SHINGLE_WORDS, len(words))):
            joined = _mixed(joined + words[k : k + n])
        order = np.argsort(joined, kind="stable")
        ranked = joined[order]
        first = np.r_[True, ranked[1:] != ranked[:-1]]
        place = np.arange(n)
        earlier = np.empty(n, np.uint64)
        earlier[order] = place - np.maximum.accumulate(np.where(first, place, 0))
        return _mixed(joined + earlier * _STEP)


def sketch(shingles: np.ndarray) -> list[int]:
    """For each hash function the lowest shingles, in text order, as one number."""
    if not len(shingles):
        return []
    ranks = _mixed(shingles[None, :] * _SEEDS[:, None])
    take = min(_PER_SKETCH, len(shingles))
    lowest = np.sort(np.argpartition(ranks, take - 1, axis=1)[:, :take], axis=1)
    out = np.arange(SKETCHES, dtype=np.uint64)
    for k in range(take):
        out = _mixed(out + shingles[lowest[:, k]])
    return out.view(np.int64).tolist()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that align in order, as a share of all; 0 as soon as ``least`` is out of reach.

    Similar texts cannot shift against each other by more than the shingles
    they may lack, which bounds the band.
    """
    total = len(a) + len(b)
    need = least * total / (1 + least)
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = abs(at - to) <= total - 2 * need
    at, to = at[band], to[band]
    if len(at) < need - 1e-9:
        return 0.0
    to = to[np.argsort(at)]
    if (to[1:] > to[:-1]).all():
        matched = len(to)
    else:
        tails: list[int] = []  # the lowest end of an increasing run of each length
        for x in to.tolist():
            k = bisect_left(tails, x)
            tails[k : k + 1] = [x]
        matched = len(tails)
    return matched / (total - matched)


def text_key(text: Column) -> Column:
    return F.md5(text.cast("binary"))


def sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, key, sketch) for every document; ``key`` stands for the text."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "sketch": [sketch(shingler.shingles(t)) for t in batch["text"]]})

    keyed = whole_text(documents.select(F.col("doc_id").cast("long"), "text")).withColumn("key", text_key(F.col("text")))
    return keyed.mapInPandas(rows, "doc_id long, key string, sketch array<long>")


def candidate_pairs(texts: DataFrame, refinements: int = 2) -> DataFrame:
    """(a, b): each text ``a`` with the leaders ``b`` of its groups, from distinct texts (key, doc_id, sketch).

    The leader is the text that shares the largest groups, as an original does
    with its copies.  Texts that share hardly any sketch with their leader met
    it by a common passage; their groups split by a further sketch, and the
    parts get leaders of their own.
    """
    spark, path = texts.sparkSession, new_work_path(texts.sparkSession, "candidates")
    rows = texts.select("key", "doc_id", "sketch", F.posexplode("sketch").alias("place", "bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = rows.select("key", "bucket").join(sizes, "bucket").groupBy("key").agg(F.sum("size").alias("weight"))
    central = F.struct((-F.col("weight")).alias("order"), "doc_id", "key", "sketch")
    rows.join(shared, "key").write.parquet(f"{path}/0")
    found = []
    for turn in range(refinements + 1):
        rows = spark.read.parquet(f"{path}/{turn}")
        leaders = rows.groupBy("bucket").agg(F.min(central).alias("leader"), F.count("*").alias("size")).where("size > 1").drop("size")
        met = rows.join(leaders, "bucket").where("key <> leader.key")
        alike = F.size(F.filter(F.zip_with("sketch", "leader.sketch", lambda x, y: x == y), lambda same: same)) >= 2
        found.append(met.where(alike).select(F.col("key").alias("a"), F.col("leader.key").alias("b")))
        if turn < refinements:
            further = F.element_at("sketch", ((F.col("place") + turn + 1) % SKETCHES + 1).cast("int"))
            met.where(~alike).select("key", "doc_id", "sketch", "weight", "place", F.xxhash64("bucket", further).alias("bucket")).write.parquet(f"{path}/{turn + 1}")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.distinct()


def texts_to_compare(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_id, text), once for each text that shares two sketches with others; no other text can be a candidate."""
    rows = texts.select("key", "doc_id", F.explode("sketch").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    wanted = rows.join(shared, "bucket").groupBy("key", "doc_id").agg(F.count("*").alias("met")).where("met > 1").drop("met")
    keyed = whole_text(documents.select(F.col("doc_id").cast("long"), "text")).withColumn("key", text_key(F.col("text")))
    return keyed.join(wanted, ["doc_id", "key"]).dropDuplicates(["doc_id", "key"]).select("doc_id", "text")


def early_matches(rows: DataFrame) -> DataFrame:
    """(id_a, id_b) for each rare shingle that lets two texts of different classes be similar, from (shingle, id, class, n).

    Similar texts differ in so few of their ``n`` shingles that the rarest
    common one comes early in both, and earliest in the smaller text.  How early
    follows from both lengths, which keeps texts apart that only have a long
    passage in common.
    """
    known = rows.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("texts", "shingle"))
    rare = rows.join(known, "shingle").withColumn("place", place).where((F.col("place") <= F.col("n") * (1 - SIMILARITY) + 1.001) & (F.col("low") != F.col("high")))
    rare = stored(rare.select("shingle", "id", "class", "n", "place"), "rare-shingles")
    one, other = (rare.select("shingle", *[F.col(c).alias(f"{c}_{end}") for c in ("id", "class", "n", "place")]) for end in ("a", "b"))
    smaller = one.where(F.col("place_a") <= F.col("n_a") * (1 - SIMILARITY) / (1 + SIMILARITY) + 1.001)
    common = (F.col("n_a") + F.col("n_b")) * SIMILARITY / (1 + SIMILARITY) - 1.001
    early = (F.col("place_a") <= F.col("n_a") - common) & (F.col("place_b") <= F.col("n_b") - common)
    ordered = F.struct("n_a", "id_a") < F.struct("n_b", "id_b")
    return smaller.join(other, "shingle").where((F.col("class_a") != F.col("class_b")) & ordered & early).select("id_a", "id_b")


def remaining_pairs(compared: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b): every pair of texts that may be similar although their classes differ.

    ``classes`` has (node, component) for the texts linked so far, ``compared``
    the texts themselves.  Texts take part if two of their groups still hold
    several classes.  Similar ones have one of their rarest shingles in common,
    because the others alone are too few: so each text is looked up by a fifth
    of its shingles at most, and no pair is lost to the size of a group.
    """
    spark, path = texts.sparkSession, new_work_path(texts.sparkSession, "remaining")
    classed = texts.join(classes.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    classed.select("key", F.xxhash64("component").alias("class"), F.explode("sketch").alias("bucket")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    mixed = groups.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high").select("bucket")
    groups.join(mixed, "bucket").groupBy("key", "class").agg(F.count("*").alias("met")).where("met > 1").select("key", "class", F.xxhash64("key").alias("id")).write.parquet(f"{path}/texts")
    left = spark.read.parquet(f"{path}/texts")

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "class": batch["class"], "shingles": [shingler.shingles(t).view(np.int64) for t in batch["text"]]})

    own = compared.withColumn("key", text_key(F.col("text"))).join(left, "key").select("id", "class", "text")
    own.mapInPandas(shingled, "id long, class long, shingles array<long>").select("id", "class", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")).write.parquet(f"{path}/shingles")
    rows = spark.read.parquet(f"{path}/shingles")
    pairs = early_matches(rows).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(left.select(F.col("id").alias(f"id_{end}"), F.col("key").alias(end)), f"id_{end}")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def confirmed_links(documents: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The candidate pairs whose texts align: (a, b, similarity)."""
    # A leader's text goes to as many blocks as its group needs; every other text goes to its leaders.
    blocks = pairs.groupBy("b").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    to_leader = pairs.join(blocks, "b").select(F.col("a").alias("key"), F.col("b").alias("leader"), F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int").alias("block"), F.lit(1).alias("role"))
    leaders = blocks.select(F.col("b").alias("key"), F.col("b").alias("leader"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("role"))
    path = new_work_path(documents.sparkSession, "comparisons")
    leaders.unionByName(to_leader).join(texts.select("key", "doc_id"), "key").groupBy("key", "doc_id").agg(F.collect_list(F.struct("leader", "block", "role")).alias("sent")).write.parquet(path)
    sent = documents.sparkSession.read.parquet(path)  # its size is known, so few comparisons move few texts
    # One document stands for each text.
    keyed = whole_text(documents.select(F.col("doc_id").cast("long"), "text")).withColumn("key", text_key(F.col("text")))
    located = keyed.join(sent, ["doc_id", "key"]).select("key", "text", F.explode("sent").alias("s")).select("key", "text", "s.*")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, leader, own = Shingler(), None, None
        seen, held = {}, 0  # a text may meet many leaders in one task

        def shingles_of(key: str, text: str) -> np.ndarray:
            nonlocal held
            if key not in seen:
                if held > _HELD:
                    seen.clear()
                    held = 0
                seen[key] = shingler.shingles(text)
                held += len(seen[key])
            return seen[key]

        for batch in batches:
            out = []
            for key, text, to, role in zip(batch["key"], batch["text"], batch["leader"], batch["role"]):
                if role == 0:
                    leader, own = to, shingles_of(key, text)
                elif to == leader and (s := aligned_similarity(own, shingles_of(key, text))) >= SIMILARITY:
                    out.append((key, to, s))
            yield pd.DataFrame(out, columns=["a", "b", "similarity"])

    return located.repartition("leader", "block").sortWithinPartitions("leader", "block", "role").mapInPandas(compare, "a string, b string, similarity double")


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, component) after further ``links`` (a, b); only the classes that these touch are joined again."""
    spark, path = links.sparkSession, new_work_path(links.sparkSession, "further-links")
    for end in ("a", "b"):
        of_end = classes.select(F.col("node").alias(end), F.col("component").alias("own"))
        links = links.join(of_end, end, "left").withColumn(end, F.coalesce("own", end)).select("a", "b")
    links.write.parquet(path)
    joined = components(spark.read.parquet(path)).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    every = classes.unionByName(joined.select(F.col("component").alias("node"), "component")).distinct()
    return every.join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, key, class_id (lowest doc_id of its class), class_size, kept.

    Equal texts are one class, and so are texts linked by a similarity of at
    least 0.8, directly or through others.  Empty and null texts are equal.
    Of each class the document with the lowest doc_id stays; rows that repeat
    a doc_id and its text stay or go together.
    """
    spark, path = documents.sparkSession, new_work_path(documents.sparkSession, "near-duplicates")
    sketches(documents).write.parquet(f"{path}/sketches")
    every = spark.read.parquet(f"{path}/sketches")
    every.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("sketch").alias("sketch")).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    candidate_pairs(texts).write.parquet(f"{path}/pairs")
    compared = spark.read.parquet(f"{path}/pairs")
    texts_to_compare(documents, texts).write.parquet(f"{path}/compared")
    documents = spark.read.parquet(f"{path}/compared")
    groups = components(confirmed_links(documents, texts, compared).select("a", "b"))
    remaining_pairs(documents, texts, groups).join(compared.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti").write.parquet(f"{path}/remaining")
    further = confirmed_links(documents, texts, spark.read.parquet(f"{path}/remaining"))
    groups = joined_classes(groups, further)
    of_text = every.select("doc_id", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    of_text.write.parquet(f"{path}/classes")
    classed = spark.read.parquet(f"{path}/classes")
    summary = classed.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return classed.join(summary, "component").select("doc_id", "key", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate class; columns and texts stay as they are."""
    gone = near_duplicate_classes(documents).where("not kept").select(F.col("doc_id").alias("_doc"), F.col("key").alias("_key")).distinct()
    # Packed away, the documents' own columns can't clash with the keys.
    packed = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    keyed = documents.select(F.col("doc_id").cast("long").alias("_id"), text_key(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("_own"), packed)
    return keyed.join(gone, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_own") == F.col("_key")), "left_anti").select("document.*")
