"""Exact top-k search by inner product, one term at a time.

Candidates are stored by term: for each dimension, which vectors have a
non-zero weight there, and which.  A block of queries adds its own weight
times these postings to a dense array of scores, term after term, and a
partition selection keeps the k best of the block.  Windows over the blocks'
winners merge them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PACKED = "ids binary, sizes binary, terms binary, weights binary"
_PAIR_ROWS = "query_id long, vec_id long, score long"


def quantized(embedding: Column, scale: int = 1024) -> Column:
    """Each component as floor(scale * x); null if the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce((x.cast("double") > float("-inf")) & (x.cast("double") < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` sparse vectors (id, weights), each in one row."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at : at + rows]
                terms = [np.flatnonzero(w) for w in part["weights"]]
                weights = [np.asarray(w, np.int64)[t] for w, t in zip(part["weights"], terms)]
                yield pd.DataFrame([[part["vec_id"].to_numpy(np.int64).tobytes(), np.array([len(t) for t in terms], np.int64).tobytes(), np.concatenate(terms).astype(np.int64).tobytes(), np.concatenate(weights).astype(np.int64).tobytes()]], columns=["ids", "sizes", "terms", "weights"])

    return vectors.mapInPandas(blocks, _PACKED)


def _by_term(sizes: bytes, terms: bytes, weights: bytes) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Postings of a block: (term, places of the vectors that have it, their weights)."""
    place = np.repeat(np.arange(len(sizes) // 8), np.frombuffer(sizes, np.int64))
    term, weight = np.frombuffer(terms, np.int64), np.frombuffer(weights, np.int64)
    order = np.argsort(term, kind="stable")
    cuts = np.flatnonzero(np.diff(term[order])) + 1
    return [(int(term[o[0]]), place[o], weight[o]) for o in np.split(order, cuts) if len(o)]


def block_scores(queries: list, candidates: list, n_queries: int, n_candidates: int) -> np.ndarray:
    """Scores of all queries against all candidates of two blocks, from their postings."""
    scores, of_term = np.zeros((n_queries, n_candidates), np.int64), {t: (p, w) for t, p, w in queries}
    for term, places, weights in candidates:
        if term in of_term:
            rows, own = of_term[term]
            if len(places) == n_candidates and len(rows) == n_queries:
                scores += own[:, None] * weights
            else:
                scores[np.ix_(rows, places)] += own[:, None] * weights
    return scores


def _best(pairs: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for batch in pairs:
        for row in batch.itertuples(index=False):
            query_ids, ids = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.ids, np.int64)
            order = np.argsort(ids, kind="stable")
            scores = block_scores(_by_term(row.q_sizes, row.q_terms, row.q_weights), _by_term(row.sizes, row.terms, row.weights), len(query_ids), len(ids))[:, order]
            out, ids = [], ids[order]
            for query, own in zip(query_ids.tolist(), scores):
                others = np.flatnonzero(ids != query)
                own, named = own[others], ids[others]
                if len(own) > k:
                    # All above the k-th score, then as many of its ties as are left, lowest ids first.
                    limit = np.partition(own, len(own) - k)[len(own) - k]
                    above, level = np.flatnonzero(own > limit), np.flatnonzero(own == limit)
                    take = np.r_[above, level[: k - len(above)]]
                    own, named = own[take], named[take]
                out.append(pd.DataFrame({"query_id": query, "vec_id": named, "score": own}))
            yield pd.concat(out)


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10, query_block: int = 256, candidate_block: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query, ties to the lower vec_id.

    Both tables have (vec_id, weights), weights being an array of whole
    numbers; null weights take no part.  A query doesn't meet its own vec_id.
    Vectors of unlike length count as filled up with zeros.  Each block of
    candidates meets each block of queries once, and only k rows per query
    leave such a meeting.
    """
    spark = candidates.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = _packed(candidates.where("weights is not null"), candidate_block).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = _packed(queries.where("weights is not null"), query_block).select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "sizes", "terms", "weights")], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"))
    met = held.join(asked, "slot").drop("slot").mapInPandas(lambda pairs: _best(pairs, k), _PAIR_ROWS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
