"""Fingerprints, clusters and resampled documents against plain Python versions of their results."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ridelake.llm import clustering, resampling, simhash
from ridelake.llm.queries import clustered_vectors, resampled_documents

DOCS = "doc_id long, text string, fingerprint string"
TEXTS = [
    "one two three one two three",
    "ONE  two\tthree one two\n three ",
    "alone",
    "",
    None,
    "多公共交通工具" * 40,
    "多公共交通工具" * 39 + "多公共交道工具",
    "long " * 130_000 + "text",
    "é 😀 ñandú o'higgins 10.5 a-b",
]


def print_of(text):
    """Two longs whose bits are the majority of the pairs' hashes."""
    words = re.sub(r"([一-鿿])", r" \1 ", text or "").lower().split() or [""]
    seeds = [xxhash.xxh64_intdigest(a.encode(), 42) for a in words]
    first = [xxhash.xxh64_intdigest(b.encode(), s) if b is not None else s for s, b in zip(seeds, [*words[1:], None])]
    out = []
    for hashes in (first, [xxhash.xxh64_intdigest(h.to_bytes(8, "little"), 42) for h in first]):
        votes, n = Counter(hashes), len(hashes)
        out.append(sum(1 << b for b in range(64) if 2 * sum(c for h, c in votes.items() if h >> b & 1) > n))
    return "".join(f"{part:016x}" for part in out)


def test_fingerprints_equal_a_count_of_the_votes(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], DOCS)
    got = {r[0]: r[1] for r in docs.select("doc_id", simhash.as_text(simhash.fingerprint(F.col("text")))).collect()}
    assert got == {i: print_of(t) for i, t in enumerate(TEXTS)}
    assert got[0] == got[1] and got[3] == got[4]
    bits = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    assert bits(got[5], got[6]) < 30 < bits(got[0], got[5])


def test_tables_find_every_fingerprint_within_the_radius(spark):
    rng = np.random.default_rng(5)
    prints = [[int(x) for x in rng.integers(-(2**63), 2**63, 2)] for _ in range(40)]
    for known in prints[:20]:
        for flips in (1, 3, 6, 7):
            changed = known.copy()
            for bit in rng.choice(128, flips, replace=False).tolist():
                value = (changed[bit // 64] ^ (1 << bit % 64)) & (2**64 - 1)
                changed[bit // 64] = value - 2**64 if value >> 63 else value
            prints.append(changed)
    table = spark.createDataFrame([(p,) for p in prints + prints[:3]], "fingerprint array<long>")
    apart = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))
    for radius in (0, 3, 6):
        got = {(tuple(r.query), tuple(r.candidate), r.distance) for r in simhash.within_radius(table, table, radius).collect()}
        assert got == {(tuple(a), tuple(b), apart(a, b)) for a in prints for b in prints if apart(a, b) <= radius}
    assert simhash.within_radius(table.limit(0), table).count() == 0


def lloyd(vectors, centroids, rounds):
    assign = lambda: {v: min(range(len(centroids)), key=lambda c: (sum((x - y) ** 2 for x, y in zip(w, centroids[c])), c)) for v, w in vectors.items()}
    for _ in range(rounds):
        of = assign()
        for c in range(len(centroids)):
            own = [vectors[v] for v in of if of[v] == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    of = assign()
    return {(v, c, sum((x - y) ** 2 for x, y in zip(vectors[v], centroids[c]))) for v, c in of.items()}, centroids


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    vectors = {i: [int(x) for x in rng.integers(-9, 10, 3) + 20 * (i % 3)] for i in range(300)} | {i: [5, 5, 5] for i in range(300, 340)}
    rows = [*vectors.items(), (900, None), (901, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>").repartition(5)
    for k in (1, 4):
        start = [vectors[i * 7] for i in range(k - 1)] + [[5000, 0, 0]]
        got, centroids = clustering.k_means(table, start, rounds=6)
        want, moved = lloyd(vectors, [list(c) for c in start], 6)
        assert {tuple(r) for r in got.collect()} == want and centroids.tolist() == moved


def test_only_expired_gaps_are_measured_again():
    heaps = clustering.Heaps(2)
    heaps.push(np.arange(4), np.array([0, 0, 1, 1]), np.array([1.0, 3.0, 2.0, 9.0]), np.zeros(2))
    heaps = clustering.Heaps(2, heaps.tobytes())
    assert sorted(heaps.expired(np.array([1.5, 2.0]))) == [0, 2]
    heaps.push(np.array([0]), np.array([1]), np.array([0.5]), np.array([1.5, 2.0]))
    assert heaps.expired(np.array([2.9, 2.4])) == [] and heaps.expired(np.array([2.9, 2.5])) == [0]


def test_clusters_of_the_stored_embeddings(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        usable = [r for r in rows if r.embedding is not None and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
        vectors = {r.vec_id: [math.floor(1024 * float(x)) for x in r.embedding] for r in usable}
        start = [vectors[v] for v in sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v}".encode()).hexdigest())[:8]]
        want, _ = lloyd(vectors, start, 10)
        got = clustered_vectors(spark, folder).collect()
        assert {(r.vec_id, r.cluster, r.distance) for r in got} == want
        assert {r.inertia for r in got} == {sum(d for _, _, d in want)}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def drawn(docs, target, percent, least_words, buckets=10_000, seed=7):
    of = lambda text: [crc32(f.encode()) % buckets for f in features(text)[0]]
    s, t = Counter(b for _, x in docs for b in of(x)), Counter(b for x in target for b in of(x))
    total, wanted = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (wanted + buckets))))
    rows = []
    for i, text in docs:
        found = of(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), features(text)[1] >= least_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))[: percent * sum(r[4] for r in rows) // 100]
    rank = {r[0]: n for n, r in enumerate(able, 1)}
    return {(*r[:4], rank.get(r[0])) for r in rows}


def test_draws_equal_a_plain_count(spark, small_dir):
    texts = [*TEXTS, "The cat's ÁRBOL, the CAT\nthe_cat", "x" * 70_000 + " y", "\n \x00 -", "a"]
    docs, target = list(enumerate(texts)), ["the cat", None, "árbol the ÁRBOL"]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(table, goal, percent=60, least_words=1)
    assert {tuple(r) for r in got.collect()} == drawn(docs, target, 60, 1)
    assert resampling.resample(table.limit(0), goal).count() == 0
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").collect()
    want = drawn([(r.doc_id, r.text) for r in read("documents")], [r.text for r in read("benchmark")], 25, 20)
    assert {tuple(r) for r in resampled_documents(spark, small_dir).collect()} == want
