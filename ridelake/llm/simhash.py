"""Document fingerprints by SimHash, and the search for fingerprints a few bits apart.

Every pair of neighbouring words of a text is hashed to 128 bits and votes
on each bit, as often as it occurs; the majority sets the fingerprint's bits.
So the share of equal bits tells how alike two texts are, and equal texts have
equal fingerprints.  All of it are column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
#: A long counts four bits at once, in lanes of 16 bits, for this many terms at a time.
_LANES, _BLOCK = 0x0001000100010001, 32_000
#: Scripts that write words without spaces; each of their letters is a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, bits)


def _terms(text: Column) -> Column:
    """A hash for each pair of neighbouring words; the last word, or the only one, stands alone."""
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, _UNSPACED, " $0 ")).otherwise(text)
    words = F.split(F.trim(F.lower(spaced)), r"\s+")
    return _let(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))


def _majority(terms: Column) -> Column:
    """One long whose bits are those that more than half of the ``terms`` have."""
    starts = F.sequence(F.lit(1), F.size(terms), F.lit(_BLOCK))

    def lanes(start: Column) -> Column:
        # Place b of the result counts the bits b, b + 16, b + 32 and b + 48.
        some = F.slice(terms, start, F.lit(_BLOCK))
        return _let(some, lambda held: F.transform(F.sequence(F.lit(0), F.lit(15)), lambda b: F.aggregate(held, F.lit(0).cast("long"), lambda n, t: n + _right(t, b).bitwiseAND(F.lit(_LANES)))))

    def voted(blocks: Column, bit: Column) -> Column:
        count = lambda block: _right(F.get(block, bit % 16), F.floor(bit / 16).cast("int") * 16).bitwiseAND(F.lit(0xFFFF))
        votes = F.aggregate(blocks, F.lit(0).cast("long"), lambda n, block: n + count(block))
        return F.when(2 * votes > F.size(terms), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))

    return _let(F.transform(starts, lanes), lambda blocks: F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, bit: out.bitwiseOR(voted(blocks, bit))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as two longs; a null text counts as empty."""
    terms = _terms(F.coalesce(text.cast("string"), F.lit("")))
    return _let(terms, lambda t: F.array(_majority(t), _let(F.transform(t, lambda h: F.xxhash64(h)), _majority)))


def as_text(print_: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(print_, lambda part: F.lpad(F.hex(part), 16, "0")), ""))


def distance(a: Column, b: Column) -> Column:
    """How many bits of two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1; about 0.5 for texts that have nothing in common."""
    return 1 - distance(a, b) / BITS


def _tables(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` once for each table: each is keyed by another pair of equal-sized blocks of the bits.

    Fingerprints within the radius differ in as many blocks at most, and there
    are two more, so they agree in at least one pair.
    """
    blocks, width = radius + 2, BITS // (radius + 2)
    bits = F.concat(*[F.lpad(F.conv(F.hex(F.col("fingerprint")[i]), 16, 2), 64, "0") for i in range(2)])
    pairs = F.array(*[F.array(F.lit(i * width + 1), F.lit(j * width + 1)) for i, j in combinations(range(blocks), 2)])
    each = prints.withColumn("_bits", bits).withColumn("_at", F.explode(pairs))
    part = lambda i: F.substring(F.col("_bits"), F.col("_at")[i], F.lit(width))
    return each.withColumn("_block", F.xxhash64("_at", part(0), part(1))).drop("_bits", "_at")


def within_radius(queries: DataFrame, candidates: DataFrame, radius: int = 6) -> DataFrame:
    """(query, candidate, distance): every pair of fingerprints at most ``radius`` bits apart.

    Both tables have a column ``fingerprint``; copies of a fingerprint are
    looked up once, so the result is one row per pair of different or equal
    fingerprints, to be joined with the documents that have them.
    """
    asked = _tables(queries.select("fingerprint").distinct(), radius).withColumnRenamed("fingerprint", "query")
    held = _tables(candidates.select("fingerprint").distinct(), radius).withColumnRenamed("fingerprint", "candidate")
    met = asked.join(held, "_block").withColumn("distance", distance(F.col("query"), F.col("candidate")))
    return met.where(F.col("distance") <= radius).select("query", "candidate", "distance").distinct()
