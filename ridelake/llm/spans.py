"""Match positions as columns: the pieces that text scanners share.

Spark returns the texts that a pattern matches but not where they are.  The
positions follow from the lengths of the matches and of the gaps between
them, so scanners stay column expressions and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,text:string>"
#: Matches whose positions are summed at a time; keeps texts with very many matches fast.
_BLOCK = 256


def whole_text(df: DataFrame, column: str = "text") -> DataFrame:
    """``df`` with null texts as empty texts."""
    return df.withColumn(column, F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_key(*columns: str) -> Column:
    """Key of a row by its contents; equal rows share it, which gives them equal results."""
    return F.xxhash64(*[F.col(c) for c in columns])


def matches(text: Column, pattern: str) -> Column:
    """Every leftmost, non-overlapping match of a Java ``pattern``: array of (start, end, text).

    Positions count code points and the end is exclusive.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.when(F.size(hits) > 0, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))
    parts = F.zip_with(F.slice(gaps, 1, F.greatest(F.size(hits), F.lit(0))), hits, lambda g, h: F.struct(F.length(g).alias("gap"), h.alias("hit")))
    return _placed(parts)


def _placed(parts: Column) -> Column:
    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + F.length(part["hit"])
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("text")))).alias("out"))

    def block(acc: Column, b: Column) -> Column:
        # The block's matches go through a one-element transform, so that they are placed once.
        inner = F.transform(F.array(F.aggregate(F.slice(b["parts"], b["from"], F.lit(_BLOCK)), F.struct(acc["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("out")), step)), lambda x: F.struct(x["at"].alias("at"), F.concat(acc["out"], F.array(x["out"])).alias("out")))
        return F.element_at(inner, 1)

    blocks = F.transform(F.array(parts), lambda p: F.transform(F.sequence(F.lit(1), F.greatest(F.size(p), F.lit(1)), F.lit(_BLOCK)), lambda i: F.struct(p.alias("parts"), i.alias("from"))))
    return F.aggregate(F.flatten(blocks), F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("out")), block, lambda acc: F.flatten(acc["out"]))


def highest_before(values: Column) -> Column:
    """For each whole number of an array, the highest of those before it; 0 for the first."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
    highest = lambda some: F.coalesce(F.array_max(some), F.lit(0))

    def block(start: Column) -> Column:
        # The block and what comes before it go through a one-element transform, so that they are looked at once.
        parts = F.array(F.struct(highest(F.slice(values, F.lit(1), start - 1)).alias("earlier"), F.slice(values, start, F.lit(_BLOCK)).alias("own")))
        return F.flatten(F.transform(parts, lambda p: F.transform(p["own"], lambda _, i: F.greatest(p["earlier"], highest(F.slice(p["own"], F.lit(1), i))))))

    return F.flatten(F.transform(starts, block))


def of_kind(spans: Column, kind: str, order: int) -> Column:
    """Spans as (start, order, kind, end), which sort by place and then by kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def listed(*kinds: Column) -> Column:
    """Spans of several kinds as text: ``kind:start:end`` in order of place and kind, comma-joined."""
    every = reduce(F.concat, kinds) if len(kinds) > 1 else kinds[0]
    return F.array_join(F.transform(F.array_sort(every), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
