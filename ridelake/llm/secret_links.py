"""Secrets in texts: assigned values, key identifiers, long hex strings, and linked credentials.

Three strict patterns report on their own.  A credential often comes in
parts, though: an account name here, a random-looking string there, the
service's address beside them.  Each part alone is weak evidence.  The parts
of a text are therefore joined by interval: a weak secret counts only when an
identifier or an endpoint lies within ``scope`` code points of it, and the
identifiers that helped are reported with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.spans import listed, matches, of_kind, whole_text

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
_ASSIGNED_HEAD = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
# A run of the class is matched whole or not at all, so the length can stand in the pattern.
ACCESS_ID = r"AKIA[A-Z0-9]{16,}+"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"

# Parts of credentials, weak on their own.
WEAK_SECRET = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,80}[0-9])(?=[0-9A-Z+/_=-]{0,80}[a-z])(?=[0-9a-z+/_=-]{0,80}[A-Z])[A-Za-z0-9+/_=-]{20,}+"
IDENTIFIER = r"""(?<![A-Za-z0-9])(?i:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20?[:=]\x20?["']?[A-Za-z0-9@._-]{3,}+"""
ENDPOINT = r"(?<![A-Za-z0-9])(?i:https?|postgres|mysql|mongodb|redis|ftp|ssh)://[A-Za-z0-9._:@/-]{4,}+"
_ROLES = {"secret_part": 4, "identifier_part": 5, "endpoint_part": 6}


def strict_secrets(text: Column) -> dict[str, Column]:
    """Spans that need no support, by kind."""
    assigned = F.filter(matches(text, ASSIGNED), lambda s: F.length(F.regexp_replace(s["text"], _ASSIGNED_HEAD, "")) >= 6)
    return {"assign": assigned, "access": matches(text, ACCESS_ID), "hex": matches(text, LONG_HEX)}


def find_secrets(documents: DataFrame, scope: int = 300) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_spans, spans.

    ``base_spans`` lists the strict spans and ``spans`` adds linked parts, both
    as ``kind:start:end``.  A null text counts as empty and gives no spans.
    Repeated rows each get their own result row.  Other columns are ignored.
    Only the parts are shuffled, not the texts.
    """
    docs = whole_text(documents.select("doc_id", "text"))
    found = docs.select("doc_id", F.xxhash64("text").alias("_text"), *[c.alias(k) for k, c in strict_secrets(F.col("text")).items()], matches(F.col("text"), WEAK_SECRET).alias("_weak"), matches(F.col("text"), IDENTIFIER).alias("_ids"), matches(F.col("text"), ENDPOINT).alias("_ends"))
    strict = F.concat(*[of_kind(F.col(k), k, i) for i, k in enumerate(("assign", "access", "hex"), 1)])
    # Access identifiers found by the strict pattern support weak secrets too.
    parts = F.concat(of_kind(F.col("_weak"), "secret_part", 4), of_kind(F.col("_ids"), "identifier_part", 5), of_kind(F.col("_ends"), "endpoint_part", 6), of_kind(F.col("access"), "access", 2))
    summary = F.struct(*[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")], F.array_sort(strict).alias("strict"))
    # Each document is one row without a part, followed by its parts.
    head = F.array(F.struct(summary.alias("doc"), F.lit(None).cast("struct<start:int,order:int,kind:string,end:int>").alias("part")))
    rows = found.select("doc_id", "_text", F.explode(F.concat(head, F.transform(parts, lambda p: F.struct(F.lit(None).cast("struct<n_assign:bigint,n_access:bigint,n_hex:bigint,strict:array<struct<start:int,order:int,kind:string,end:int>>>").alias("doc"), p.alias("part"))))).alias("r")).select("doc_id", "_text", "r.*")
    near = Window.partitionBy("doc_id", "_text").orderBy(F.coalesce(F.col("part.start"), F.lit(-scope - 1))).rangeBetween(-scope, scope)
    kind = F.col("part.kind")
    secret_near = F.max(kind == "secret_part").over(near)
    support_near = F.max(kind.isin("identifier_part", "endpoint_part", "access")).over(near)
    linked = F.when(kind == "secret_part", support_near).when(kind.isin("identifier_part", "endpoint_part"), secret_near)
    joined = rows.withColumn("_linked", F.coalesce(linked, F.lit(False)))
    per_text = joined.groupBy("doc_id", "_text").agg(F.count("doc").alias("_copies"), F.max("doc").alias("doc"), F.array_distinct(F.collect_list(F.when(F.col("_linked"), F.col("part")))).alias("_linked"))
    out = per_text.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return out.select("doc_id", "doc.n_assign", "doc.n_access", "doc.n_hex", listed(F.col("doc.strict")).alias("base_spans"), listed(F.col("doc.strict"), F.col("_linked")).alias("spans"))
