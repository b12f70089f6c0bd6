"""Personal data in texts: strict patterns, and boosted trees over looser proposals.

Four strict patterns always report.  Much personal data is written in looser
forms ("ana at mail dot com", a phone number without its plus sign, two card
numbers side by side), where a pattern wide enough to catch it also catches
dates and prices.  Generators propose such spans, gradient-boosted trees score
each proposal by its format and by the words before it, and a threshold per
generator, calibrated on held-out examples, decides.

The trees are trained with Spark ML and then written out as column
expressions, so that scoring is part of the scan: no shuffle, no Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.spans import highest_before, listed, matches, of_kind, whole_text

# The strict patterns.  Possessive quantifiers keep them linear on very long runs; \G lets a
# match start inside a run of word characters where the previous match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))"
_OCTETS = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"
KINDS = ("email", "ip", "card", "phone")

# The loose generators: high recall, and they may overlap each other and the strict spans.
GENERATORS = {
    "loose_address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+(?:\x20?[(\[]?@[)\]]?\x20?|\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]{2,64}+(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z]{2,}+",
    "loose_number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20()./:-]{0,2}+[0-9]){7,}+",
}
#: Words before a span that speak for or against personal data.
_CUES_FOR = r"(?i)\b(?:tel|telephone|phone|call|mobile|fax|card|visa|mail|email|contact|address|ip|host)\b"
_CUES_AGAINST = r"(?i)\b(?:order|invoice|version|price|total|date|page|isbn|item|ref|number|no)\b"
_BEFORE = 24
FEATURES = ("digits", "letters", "groups", "plus", "at", "dots", "dashes", "slashes", "brackets", "luhn", "octets", "cue_for", "cue_against", "length")


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits carries a valid Luhn check digit."""
    places = F.split(F.reverse(digits), "")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans of the strict patterns, by kind; matches that fail their check are dropped."""
    def card(s: Column) -> Column:
        digits = digits_of(s["text"])
        return F.length(digits).between(14, 19) & passes_luhn(F.when(F.length(digits) <= 19, digits).otherwise(F.lit("1")))

    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda s: s["text"].rlike(_OCTETS)),
        "card": F.filter(matches(text, CARD), card),
        "phone": F.filter(matches(text, PHONE), lambda s: F.length(digits_of(s["text"])).between(10, 15)),
    }


def features(text: Column, before: Column) -> dict[str, Column]:
    """Format of a proposed span and cues in the words before it."""
    digits = digits_of(text)
    count = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("double")
    short = F.substring(digits, 1, 19)
    return {
        "digits": F.length(digits).cast("double"),
        "letters": count("[^A-Za-z]"),
        "groups": F.size(F.split(text, "[^0-9A-Za-z]+")).cast("double"),
        "plus": text.startswith("+").cast("double"),
        "at": text.rlike(r"@|[(\[\x20]at[)\]\x20]").cast("double"),
        "dots": count("[^.]"),
        "dashes": count("[^-]"),
        "slashes": count("[^/:]"),
        "brackets": count(r"[^()\[\]]"),
        "luhn": (F.length(digits).between(14, 19) & passes_luhn(short)).cast("double"),
        "octets": text.rlike(_OCTETS).cast("double"),
        "cue_for": before.rlike(_CUES_FOR).cast("double"),
        "cue_against": before.rlike(_CUES_AGAINST).cast("double"),
        "length": F.least(F.length(text), F.lit(100)).cast("double"),
    }


@dataclass(frozen=True)
class RedactionModel:
    """Boosted trees as nested (feature, limit, left, right) tuples with leaf values, and the score each generator's proposals must exceed."""

    trees: tuple = ()
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, feature: Callable[[str], Column]) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, limit, left, right = node
            return F.when(feature(name) <= limit, value(left)).otherwise(value(right))

        return sum((value(tree) * weight for weight, tree in self.trees), F.lit(0.0))


def _parsed_trees(described: str) -> tuple:
    """Trees from Spark's printed description of a model."""
    lines = [x.strip() for x in described.splitlines()[1:]]

    def node(at: int) -> tuple[object, int]:
        if m := re.match(r"Predict: (\S+)", lines[at]):
            return float(m[1]), at + 1
        index, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", lines[at]).groups()
        left, at = node(at + 1)
        right, at = node(at + 1)  # skips the Else line
        return (FEATURES[int(index)], float(limit), left, right), at

    trees, at = [], 0
    while at < len(lines):
        if m := re.match(r"Tree \d+ \(weight (\S+)\)", lines[at]):
            tree, at = node(at + 1)
            trees.append((float(m[1]), tree))
        else:
            at += 1
    return tuple(trees)


def training_examples(documents: DataFrame) -> DataFrame:
    """Labelled spans made from the strict ones: (generator, text, before, label).

    Each strict span gives itself and a loosely written form as positives.
    Its own digits also make a date, a price, a reference number and a long
    number without a valid check digit, which are negatives.  Half of either carry a fitting word before them.
    """
    text = F.col("text")
    found = whole_text(documents.select("text")).select("text", *[c.alias(k) for k, c in strict_spans(text).items()])
    texts = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}.text").alias("spans")) for k in KINDS])
    one = found.select(F.explode(texts).alias("s")).select("s.kind", F.explode("s.spans").alias("span")).distinct()
    h = F.abs(F.xxhash64("span"))
    digits = F.rpad(F.concat(digits_of(F.col("span")), h.cast("string")), 20, "7")
    part = lambda start, n: F.substring(digits, start, n)
    loose = F.when(F.col("kind") == "email", F.regexp_replace(F.regexp_replace("span", "@", " at "), r"\.([A-Za-z0-9-]+)$", " dot $1")).when(F.col("kind") == "phone", F.regexp_replace("span", r"^\+", "")).when(F.col("kind") == "card", F.regexp_replace(digits_of(F.col("span")), "([0-9]{4})(?=[0-9])", "$1 ")).otherwise(F.col("span"))
    date = F.concat(F.lit("20"), part(1, 2), F.lit("-0"), part(3, 1), F.lit("-1"), part(4, 1), F.lit(" 1"), part(5, 1), F.lit(":2"), part(6, 1))
    price = F.concat(F.lit("1"), part(1, 2), F.lit("."), part(3, 3), F.lit("."), part(6, 3), F.lit("."), part(9, 3))
    reference = F.concat(F.lit("3"), part(2, 2), F.lit("/"), part(4, 4), F.lit("-"), part(8, 2))
    sixteen = part(1, 16)
    unchecked = F.when(passes_luhn(sixteen), F.concat(part(1, 15), (part(16, 1).cast("int") + 1) % 10)).otherwise(sixteen)
    forms = F.array(*[F.struct(t.alias("text"), F.lit(label).alias("label")) for t, label in ((F.col("span"), 1.0), (loose, 1.0), (date, 0.0), (price, 0.0), (reference, 0.0), (unchecked, 0.0))], F.struct(F.concat_ws(" ", F.lit("look at that"), F.lit("thing.then")).alias("text"), F.lit(0.0).alias("label")))
    rows = one.select("kind", F.explode(forms).alias("f")).select("kind", "f.*")
    cue = F.when(F.xxhash64("text", "label") % 2 == 0, F.when(F.col("label") == 1.0, F.lit("contact ")).otherwise(F.lit("order "))).otherwise(F.lit(""))
    generator = F.when(F.col("text").rlike("@|\\bat\\b"), F.lit("loose_address")).otherwise(F.lit("loose_number"))
    return rows.select(generator.alias("generator"), "text", cue.alias("before"), "label")


def fit(documents: DataFrame, sample_documents: int = 20_000, trees: int = 10, depth: int = 3) -> RedactionModel:
    """Train on about ``sample_documents`` documents, chosen by a hash of doc_id.

    A sample without any strict span gives a model without trees, which accepts no proposal.
    """
    total = documents.count()
    share = min(1.0, sample_documents / max(total, 1))
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    named = training_examples(sample)
    data = named.select("generator", "label", (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0).alias("held_out"), *[c.alias(k) for k, c in features(F.col("text"), F.col("before")).items()]).cache()
    try:
        if data.where("label = 1 and not held_out").isEmpty():
            return RedactionModel()
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(data.where("not held_out"))
        fitted = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=16, stepSize=0.3, seed=7).fit(vectors)
        model = RedactionModel(_parsed_trees(fitted.toDebugString))
        scored = data.where("held_out and label = 0").groupBy("generator").agg(F.max(model.score(F.col)).alias("highest")).collect()
        highest = {r["generator"]: r["highest"] for r in scored}
        return RedactionModel(model.trees, {g: max(0.2, highest.get(g, 0.0) + 0.05) for g in GENERATORS})
    finally:
        data.unpersist()


def _proposals(text: Column, model: RedactionModel) -> Column:
    """Accepted proposals of all generators, as sortable spans."""

    def described(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] + 1 - _BEFORE, F.lit(1)), F.least(s["start"], F.lit(_BEFORE)))
        values = F.struct(*[c.alias(k) for k, c in features(s["text"], before).items()])
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), values.alias("f"))

    def accepted(kind: str, pattern: str, order: int) -> Column:
        proposed = F.transform(matches(text, pattern), described)
        return of_kind(F.filter(proposed, lambda s: model.score(lambda name: s["f"][name]) > model.thresholds[kind]), kind, order)

    return F.concat(*[accepted(kind, pattern, i) for i, (kind, pattern) in enumerate(GENERATORS.items(), len(KINDS) + 1)])


def _uncovered(strict: Column, loose: Column) -> Column:
    """Loose spans that don't overlap a strict one; strict spans beside them in order of place are enough to tell."""
    every = F.array_sort(F.concat(strict, loose))
    strict_at = lambda spans, i: F.filter(F.slice(spans, F.greatest(i - 3, F.lit(1)), F.lit(9)), lambda s: s["order"] <= len(KINDS))
    marked = F.transform(F.array(every), lambda spans: F.filter(F.transform(spans, lambda s, i: F.when((s["order"] > len(KINDS)) & ~F.exists(strict_at(spans, i), lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])), s)), lambda s: s.isNotNull()))
    return F.when(F.size(loose) > 0, F.flatten(marked)).otherwise(loose)


def find_private_data(documents: DataFrame, model: RedactionModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns plus n_email, n_ip, n_card, n_phone, ``base`` and ``added`` span arrays, one row per document.

    A null text counts as empty and gives no spans; repeated rows each keep their own result.
    """
    docs = whole_text(documents.select(*dict.fromkeys((*keep, "text"))))
    found = docs.select("*", *[c.alias(f"_{k}") for k, c in strict_spans(F.col("text")).items()], (_proposals(F.col("text"), model) if model.trees else F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")).alias("_loose"))
    base = F.concat(*[of_kind(F.col(f"_{k}"), k, i) for i, k in enumerate(KINDS, 1)])
    counted = found.select(*keep, *[F.size(f"_{k}").cast("long").alias(f"n_{k}") for k in KINDS], base.alias("base"), "_loose")
    return counted.select(*keep, *[f"n_{k}" for k in KINDS], "base", _uncovered(F.col("base"), F.col("_loose")).alias("added"))


def span_lists(found: DataFrame) -> DataFrame:
    """The span arrays of :func:`find_private_data` as text columns base_spans and spans."""
    rest = [c for c in found.columns if c not in ("base", "added")]
    return found.select(*rest, listed(F.col("base")).alias("base_spans"), listed(F.col("base"), F.col("added")).alias("spans"))


def redact(documents: DataFrame, model: RedactionModel) -> DataFrame:
    """``documents`` with every found span replaced by its kind in angle brackets; overlapping spans merge into the first.

    All columns stay.  A null text stays null.
    """
    # Packed away, the documents' own columns can't clash with the counts.
    packed = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"))
    found = find_private_data(packed, model, ("text", "_row"))

    def piece(s: Column, before: Column) -> Column:
        # ``before`` is how far the spans up to here reach; a span that begins within them adds nothing.
        return F.when(s["start"] >= before, F.concat(F.substring(F.col("text"), before + 1, s["start"] - before), F.lit("<"), s["kind"], F.lit(">"))).otherwise(F.lit(""))

    every = F.array(F.array_sort(F.concat("base", "added")))
    clean = F.element_at(F.transform(every, lambda spans: F.concat(F.array_join(F.zip_with(spans, highest_before(spans["end"]), piece), ""), F.substring(F.col("text"), F.array_max(spans["end"]) + 1, F.length("text")))), 1)
    text = F.when(F.size("base") + F.size("added") > 0, clean).otherwise(F.col("_row.text"))
    return found.select(*[(text if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in documents.columns])
