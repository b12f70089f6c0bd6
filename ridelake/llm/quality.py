"""Quality of documents, learnt from rules of thumb without labelled data.

Several heuristic labellers look at the shapes of a text's words (letters
become a or A, digits 0, signs stay) and vote good, bad or nothing; most know one
kind of junk only.  Expectation maximisation over the counts of all vote
patterns estimates how often each labeller is right where it votes, and with
that the chance that a document is good.  These posterior labels train a
linear scorer on hashed shapes, which then scores every document by all of its
words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.spans import whole_text
from ridelake.sources.tables import new_work_path

HASH_SIZE = 1 << 14
#: Documents stay unless they are clearly bad; short ones give little evidence.
LEAST_SCORE = 0.3
LABELLERS = ("plain", "signs", "capitals", "cells", "shouts", "line_repeats", "word_repeats", "word_length")


def shapes(text: Column) -> Column:
    """``text`` with runs of small letters as a, capitals as A and digits as 0."""
    # The plain class takes most letters in a quick first pass.
    small = F.regexp_replace(F.regexp_replace(text, "[a-z\u00df-\u00f6\u00f8-\u00ff]+", "a"), r"[\p{Ll}\p{Lo}\p{M}]{2,}+|[\p{Ll}\p{Lo}\p{M}&&[^a]]", "a")
    return F.regexp_replace(F.regexp_replace(small, r"\p{Lu}+", "A"), r"\p{Nd}+", "0")


def repetition(text: Column) -> Column:
    """Share of words that occurred before in the text, in tenths; longer texts repeat more."""
    def tenths(words: Column) -> Column:
        natural = F.pow(F.size(words), F.lit(-0.15))
        return F.floor(10 * (1 - F.least(F.size(F.array_distinct(words)) / F.size(words) / natural, F.lit(1.0)))).cast("int")

    return F.element_at(F.transform(F.array(F.split(text, " ")), tenths), 1)


def votes(text: Column, shape: Column, repeated: Column, words: Column) -> dict[str, Column]:
    """1 for good, -1 for bad, 0 for no vote."""
    share = lambda pattern: F.regexp_count(shape, F.lit(pattern)) / words
    against = lambda found: F.when(found, -1).otherwise(0)
    lines = F.split(text, "\n")
    plain = share(r"(?<!\S)['\"(]?A?a(?:['-]A?a)*[,.;:!?'\")]*(?!\S)")
    return {
        "plain": F.when(plain < 0.6, -1).when((plain > 0.8) & (repeated < 5), 1).otherwise(0),
        "signs": against(share(r"[^\s\w.,;:!?'\"()|-]+") > 0.2),
        "capitals": against(share(r"(?<!\S)A[^a\s]*(?!\S)") > 0.4),
        "cells": against(share(r"(?<!\S)\|(?!\S)") > 0.15),
        "shouts": against(share("!+") > 0.3),
        "line_repeats": against((F.size(lines) >= 4) & (F.size(F.array_distinct(lines)) / F.size(lines) < 0.4)),
        "word_repeats": against((words >= 8) & (repeated >= 6)),
        "word_length": against((words >= 8) & ~(F.length(text) / words).between(2.5, 16)),
    }


def posterior(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Chance of good for each vote pattern, and each labeller's accuracy where it votes.

    Either class is as likely before the votes.  Labellers start out as mostly
    right, which settles which class is which, and ten imagined votes at that
    accuracy keep rare ones near it.
    """
    accuracy = np.full(patterns.shape[1], 0.9)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-patterns @ np.log(accuracy / (1 - accuracy))))
        right = counts @ ((patterns > 0) * p[:, None] + (patterns < 0) * (1 - p)[:, None])
        accuracy = (right + 9) / (counts @ abs(patterns) + 10)
    return p, accuracy


@dataclass(frozen=True)
class QualityModel:
    scorer: LogisticRegressionModel | None
    #: How often each labeller is right where it votes.
    accuracy: dict[str, float]


def _described(documents: DataFrame) -> DataFrame:
    """``documents`` plus _shape and _repeated; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.withColumns({"_shape": shapes(text), "_repeated": repetition(text)})


def _features(described: DataFrame) -> DataFrame:
    """Hashed, normalized counts of word shapes; repetition weighs like a fifth of the words."""
    words = F.split(F.trim(F.col("_shape")), r"\s+")
    tokens = F.concat(words, F.array_repeat(F.concat(F.lit("repeated "), F.col("_repeated")), F.ceil(F.size(words) / 5).cast("int")))
    counted = HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=HASH_SIZE).transform(described.withColumn("_tokens", tokens))
    return Normalizer(inputCol="_counts", outputCol="features").transform(counted)


def fit(documents: DataFrame, sample_documents: int = 20_000) -> QualityModel:
    """Votes on all documents set the accuracies; about ``sample_documents``, chosen by a hash of doc_id, train the scorer."""
    docs = _described(whole_text(documents.select("doc_id", "text")))
    docs = docs.withColumn("_words", F.greatest(F.regexp_count("_shape", F.lit(r"\S+")), F.lit(1)))
    voted = docs.select("doc_id", "_shape", "_repeated", *[v.cast("int").alias(k) for k, v in votes(F.col("text"), F.col("_shape"), F.col("_repeated"), F.col("_words")).items()])
    seen = voted.groupBy(*LABELLERS).count().collect()  # at most 3 to the power of the labellers
    if not seen:
        return QualityModel(None, {})
    patterns = np.array([[r[k] for k in LABELLERS] for r in seen])
    counts = np.array([r["count"] for r in seen], float)
    chance, accuracy = posterior(patterns, counts)
    table = documents.sparkSession.createDataFrame([(*map(int, p), float(c)) for p, c in zip(patterns, chance)], ", ".join([*(f"{k} int" for k in LABELLERS), "chance double"]))
    share = min(1.0, sample_documents / counts.sum())
    sample = voted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).join(F.broadcast(table), list(LABELLERS))
    # A posterior label is a good and a bad example, weighted by their chances.
    labelled = sample.select("_shape", "_repeated", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight")))).alias("l")).select("_shape", "_repeated", "l.*").where("weight > 0.01")
    scorer = None
    if chance.min() < 0.5 < chance.max():
        fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(_features(labelled).select("features", "label", "weight"))
        # A fitted model holds on to its training session, which tasks can't receive; a stored one doesn't.
        path = new_work_path(documents.sparkSession, "quality-scorer")
        fitted.save(path)
        scorer = LogisticRegressionModel.load(path)
    return QualityModel(scorer, dict(zip(LABELLERS, accuracy.tolist())))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` plus ``quality_score``, the chance that a document is good.

    Texts without words, null ones too, are not judged and score 1, as does
    everything under a model that saw only one kind of document.
    """
    if model.scorer is None:
        return documents.withColumn("quality_score", F.lit(1.0))
    # The model's own columns can't clash with the documents' while these are packed away.
    packed = _described(documents.select("text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"))).drop("text")
    scored = model.scorer.transform(_features(packed))
    chance = F.when(F.col("_shape").rlike(r"\S"), vector_to_array("probability")[1]).otherwise(1.0)
    return scored.select("_row.*", chance.alias("quality_score"))


def drop_low_quality(documents: DataFrame, least: float = LEAST_SCORE, sample_documents: int = 20_000) -> DataFrame:
    """The documents that score at least ``least``; columns stay as they are."""
    packed = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    return score(packed, fit(documents, sample_documents)).where(F.col("quality_score") >= least).select("document.*")
