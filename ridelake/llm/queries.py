"""Corpus queries: each applies one operator to a whole stored table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import chat_template, clustering, exact_duplicates, lexicon, line_templates, near_duplicates, packing, private_data, quality, resampling, secret_links, simhash, vector_search
from ridelake.sources.tables import new_work_path, read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    found = private_data.span_lists(private_data.find_private_data(documents, private_data.fit(documents)))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it stays."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score(documents.select("doc_id", "text"), quality.fit(documents))
    return scored.select("doc_id", F.round("quality_score", 6).alias("quality_score"), (F.col("quality_score") >= quality.LEAST_SCORE).alias("kept"))


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without recurring lines, with the numbers of the lines dropped."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents"), report=True)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and learnt texts back from the result.

    conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv, text, learn in zip(batch["conv_id"], batch["formatted"], batch["learn"]):
                turns = chat_template.read_turns(text)
                learnt = "".join(chat_template.unescaped(text[s["start"] : s["end"]]) for s in learn)
                digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
                out.append((conv, len(turns), digest, len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = chat_template.format_conversations(conversations)
    return formatted.mapInPandas(rows, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector_search.quantized(F.col("embedding")).alias("weights"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the strict spans, and all spans."""
    found = secret_links.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    encoded = lexicon.encode_documents(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_duplicates.exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how alike the text's is to the edited one's and to that of ``next_id``."""
    path = new_work_path(texts.sparkSession, "fingerprints")
    prints = texts.select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        simhash.fingerprint(F.col("text")).alias("own"), simhash.fingerprint(F.col("edited")).alias("other"),
    )
    prints.write.parquet(path)
    stored = texts.sparkSession.read.parquet(path)
    following = stored.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    own, other = F.col("own"), F.col("other")
    return stored.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", simhash.as_text(own).alias("fingerprint"), simhash.as_text(other).alias("edited_fingerprint"),
        simhash.likeness(own, other).alias("near_edited"), simhash.likeness(own, F.col("following")).alias("near_next"),
    )


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding, its squared distance, the sums of those, and a digest of its centroid."""
    vectors = read_table(spark, data_dir, "embeddings").where("size(embedding) = 64").select("vec_id", vector_search.quantized(F.col("embedding")).alias("weights")).where("weights is not null")
    start = clustering.first_vectors(vectors, 8, seed=3)
    if not start:
        return vectors.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    assigned, centroids = clustering.k_means(vectors, start, rounds=10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance")).scalar()
    return assigned.join(per_cluster, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), F.element_at(F.array(*map(F.lit, digests)), F.col("cluster") + 1).alias("centroid_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and its place among the quarter drawn by it."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
