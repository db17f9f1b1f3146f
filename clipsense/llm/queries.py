"""One function for each registered query: an operator applied to its whole table."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipsense.llm import (centroids, conversations, credentials, exact_duplicates, fertility, labelled, licenses,
                           mixing, near_vectors, packing, quality, simhash, token_counts, toxicity)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of each document so that sources meet their weights."""
    return mixing.mix_sources(table(spark, root, "documents"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups by fingerprints that differ in at most four bits."""
    found = simhash.near_duplicate_documents(table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels"))
    scored = docs.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by format, a digest of those spans, and all spans."""
    found = credentials.find_secrets(table(spark, root, "documents"))
    strong = F.filter("spans", lambda s: s["place"] < len(credentials.STRONG))
    counts = [F.size(F.array_remove(F.col("spans.kind"), kind)) for kind in credentials.STRONG]
    counts = [(F.size("spans") - left).cast("long").alias(f"n_{kind}") for kind, left in zip(credentials.STRONG, counts)]
    return found.select("doc_id", *counts, F.sha2(credentials.spans_text(strong), 256).alias("base_sha256"),
                        credentials.spans_text(F.col("spans")).alias("spans"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return near_vectors.near_duplicate_vectors(table(spark, root, "embeddings"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Word and token counts of every document."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document, with their family."""
    docs = table(spark, root, "documents")
    return licenses.find_licenses(docs, licenses.fit_licenses(docs))


def fertility_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and the verdict of the quality rules for every document."""
    return fertility.quality_rules(table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels"))
    scored = docs.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """Equal texts among all documents: the later half by id is checked against a snapshot of the earlier one."""
    docs = table(spark, root, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    earlier = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return exact_duplicates.deduplicate(docs.where(earlier), docs.where(~earlier))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with the summed distances and a digest of its final centroid."""
    found = centroids.cluster_vectors(table(spark, root, "embeddings"))
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids.tolist())]
    sums = found.vectors.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("cluster_inertia"))
    every = F.sum("cluster_inertia").over(Window.partitionBy())
    # One row for each centroid.
    about = (spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(F.broadcast(sums), "cluster")
             .select("cluster", F.col("cluster_inertia").try_cast("long").alias("cluster_inertia"),
                     every.try_cast("long").alias("inertia"), "centroid_sha256"))
    return found.vectors.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired messages."""
    repair = conversations.repair_conversations(rows)
    digests = conversations.conversation_digests(repair.messages).withColumnRenamed("conv_id", "id")
    nothing_left = F.sha2(F.lit(""), 256)
    return (repair.summary.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing_left)))
