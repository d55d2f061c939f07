"""The corpus operators over the table ``documents`` of a folder, each with its usual settings.

Every function takes ``(spark, folder)``, reads ``<folder>/documents.parquet`` whole and returns the
operator's full result. The operators' own modules describe methods, columns and odd cases.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm import (decontaminate, filter_audit, jaccard_join, language, manifest, mixing,
                           secret_scan, surrogates, token_counts, toxicity, transducer)
from delaycast.llm.exact_dedup import EXACT_COPIES_SQL as EXACT_COPIES_SQL
from delaycast.llm.exact_dedup import exact_groups
from delaycast.llm.substring_dedup import without_earlier_bytes, without_repeated_passages
from delaycast.session import join_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies up to white space, and which copy stays."""
    return exact_groups(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, as components."""
    return jaccard_join.near_copies(table(spark, folder, "documents")).drop("kept", "row_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    cut = without_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", F.col("size").alias("n_words"), F.col("removed").alias("n_removed"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    cut = without_earlier_bytes(table(spark, folder, "documents"))
    return cut.select("doc_id", F.col("size").alias("n_bytes"), F.col("removed").alias("n_removed"),
                      F.col("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain benchmark items, also with other numbers or names."""
    return decontaminate.benchmark_leaks(table(spark, folder, "documents"),
                                         table(spark, folder, "benchmark")).drop("row_key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mixed(table(spark, folder, "documents")).drop("row_key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out of the profiles."""
    documents = table(spark, folder, "documents")
    held_out = language.fold(4) == 2
    profiles = language.language_profiles(documents.filter(~held_out))
    return language.identified(documents, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by consistent surrogates."""
    return surrogates.with_surrogates(table(spark, folder, "documents"), key="corpus-surrogates")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the documents is held out of the labels."""
    documents, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    held_out = language.fold(5) == 0
    labelled = documents.select("doc_id", "text").join(
        labels.select("doc_id", "toxic"), "doc_id").filter(~held_out)
    return toxicity.toxicity(documents, toxicity.toxicity_model(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None,
                    limit: int = 512) -> DataFrame:
    """Tokens of each document, and whether they exceed ``limit``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file; by default
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.token_counts(table(spark, folder, "documents"), transducer.load(path))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in the Merkle tree of the corpus, tried on altered texts.

    For a fifth of the documents, chosen by id, the check starts from a copy whose capitals A-Z
    were made small: ``verified`` tells whether the tree still accepts the document.
    """
    documents = table(spark, folder, "documents")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    capitals = string.ascii_uppercase
    altered = manifest.leaf_digest(F.translate("text", capitals, capitals.lower()))
    proved = manifest.with_proofs(documents.select(
        "doc_id", "source", manifest.leaf_digest().alias("leaf"),
        F.when(chosen, altered).alias("altered")))
    checked = manifest.folded(F.col("path"), F.coalesce("altered", "leaf"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
        checked.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes in every order of the filters, by source."""
    return filter_audit.filter_interactions(table(spark, folder, "documents"),
                                            table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in each document, also of encoded ones."""
    found = secret_scan.secrets(table(spark, folder, "documents"))
    plain = F.filter("found", lambda s: s["layer"] == 0)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(joined(plain), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
