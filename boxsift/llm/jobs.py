"""Named corpus jobs over a folder of Parquet tables, each ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsift.llm import (alignment, caps, cascade, fingerprints, language, manifest, mixing, near_copies, passages, shards, subwords,
                         token_counts)
from boxsift.tables import read_table


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 5, 2, 1 takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix(docs)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt uniformly into 40 shards whose row counts differ by one at most."""
    dealt = shards.into_shards(read_table(spark, root, "documents"), 40)
    text = F.coalesce(F.col("text"), F.lit(""))  # read from the shards, so the digests show what arrived there
    return dealt.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """A third of the documents, by key, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    known = language.sample_dictionaries(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), known).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, root, "documents")
    return token_counts.count_tokens(docs, _vocabulary("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > 1024)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = subwords.encode_texts(read_table(spark, root, "documents"), _vocabulary("piece_bpe_32k.model"))
    return digests(encoded)


def digests(encoded: DataFrame, *more: str) -> DataFrame:
    return encoded.select("doc_id", *more, F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes all quality rules."""
    docs = read_table(spark, root, "documents")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = cascade.apply_rules(docs, cascade.cascade_order(docs), measures=counts)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "rules_run")


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by five-word shingles at a Jaccard similarity of 0.8."""
    return near_copies.group_near_copies(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return caps.link_vectors(read_table(spark, root, "embeddings"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that occurs again in the documents, word by word or as a similar paragraph."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and of an edited copy, and how alike these and the next document are."""
    return fingerprints.fingerprint_edits(read_table(spark, root, "documents"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """A manifest over all documents, checked against a copy in which a fifth of them lost its capitals."""
    docs = read_table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    columns = ("doc_id", "source", "lang", "n_chars")
    lowered = manifest.digest_of(*columns, F.translate("text", capitals, capitals.lower()))
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, lowered)
    proven = manifest.prove_rows(manifest.build_manifest(docs, manifest.digest_of(*columns, "text"), altered))
    return proven.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified")


def align_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How two vocabularies cut every document, and how common its pairs of overlapping tokens are in the corpus."""
    docs = read_table(spark, root, "documents")
    paths = _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model")
    aligned = alignment.align_texts(docs, *paths)
    sums = alignment.link_statistics(aligned, len(alignment.vocabularies(*paths)[1].tokens))
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
                                                    F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
