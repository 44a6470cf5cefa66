"""Prepare a text corpus for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps; ``run``
writes every stage's result and reads it back for the next.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsift.llm import jobs, language, mixing, near_copies, passages, subwords
from boxsift.llm.tables import written_after
from boxsift.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without a clear language; ``lang`` is what the text shows.

    Null and empty texts have no letter. Repeated rows stay repeated.
    """
    known = language.sample_dictionaries(docs)
    found = language.identify(_packed(docs, "text"), known).where("not rejected")
    return _unpacked(found, docs, "text", lang=F.col("lang_pred"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies keep the document with the smallest id.

    Of rows that repeat id and text one stays. Documents without words, null
    ones included, are like no other and stay.
    """
    def find() -> DataFrame:
        groups = near_copies.group_near_copies(docs)
        first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "body")).alias("first"))
        alone = groups.where("component_id is null or n_shingles = 0").select(F.col("body").alias("kept_body"))
        return first.select(F.col("first.body").alias("kept_body")).union(alone).distinct()

    kept = written_after(find, "kept")
    packed = _packed(docs, "doc_id", "text").withColumn("kept_body", F.xxhash64("doc_id", "text"))
    return _unpacked(packed.join(kept, "kept_body").dropDuplicates(["kept_body"]), docs, "doc_id", "text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each long passage in one place only, and of similar paragraphs the first.

    A document of which nothing is left goes; ``n_chars`` is counted anew.
    Texts without such a passage, null and empty ones included, stay as they are.
    """
    repeated = written_after(lambda: passages.repeated_passages(docs), "repeated")
    cut = passages.remove_passages(_packed(docs, "doc_id", "text"), repeated)
    return _unpacked(cut, docs, "doc_id", "text", n_chars=F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source's documents as often as its target weight asks; a document may come up to three times.

    A null source is a source of its own. Documents without words have no weight and may come or go.
    """
    mixed = mixing.mix(_packed(docs, "doc_id", "text", "source")).where("copies > 0")
    times = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return _unpacked(times, docs, "doc_id", "text", "source")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of every document, with the digests of its ids and decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = subwords.encode_texts(docs, model)
    return jobs.digests(encoded, "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("encode", encode),
]


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage works on, and all others in one, so that no name of theirs meets the stage's own."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in needed]
    return docs.select(*needed, F.struct(F.lit(True).alias("kept"), *others).alias("other_columns"))


def _unpacked(rows: DataFrame, docs: DataFrame, *needed: str, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them with a new value; the constant in front of the others goes."""
    places = {name: i for i, name in enumerate((n for n in docs.columns if n not in needed), 1)}
    names = [f"_{i}" for i in range(len(places) + 1)]
    kinds = ", ".join(f"{name}: {field.dataType.simpleString()}" for name, field in zip(names, rows.schema["other_columns"].dataType))
    others = F.col("other_columns").cast(f"struct<{kinds}>")
    return rows.select(*[changed[name].alias(name) if name in changed else F.col(name) if name in needed else others[names[places[name]]].alias(name)
                         for name in docs.columns])


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_after(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
