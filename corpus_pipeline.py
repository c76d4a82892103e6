"""A corpus made ready for training, stage by stage.

Each stage takes the documents that the one before kept, and returns the
columns of ``documents``; the last one returns the packed training windows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roamrank.llm import mixing, packing, repeated_spans, simhash, toxicity
from roamrank.session import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learnt from the folder's ``labels``.

    Each row is judged by its own text, with or without an id.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_on_labels(docs, labels)
    return docs.where(toxicity.probability("text", model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    rejected = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return repeated_spans.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until their sources have their target weights, in random order."""
    return mixing.mix(docs).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training windows, with the tokenizer that TOKENIZER_DIR holds."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("pack_windows", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
