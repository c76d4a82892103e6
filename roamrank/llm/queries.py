"""The operators applied to whole tables: each function takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm import (
    cap_filters,
    edit_counts,
    fill_in_middle,
    host_trust,
    mixing,
    neighbours,
    ngram_contrast,
    packing,
    repeated_spans,
    simhash,
    subsets,
    token_files,
    toxicity,
)
from roamrank.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages that an earlier document has are removed."""
    return repeated_spans.kept_digests(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A training mixture in which small sources are repeated and large ones thinned out."""
    return mixing.mix(_table(spark, folder, "documents"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens.

    The tokenizer file is taken from the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, folder, "documents"), tokenizer)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    scores = toxicity.score(docs, toxicity.train_on_labels(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links to near-duplicates, its group, and whether it is the one to keep."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return cap_filters.near_duplicates(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rules or by its host's place in the link graph."""
    return host_trust.judge(_table(spark, folder, "pages"))


def closeness_to_good_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much better each document fits a model of good documents than one of the whole corpus."""
    docs = _table(spark, folder, "documents")
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    return ngram_contrast.contrast(docs, subsets.with_ids(docs, good))


#: E-mail addresses and long hexadecimal keys.
PRIVATE = r"[\w.+-]+@[\w-]+\.[\w.-]+\w|\b[0-9a-f]{32,}\b"


def counts_after_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document before and after e-mail addresses and keys are masked.

    The tokenizer file is taken from the folder that TOKENIZER_DIR names.
    """
    docs = edit_counts.replacements(_table(spark, folder, "documents"), PRIVATE, "[private]")
    return edit_counts.count_edited(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def texts_with_missing_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document rearranged for learning to fill in its middle, and of the text rebuilt from that."""
    rows = fill_in_middle.rearrange(_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in a token file of all documents, and their checksum, read back from it.

    The tokenizer file is taken from the folder that TOKENIZER_DIR names.
    """
    path = run_folder(spark, "token-file")
    token_files.write(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
