"""From raw documents to token ids: the corpus pipeline.

Each stage reads what the one before it wrote. The first four filter or clean
documents and return the columns of ``documents``; the last encodes what is
left and decodes it again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm import bpe, decontamination, line_dedup, near_dedup, toxicity
from dukaflow.llm.tables import corpus_table, free_name
from dukaflow.sources.snapshots import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half, by a model of the labelled ones."""
    model = toxicity.fit(docs, corpus_table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, score).filter(F.col(score) < 0.5).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sites carry."""
    return line_dedup.without_boilerplate(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.without_near_duplicates(docs).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_benchmark(docs, corpus_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, and whether they decode to its text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    # staged, as encoding and decoding in one task would each keep a Python worker
    encoded = stage(spark, bpe.with_token_ids(docs.select("doc_id", "text"), path), "corpus-token-ids")
    return bpe.with_decoded_text(encoded, path).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the whole ``documents`` table, each written to the shared folder and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), f"corpus-{name}")
    return docs
