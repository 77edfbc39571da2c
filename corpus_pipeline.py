"""The corpus pipeline: from raw documents to a shuffled, tokenised training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, or
for the last one their tokens.  ``run`` writes every stage's result as Parquet
and reads it again, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm import exact_dedup, near_duplicates, sentencepiece_codec, source_mixing, toxicity
from mentionlens.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(scored.filter(F.col("score") >= toxicity.TOXIC), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    found = near_duplicates.find_near_duplicates(docs.select("doc_id", "text"))
    return docs.join(found.filter("component_id != doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their weights, in random order."""
    return source_mixing.mix_sources(docs).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of each document, and whether they decode to its text again (``round_trip``)."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = sentencepiece_codec.decode(sentencepiece_codec.encode(docs.select("doc_id", "source", "text"), model_file), model_file)
    return decoded.select("doc_id", "source", "tokens", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
