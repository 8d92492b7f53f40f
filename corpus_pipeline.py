"""From raw documents to token ids for training a language model.

Toxic documents go, repeated lines are cut, one document stays of each group of near duplicates, the sources are mixed
to their target weights, and the texts that the mix takes are encoded. Every stage reads all that the one before kept,
and its result is written before the next one starts, so a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm import bpe, lines, mixing, queries, simhash, toxicity
from aulaspark.session import run_folder

TOXIC = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity, learned from the labels that are not held out, is below one half."""
    labels = queries.table(spark, sf_dir, "labels").where(~queries.held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < TOXIC).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier document's."""
    return lines.drop_repeated_lines(docs).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHashes of three-word shingles that differ in at most three bits."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that the mix takes: a row for each time a text is taken, the last one cut where its share ends."""
    return mixing.take_mix(mixing.mix_sources(docs), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(docs, ranks).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; returns the encoded texts as written."""
    docs, folder = queries.table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
