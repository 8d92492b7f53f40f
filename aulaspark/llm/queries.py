"""The text-corpus operators over whole tables, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm import (
    bpe, extraction, lines, merkle, mixing, quality, search, simhash, tokenfiles, toxicity, urls, vectors)
from aulaspark.session import run_folder

#: Listed hosts and path beginnings with what becomes of their pages.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their id, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts, notices and other parts that surround it."""
    return extraction.extract_main_text(table(spark, folder, "pages")).drop("html")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of those that are not held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit_quality(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = quality.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by inner product of their integer components."""
    whole = vectors.quantized(table(spark, folder, "embeddings"))
    return vectors.nearest_vectors(whole, whole.where(F.col("vec_id") % 50 == 0), k=5)


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third comes from the next document.

    ``sections`` and ``edited_sections`` are the branches of their Merkle trees: where they differ, the text was edited.
    ``near_edited`` and ``near_next`` tell how alike the document is to its edited copy and to the next document.
    """
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select("doc_id", text.alias("text"))
    both = merkle.with_next(documents.withColumn("fingerprint", merkle.fingerprint(F.col("text"))),
                            ["text", "fingerprint"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    both = both.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - third),
                                              F.substring("next_text", F.lit(1), third)))
    both = both.withColumn("edited_fingerprint", merkle.fingerprint(F.col("edited")))
    own = F.col("fingerprint")
    return both.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", merkle.merkle_tree(F.col("text"))["sections"].alias("sections"),
        merkle.merkle_tree(F.col("edited"))["sections"].alias("edited_sections"),
        merkle.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        merkle.likeness(own, F.col("next_fingerprint")).alias("near_next"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and which lines those were."""
    return lines.drop_repeated_lines(table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of eight words or more that nearly repeat one of an earlier document.

    ``removed_lines`` numbers them from 1.
    """
    found = lines.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), min_words=8, within=False)
    return found.select("doc_id", "text", F.transform("removed", lambda r: r["line"] + 1).alias("removed_lines"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and its group of documents linked by at most three bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, radius=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document, by its source's weight."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(documents).drop("source", "text")


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence")


def text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE ids and of the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(table(spark, folder, "documents").select("doc_id", "text"), ranks, keep_ids=False
                                ).drop("text")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match every benchmark item best by their words."""
    return search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the compressed files written for them."""
    files = tokenfiles.write_token_files(
        table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        f"{run_folder(spark, 'token_files')}/ids")
    return tokenfiles.read_documents(files)
