"""The corpus pipeline over small tables with odd rows and column names, and over empty ones. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from aulaspark.llm import merkle, mixing

DOCS = "doc_id bigint, text string, source string, at string, of string, quota string, shard_size string, head string, to string"


def _run(spark, folder: str, docs: list[tuple], labels: list[tuple]) -> list:
    spark.createDataFrame([(*d, *"abcdef") for d in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rnd = random.Random(6)
    text = lambda: "\n".join(" ".join(f"w{rnd.randint(0, 4000)}" for _ in range(30)) for _ in range(4))
    clean = [(i, text(), "ab"[i % 2]) for i in range(120)]
    toxic = [(200 + i, f"{text()} vile{i % 3} slur{i % 3}", "a") for i in range(40)]
    odd = [(300, None, None), (301, "", "a"), (302, " \n", None), (None, "no id here", "b"), (303, "x" * 30_000, "b")]
    return [*clean, *toxic, *odd, clean[3], *((400 + i, clean[5][1], "a") for i in range(5))]


def test_pipeline(spark, tmp_path, docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    labels = [(i, 1, 0) for i in range(100)] + [(200 + i, 1, 1) for i in range(30)]
    rows = _run(spark, str(tmp_path), docs, labels)
    ids = {r["doc_id"] for r in rows}
    assert len({*range(120)} - ids) <= 6 and not ids & {*range(200, 240)}
    assert not ids & {*range(400, 405)}  # copies of document 5
    assert all(r["n_tokens"] > 0 and r["at"] == "a" and r["to"] == "f" for r in rows)


def test_pipeline_over_empty_tables(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    assert not _run(spark, str(tmp_path), [], [])


def test_columns_that_clash(spark, docs):
    df = spark.createDataFrame([(*d, *"abcdef") for d in docs], DOCS)
    for out in (mixing.mix_sources(df), merkle.with_next(df, ["text"])):
        assert {tuple(r)[-6:] for r in out.select(*df.columns).collect()} == {tuple("abcdef")} and out.count() == len(docs)
