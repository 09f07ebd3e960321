"""Stages of the corpus pipeline over made-up documents with shared ids, NULLs, repeated rows and clashing columns."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import ODD, documents, prose

GOOD = [prose(i, 120) for i in range(6)]
PASSAGE = prose(50, 30)
JUNK = "buy now " * 200


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder with labels and a benchmark."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, 1, 0), (1, None, 0)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", PASSAGE), (None, None)], "item_id STRING, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(stage, spark, docs, tables):
    """Rows that the stage keeps; its result must have the columns of the input."""
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns and {r.row_key for r in out.select("row_key").distinct().collect()} <= {"x"}
    return Counter((r.doc_id, r.text) for r in out.collect())


def test_junk_goes_though_it_shares_an_id(spark, tables):
    docs = documents(spark, [*GOOD, JUNK, GOOD[5], *ODD], [0, 1, 2, 3, 4, 5, 5, 5, None, *range(20, 19 + len(ODD))])
    want = Counter({(i, GOOD[i]): 1 for i in range(5)}) + Counter({(5, GOOD[5]): 2})
    assert kept(pipeline.keep_good_texts, spark, docs, tables) == want


def test_one_of_each_group_stays(spark, tables):
    """Id 7 has a copy of document 3 and a text of its own; a repeated row shares the fate of its twin."""
    near = GOOD[0].replace("W", "v", 1)
    docs = documents(spark, [GOOD[0], near, GOOD[1], GOOD[1], GOOD[2], GOOD[3], GOOD[3], None, "", ""], [4, 2, 7, 3, 7, 9, 9, 30, 31, None])
    want = Counter({(2, near): 1, (3, GOOD[1]): 1, (7, GOOD[2]): 1, (9, GOOD[3]): 2, (30, None): 1, (31, ""): 1, (None, ""): 1})
    assert kept(pipeline.keep_one_of_each, spark, docs, tables) == want


def test_benchmark_passages_go(spark, tables):
    docs = documents(spark, [GOOD[0], GOOD[1] + PASSAGE, GOOD[1], GOOD[2], GOOD[2], None, ""], [1, 5, 5, 6, 6, None, 8])
    want = Counter({(1, GOOD[0]): 1, (5, GOOD[1]): 1, (6, GOOD[2]): 2, (None, None): 1, (8, ""): 1})
    assert kept(pipeline.drop_benchmark_texts, spark, docs, tables) == want


def test_mix_keeps_columns_and_shared_ids_apart(spark, tables):
    docs = documents(spark, [GOOD[0], GOOD[1], GOOD[2], GOOD[2], None, ""], [1, 1, 2, 2, 3, None])
    rows = kept(pipeline.mix_sources, spark, docs, tables)
    assert rows and all(any(text in GOOD[i] for i in ((0, 1) if doc == 1 else (2,))) for doc, text in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_all_stages_run_in_turn(spark, tables, tmp_path):
    docs = documents(spark, [*GOOD, GOOD[0], JUNK, GOOD[1] + PASSAGE, *ODD])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    # The first source weighs most and is used whole, several times.
    assert {0, 3} <= {r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()} <= set(range(6))
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
