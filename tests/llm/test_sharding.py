"""Shuffles into shards: permutations, balance, reruns and odd rows."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatwatch.llm.sharding import document_shards, numbered, permuted, shuffle_into_shards
from tests.llm.rows import ODD, documents


@pytest.mark.parametrize("n", [1, 2, 3, 7, 64, 1009, 5003])
def test_every_place_is_taken_once(spark, n):
    rows = spark.range(n).select("id", permuted(F.col("id"), n, 5).alias("place"), permuted(F.col("id"), n, 6).alias("other")).collect()
    assert sorted(r.place for r in rows) == sorted(r.other for r in rows) == list(range(n))
    if n > 1000:
        assert sum(r.place == r.id for r in rows) < 10 and sum(r.place == r.other for r in rows) < 10
        assert sum(abs(r.place - r.id) for r in rows) / n == pytest.approx(n / 3, rel=0.1)


def test_numbers_follow_the_order_over_many_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.col("id") * 7919 % 5000).alias("key"), F.lit("x").alias("row_number"))
    got = numbered(rows.repartition(13), "key").orderBy("row_number").collect()
    assert [r.row_number for r in got] == list(range(5000))
    keys = [-1 if r.key is None else r.key for r in got]
    assert keys == sorted(keys)


def test_shards_keep_all_rows_and_reruns_agree(spark):
    docs = documents(spark, ODD * 40 + ["same"] * 300, [None, *range(3, len(ODD) * 40 + 302)]).withColumn("shard", F.lit("old"))
    order = ("doc_id",)
    first = shuffle_into_shards(docs, order, shards=7)
    again = shuffle_into_shards(docs.repartition(5), order, shards=7)
    rows = [(r.doc_id, r.text, r.shard, r.slot) for r in first.collect()]
    assert sorted(rows, key=str) == sorted(((r.doc_id, r.text, r.shard, r.slot) for r in again.collect()), key=str)
    assert Counter(r[:2] for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = {}
    for _, _, shard, slot in rows:
        slots.setdefault(shard, []).append(slot)
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert set(first.columns) == set(docs.columns) | {"slot"}
    assert shuffle_into_shards(docs.limit(0), order).count() == 0


def test_documents_have_sizes_and_checksums(spark, tmp_path):
    texts = {i: t for i, t in enumerate([*ODD, "é€𝄞", "twice", "twice"])}
    documents(spark, list(texts.values())).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_shards(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
