"""N-gram join, passage dedup and line dedup against plain Python over made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatwatch.llm.components import components
from heatwatch.llm.line_dedup import remove_widespread_lines
from heatwatch.llm.ngram_join import join_documents, overlap_links, part_keys
from heatwatch.llm.common import filtered_joins
from heatwatch.llm.passage_dedup import SIMILAR, WIDTH, alike, compact_windows, repeated_passages
from tests.llm.rows import ODD, documents, lower, prose, words


def near_copies():
    """Families whose members differ in a few words, beside odd and unrelated texts."""
    texts = list(ODD)
    for family in range(6):
        base = prose(family, 120).split(" ")
        for copy in range(8):
            changed = list(base)
            for i in range(copy):
                changed[(i * 37 + copy * 11) % len(changed)] = f"new{copy}x{i}"
            texts.append(" ".join(changed))
    return texts + [prose(100 + i, 60) for i in range(20)] + texts[:12]


def expected_components(texts, size, percent):
    sets = []
    for t in texts:
        w = words(lower(t))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, size, percent):
    texts = near_copies()
    got = join_documents(documents(spark, texts), size, percent)
    assert sorted(map(tuple, got.collect())) == expected_components(texts, size, percent)


def test_linked_sets_share_a_part_and_are_found():
    rng = np.random.default_rng(5)
    for n in (6, 11, 40, 300, 2000):
        for percent in (80, 90):
            a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
            gone = int(len(a) * (100 - percent) / 100)  # the least similar pair that links
            b = a[gone:]
            if 100 * len(b) < percent * len(a) or gone == 0:
                continue
            assert set(part_keys(a, percent)) & set(part_keys(b, percent))
            assert overlap_links([a, b], percent) == [(0, 1)]


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 201)}


def test_windows_are_those_of_the_cartesian_tree():
    values = np.random.default_rng(2).permutation(500).astype(np.uint64)

    def tree(low, high):
        if high - low + 1 < 15:
            return set()
        place = low + int(np.argmin(values[low : high + 1]))
        return {(low, place, high)} | tree(low, place - 1) | tree(place + 1, high)

    assert {tuple(w) for w in compact_windows(values, 15).tolist()} == tree(0, 499)


def test_shared_passages_are_found_and_others_left(spark):
    passage, changed = prose(1, 80), prose(1, 80).split(" ")
    changed[40] = "different"
    texts = [prose(10, 200) + passage + prose(11, 90), prose(12, 50) + "\n" + passage + prose(13, 300), prose(14, 400)]
    texts += [prose(15, 70) + " ".join(changed) + prose(16, 70), *ODD]
    got = {r.doc_id: r for r in repeated_passages(documents(spark, texts)).collect()}
    assert set(got) == {1, 3}
    for doc, start in ((1, 50), (3, 70)):
        found = got[doc]
        assert found.first_doc_id == 0
        assert abs(found.first_word - start) <= 5 and abs(found.first_word + found.n_words - start - 80) <= 5


def test_earlier_partial_quotes_hide_no_passage(spark):
    texts = []
    for family in range(40):
        passage = prose(family, 50).split(" ")
        texts.append(prose(100 + family, 40) + " ".join(passage[:42]) + " " + prose(200 + family, 40))
        texts += [prose(300 + copy + family, 40) + " ".join(passage) + prose(500 + copy + family, 40) for copy in (0, 100)]
    got = {r.doc_id: r.first_doc_id for r in repeated_passages(documents(spark, texts)).collect()}
    assert {i for i in range(2, 120, 3)} <= set(got)


@pytest.mark.parametrize("quotes", [0, 1])
def test_nearly_equal_passages_are_found(spark, quotes):
    """Copies with two of 60 words changed, also behind earlier documents that quote 40 of the words."""
    texts, copies = [], set()
    for family in range(100):
        passage = prose(family, 60, 10**6).split()
        copy = list(passage)
        copy[8 + family % 17] = copy[32 + family % 20] = "changed"
        shared = [passage[i : i + 5] == copy[i : i + 5] for i in range(56)]
        assert sum(shared) >= 0.8 * len(shared)
        for n, part in enumerate([passage[family % 21 :][:40]] * quotes + [passage, copy]):
            texts.append(prose(1000 + 10 * family + n, 60, 10**6) + " ".join(part) + " " + prose(5000 + 10 * family + n, 60, 10**6))
        copies.add(len(texts) - 1)
    got = {r.doc_id for r in repeated_passages(documents(spark, texts)).collect()}
    assert got <= copies
    assert len(got) >= 0.9 * len(copies)


def test_passages_of_texts_that_share_an_id(spark):
    passage = prose(1, 80)
    texts = [prose(2, 300) + passage, "short", prose(3, 60), None, prose(4, 90) + passage, "short", prose(5, 400)]
    got = repeated_passages(documents(spark, texts, ids=[1, 1, 1, 1, 2, 2, None])).collect()
    assert {(r.doc_id, r.first_doc_id) for r in got} == {(2, 1)}
    assert sum(r.n_words for r in got) <= 90


def test_alike_parts_are_long_and_similar():
    rng = np.random.default_rng(3)
    for _ in range(60):
        mine, other = rng.integers(0, 1 << 31, (2, 150)).astype(np.int32)
        low, high = np.sort(rng.integers(0, 151, 2))
        other[low:high] = mine[low:high]
        other[rng.integers(0, 150, rng.integers(0, 30))] = -1
        same = np.isin(mine, other)
        exists = any(same[i:j].mean() >= SIMILAR for i in range(150) for j in range(i + WIDTH, 151))
        parts = alike(mine, other)
        assert all(j - i >= WIDTH and same[i:j].mean() >= SIMILAR for i, j in parts)
        # A part may be a little short once its unequal ends are cut off.
        assert exists or not parts
        if same[low:high].all() and high - low >= WIDTH:
            assert parts == [(low, high)]


def test_windows_stay_in_their_texts():
    values = np.random.default_rng(4).integers(1, 200, 900).astype(np.uint64)
    starts = np.array([0, 300, 300, 310, 330, 900])
    apart = [compact_windows(values[a:b], 15) + a for a, b in zip(starts[:-1], starts[1:], strict=True)]
    assert np.array_equal(compact_windows(values, 15, starts), np.concatenate(apart))


def test_lines_on_many_sites_go(spark):
    rows = [(i, f"Menu | Home\nown line {i}\n\n  shared by three {i % 10} \n", f"site{i % 12}") for i in range(36)]
    rows += [(99, None, "site0"), (100, "Menu | Home", None), (100, "Menu | Home", None), (101, "", "site1")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, site STRING")
    got = remove_widespread_lines(docs, min_sites=12).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.text == (f"own line {r.doc_id}\n\n  shared by three {r.doc_id % 10} \n" if r.doc_id < 36 else "")
        assert r.n_removed == (r.doc_id < 36 or r.doc_id == 100)


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert join_documents(docs).count() == repeated_passages(docs).count() == 0
    assert remove_widespread_lines(docs.withColumn("site", F.col("source"))).count() == 0


def test_shuffled_joins_drop_rows_without_a_partner_first(spark, tmp_path):
    for name, rows in (("windows", spark.range(10_000)), ("shared", spark.range(0, 10_000, 100).selectExpr("id", "2 AS n"))):
        rows.write.parquet(str(tmp_path / name))
    windows, shared = (spark.read.parquet(str(tmp_path / name)) for name in ("windows", "shared"))
    setting = "spark.sql.optimizer.runtime.bloomFilter.numBits"
    before = spark.conf.get(setting)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with filtered_joins(spark, 100):
            met = windows.join(shared.where("n > 1"), "id")
            assert "might_contain" in met._jdf.queryExecution().optimizedPlan().toString()
            assert met.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert spark.conf.get(setting) == before
