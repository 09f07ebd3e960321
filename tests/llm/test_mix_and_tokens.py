"""Source mixing and token files: exact round trips over made-up texts."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from heatwatch.llm.mixing import lay_out, mixed_blocks, mixed_texts, permuted, source_targets
from heatwatch.llm.token_files import pack, read_token_files, tokenizer_json, unpack, write_token_files
from tests.llm.rows import ODD, documents, prose, words


def test_permutations_use_every_place_once():
    for n in (1, 2, 3, 1000):
        assert sorted(permuted(np.arange(n), n, 9)) == list(range(n))


def water_filled(sizes, weights, repeats):
    """Targets found one stop at a time: a source above its limit is stopped, and the others share the rest again."""
    free, targets = dict(sizes), {}
    while True:
        left, shares = sum(sizes.values()) - sum(targets.values()), sum(weights[s] for s in free)
        over = {s: repeats * n for s, n in free.items() if left * weights[s] / shares > repeats * n}
        if not over:
            return targets | {s: left * weights[s] / shares for s in free}
        targets |= over
        free = {s: n for s, n in free.items() if s not in over}


@pytest.mark.parametrize("sizes", [[200, 200, 200], [900, 900, 900], [3000, 10, 7, 1, 40, 9000], [1, 1], [5]])
def test_words_taken_equal_the_targets(spark, sizes):
    """Small sources, several of them stopped at three times their size."""
    rows = [(i * 100 + j, prose(i + j, n // 3 if j else n - 2 * (n // 3)), f"s{i}") for i, n in enumerate(sizes) for j in range(3)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    laid = lay_out(docs).cache()
    want = water_filled({f"s{i}": n for i, n in enumerate(sizes)}, {f"s{i}": (5, 2, 1)[i % 3] for i in range(len(sizes))}, 3)
    targets = source_targets(laid)
    assert {r.source: r.target for r in targets.collect()} == pytest.approx(want)
    source, size, taken, used = {r[0]: r[2] for r in rows}, {r[0]: len(words(r[1])) for r in rows}, Counter(), Counter()
    for r in mixed_blocks(laid, targets, shard_slots=4).collect():
        taken[source[r.doc_id]] += r.n_words
        used[r.doc_id] += r.n_words
    assert all(abs(taken[s] - target) <= 0.5 for s, target in want.items())
    assert all(n <= 3 * size[doc] for doc, n in used.items())


def test_mix_meets_its_targets(spark):
    texts = [prose(i, 400 if i % 3 else 40) for i in range(90)] + ODD
    laid = lay_out(documents(spark, texts)).cache()
    assert laid.count() == len(texts)
    targets = {r.source: r for r in source_targets(laid, (5, 2, 1)).collect()}
    total = sum(r.source_size for r in targets.values())
    assert sum(r.target for r in targets.values()) == pytest.approx(total)
    assert targets["a"].target == pytest.approx(min(3 * targets["a"].source_size, total * 5 / 8))
    used = mixed_blocks(laid, source_targets(laid), block_words=16, shard_slots=64)
    pieces = [tuple(r) for r in used.collect()]
    assert sorted(pieces) == sorted(tuple(r) for r in used.collect())
    size, source = {r.doc_id: r["size"] for r in laid.collect()}, {r.doc_id: r.source for r in laid.collect()}
    taken = Counter()
    for p in pieces:
        taken[p[2]] += p[-1]
    assert all(n <= 3 * size[doc] for doc, n in taken.items())
    for name, r in targets.items():
        assert abs(sum(n for doc, n in taken.items() if source[doc] == name) - r.target) <= 0.5


def test_mixed_texts_are_pieces_of_the_documents(spark):
    texts = [prose(i, 600) for i in range(12)] + ODD
    docs = documents(spark, texts)
    rows = mixed_texts(docs).collect()
    assert rows and all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in rows)
    assert abs(sum(len(words(r.text)) for r in rows) - sum(len(words(t)) for t in texts)) < 800
    assert mixed_texts(docs).columns == docs.columns and {r.row_key for r in rows} == {"x"}
    assert mixed_texts(docs.limit(0)).count() == 0


def test_packed_ids_come_back():
    for bits in (1, 7, 8, 13, 16, 17, 32):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
        packed = pack(ids, bits)
        assert len(packed) == -(-1000 * bits // 8)
        assert (unpack(packed, bits, 0, 1000) == ids).all() and (unpack(packed, bits, 333, 335) == ids[333:335]).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ["It's 'tis, e.g. O'Neil's!", "a<|endoftext|>b <|ENDOFTEXT|>", "naïve… –.   ΟΔΟΣ. é,", prose(1, 3000), *ODD]
    ids = [None, *range(20, 20 + len(texts) - 1)]
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, texts[::-1], ids[::-1]), path, tokenizer_json())
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    tokenizer, start = Tokenizer.from_str(tokenizer_json()), 0
    for i, text in zip(ids, texts, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(want, "<u4").tobytes())
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(want), crc)
        start += len(want)
    empty = str(tmp_path / "empty")
    write_token_files(documents(spark, []), empty, tokenizer_json())
    assert read_token_files(spark, empty).count() == 0
