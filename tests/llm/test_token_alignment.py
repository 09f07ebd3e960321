"""Alignment of two tokenizers against a plain reading of their tokens' bytes."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from heatwatch.llm import token_alignment
from heatwatch.llm.token_alignment import BYTE_RANKS_FILE, PIECE_FILE, WordAligner, aligned_groups, aligned_links, alignment_report, linked_pairs, tokenizer_file, with_counts
from heatwatch.llm.token_files import tokenizer_json
from tests.llm.rows import ODD, documents, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")

# The same vocabulary as the ranks, for the library that the expected tokens come from.
BYTE_LEVEL_FILE = "byte_bpe_50k.json"

TEXTS = [
    *ODD,
    "It's naïve… 北京 🙂 é, ﬁne",
    "a<|endoftext|>b <s> </s> <unk> <0x41> ▁",
    "<|endoftext|>",
    "  two  spaces\tand\r\nlines ",
    "don't stop",
    "x\x00y",
    prose(1, 800),
    prose(1, 800),
]


def tokens(text):
    """Ids and bytes of both tokenizers' tokens, from the libraries' own decoders."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    a, b = Tokenizer.from_str(tokenizer_json(name=BYTE_LEVEL_FILE)), SentencePieceProcessor(model_proto=tokenizer_file(PIECE_FILE))
    a.encode_special_tokens = True
    names = {ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(c))[0][0]: chr(c).encode() for c in range(128)}
    # Two-byte characters show the names of all other bytes.
    for c in range(128, 0x800):
        names.update(zip(ByteLevel(add_prefix_space=False).pre_tokenize_str("." + chr(c))[0][0][1:], [bytes([x]) for x in chr(c).encode()]))
    vocabulary = {i: t for t, i in json.loads(tokenizer_json(name=BYTE_LEVEL_FILE))["model"]["vocab"].items()}
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    # Bytes from 240 on never start a two-byte character.
    cut_a = [b"".join(names.get(c, bytes([ord(c) & 255])) for c in vocabulary[i]) for i in ids_a]
    cut_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    return ids_a, cut_a, ids_b, cut_b


def expected(texts):
    groups = []
    for text in texts:
        found = []
        if text:
            ids_a, cut_a, ids_b, cut_b = tokens(text)
            if b"".join(cut_a) == b"".join(cut_b) == (" " + text).encode():
                i = j = 0
                while i < len(ids_a):
                    a, b, ahead = [], [], 0
                    while not a or not b or ahead:
                        if ahead <= 0 and not (a and ahead == 0):
                            ahead += len(cut_a[i])
                            a.append(ids_a[i])
                            i += 1
                        else:
                            ahead -= len(cut_b[j])
                            b.append(ids_b[j])
                            j += 1
                    found.append((a, b))
        groups.append(found)
    pairs = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = {}
    for (_, b), n in pairs.items():
        most[b] = max(n, most.get(b, 0))
    rows = []
    for i, g in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in g]
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        sizes = [sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links)]
        digest = hashlib.sha256(shown.encode()).hexdigest() if g else ""
        rows.append((i, *sizes, sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links), digest))
    return rows


def test_report_equals_a_plain_reading(spark):
    files = tokenizer_file(BYTE_RANKS_FILE), tokenizer_file(PIECE_FILE)
    links = aligned_links(documents(spark, TEXTS), *files)
    rows = sorted(map(tuple, alignment_report(links).collect()))
    assert rows == expected(TEXTS)
    assert sum(r[3] > 0 for r in rows) >= 9 and rows[9][3] == 0
    assert alignment_report(links.limit(0)).count() == 0
    for r in aligned_groups(documents(spark, TEXTS), *files).collect():
        shown = ";".join(",".join(map(str, g.a)) + "|" + ",".join(map(str, g.b)) for g in r.groups)
        assert r.groups_sha256 == (hashlib.sha256(shown.encode()).hexdigest() if shown else "") == rows[r.doc_id][-1]


def test_rare_pairs_get_the_same_counts(spark, monkeypatch):
    links = spark.createDataFrame([(i, (i % 7 * (i % 3) << 32) + i % 5) for i in range(900)], "row BIGINT, link BIGINT")
    pairs = linked_pairs(links)
    want = sorted(map(tuple, with_counts(links, pairs).select("row", "link", "n", "best").collect()))
    monkeypatch.setattr(token_alignment, "_COMMON_PAIRS", 20)
    assert sorted(map(tuple, with_counts(links, pairs).select("row", "link", "n", "best").collect())) == want
    assert len(want) == 900


def test_words_give_the_tokens_of_whole_texts():
    """Random texts with every kind of white space and characters that a tokenizer may join or change."""
    from tokenizers import Tokenizer

    aligner = WordAligner(tokenizer_file(BYTE_RANKS_FILE), tokenizer_file(PIECE_FILE))
    whole = Tokenizer.from_str(tokenizer_json(name=BYTE_LEVEL_FILE))
    rng = random.Random(3)
    parts = [*"aAbé'stT1 2.,!-  \n\t\r", " ", " ", "\u0301", "▁", "\u3000", "\x85", "\x1c", "“", "ﬁ", "北", "🙂", " the", "'s", "\n\n", "<0x41>", "\u200b"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(20_000)]
    n_a, n_b, groups, _ = aligner.align(pa.array(texts), whole_groups=True)
    by_a = whole.encode_batch([" " + t for t in texts], add_special_tokens=False)
    for text, a, b, found, size_a, size_b in zip(texts, by_a, aligner.b.encode(texts), groups.to_pylist(), n_a.to_pylist(), n_b.to_pylist(), strict=True):
        kept = text and b"".join(aligner.bytes_b[i] for i in b) == (" " + text).encode()
        want = (a.ids, b) if kept else ([], [])
        assert ([i for g in found for i in g["a"]], [i for g in found for i in g["b"]]) == want, repr(text)
        assert (size_a, size_b) == tuple(map(len, want))
