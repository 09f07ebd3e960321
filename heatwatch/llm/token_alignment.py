"""Alignment of two tokenizers: which tokens of one stand for which of the other.

Both tokenizers cut the same bytes. Where tokens of both end together, the text
falls into groups that hold whole tokens of each side. The last tokens of a
group are linked. How often a pair is linked in the whole corpus tells which
token of one vocabulary best stands for one of the other, for example to carry
embeddings or distilled scores over.
"""

from __future__ import annotations

import hashlib
import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.common import written
from heatwatch.llm.token_files import in_slices
from heatwatch.sources import read_table

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

# Where the byte-level tokenizer cuts a text before it looks for tokens.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Bytes of text aligned at once, and words that a worker remembers (about 130 MB).
_BATCH_BYTES = 1 << 19
_KNOWN_WORDS = 300_000

# Bytes that are white space or may start a character that is.
_MAYBE_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])

# Pairs of ids that are broadcast at most.
_COMMON_PAIRS = 1_000_000



def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, each with the white space before it, and the place of each text's first word.

    Every text gets a space in front. It is cut before a space that follows no
    other space and stands before visible text, and before a line end that
    follows visible text. Neither tokenizer has a token across such a place.
    """
    spaced = pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(spaced.buffers()[1], np.int64, len(spaced) + 1)
    data = np.frombuffer(spaced.buffers()[2], np.uint8, offsets[-1])
    begins = np.zeros(len(data), bool)
    begins[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & ~_MAYBE_BLANK[data[2:]]
    begins[1:] |= (data[1:] == 10) & (data[:-1] > 32) & (data[:-1] < 127)
    begins[offsets[:-1]] = True
    first = np.append(np.flatnonzero(begins), len(data))
    words = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first), spaced.buffers()[2]])
    return words, np.searchsorted(first, offsets)


class WordAligner:
    """Aligns a byte-level tokenizer (a) with a piece model (b) word by word, and remembers words seen before."""

    def __init__(self, byte_ranks: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = {b64decode(token): int(i) for token, i in map(bytes.split, byte_ranks.splitlines())}
        self.a = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError("the piece model joins words or lines")
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.forget()

    def forget(self) -> None:
        """Start without known words.

        ``known`` has the row of each word in ``table``: its ids of a and b, how
        many of them each group has, the link of each group and the groups as
        text. Row 0 is for words whose bytes a tokenizer changes; it is empty.
        """
        self.known: dict[bytes, int] = {}
        self.table = [pa.array([[]], pa.list_(pa.int32()))] * 4 + [pa.array([[]], pa.list_(pa.int64())), pa.array([""])]

    def learn(self, words: list[bytes]) -> None:
        """Align new words, all in a row."""
        texts = [w.decode() for w in words]
        bytes_a, bytes_b = self.bytes_a, self.bytes_b
        kept, ids_a, ids_b, cuts_a, cuts_b = [], [], [], [], []
        # The model puts a space in front itself; before a line end it is a token of its own.
        for word, text, b in zip(words, texts, self.b.encode([t[t[0] == " " :] for t in texts], num_threads=1), strict=True):
            b = b[word[0] == 10 :]
            if b"".join([bytes_b[i] for i in b]) == word:
                ids_a += self.a.encode_ordinary(text)
                ids_b += b
                kept.append(word)
                cuts_a.append(len(ids_a))
                cuts_b.append(len(ids_b))
            else:
                self.known[word] = 0
        ends_a = dict(zip(accumulate([len(bytes_a[i]) for i in ids_a]), count(1)))
        ends_b = dict(zip(accumulate([len(bytes_b[i]) for i in ids_b]), count(1)))
        shared = sorted(ends_a.keys() & ends_b.keys())
        # Words end where groups do.
        groups = np.searchsorted(shared, np.cumsum([*map(len, kept)])) + 1
        sizes, shown, last = [], [], []
        for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)):
            upto = np.fromiter(map(ends.get, shared), np.int32, len(shared))
            last.append(np.array(ids, np.int64)[upto - 1])
            sizes.append(_lists(np.diff(upto, prepend=np.int32(0)), groups))
            shown.append(pc.binary_join(_lists(pa.array(ids, pa.int32()).cast(pa.string()), upto), ","))
        rows = [_lists(pa.array(i, pa.int32()), np.array(c, int)) for i, c in ((ids_a, cuts_a), (ids_b, cuts_b))]
        rows += [*sizes, _lists(last[0] << 32 | last[1], groups), pc.binary_join(_lists(pc.binary_join_element_wise(*shown, "|"), groups), ";")]
        self.known.update(zip(kept, count(len(self.table[0]))))
        self.table = [pa.concat_arrays(both) for both in zip(self.table, rows, strict=True)]

    def align(self, texts: pa.Array, whole_groups: bool) -> list[pa.Array]:
        """For each text its numbers of tokens of a and b, its groups or only their links, and the groups' digest.

        Texts whose bytes a tokenizer changes have none.
        """
        words, starts = words_of(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > _KNOWN_WORDS:
            self.forget()
        self.learn([w for w in distinct if w not in self.known])
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        unchanged = np.diff(np.concatenate(([0], np.cumsum(place == 0)))[starts]) == 0
        place[~np.repeat(unchanged, np.diff(starts))] = 0
        a, b, sizes_a, sizes_b, links, shown = self.table

        def upto(lists: pa.Array) -> np.ndarray:
            return np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()[place])))[starts]

        joined = pc.binary_join(_lists(shown.take(pa.array(place)), starts[1:]), ";").to_pylist()
        digests = [hashlib.sha256(t.encode()).hexdigest() if ok else "" for t, ok in zip(joined, unchanged, strict=True)]
        if whole_groups:
            taken = [(ids.take(pa.array(place)), sizes.take(pa.array(place))) for ids, sizes in ((a, sizes_a), (b, sizes_b))]
            found = pa.StructArray.from_arrays([_lists(i.flatten(), np.cumsum(n.flatten().to_numpy())) for i, n in taken], ["a", "b"])
        else:
            found = links.take(pa.array(place)).flatten()
        counts = [pa.array(np.diff(upto(ids)), pa.int64()) for ids in (a, b)]
        return [*counts, _lists(found, upto(links)[1:]), pa.array(digests, pa.string())]


def _lists(values: pa.Array | np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut into lists that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), values)


@lru_cache(maxsize=1)
def _aligner(byte_ranks: bytes, piece_model: bytes) -> WordAligner:
    return WordAligner(byte_ranks, piece_model)


def _aligned(docs: DataFrame, byte_ranks: bytes, piece_model: bytes, found: str, kind: str) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_ranks, piece_model)
        for batch in batches:
            for piece in in_slices(batch, _BATCH_BYTES):
                columns = aligner.align(pc.fill_null(piece["text"], ""), found == "groups")
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *columns], ["doc_id", "n_a", "n_b", found, "groups_sha256"])
        # Workers stay alive between tasks; their memory is for others then.
        aligner.forget()
        pa.default_memory_pool().release_unused()

    schema = f"doc_id BIGINT, n_a BIGINT, n_b BIGINT, {found} {kind}, groups_sha256 STRING"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, schema)


def aligned_groups(docs: DataFrame, byte_ranks: bytes, piece_model: bytes) -> DataFrame:
    """For each row of ``docs`` its doc_id and its groups of tokens (a, b), from a space and the whole text.

    n_a and n_b count the tokens. groups_sha256 is a digest of the groups written
    as ``a1,a2|b1;a3|b2,b3``, or empty if there are none. A group is the shortest
    run of tokens of both sides that ends at the same byte. NULL and empty texts,
    and texts that a tokenizer changes (some characters are normalized), have no
    groups. Special tokens' names in a text are plain text. Rows that share a
    doc_id stay apart.
    """
    return _aligned(docs, byte_ranks, piece_model, "groups", "ARRAY<STRUCT<a: ARRAY<INT>, b: ARRAY<INT>>>")


def aligned_links(docs: DataFrame, byte_ranks: bytes, piece_model: bytes) -> DataFrame:
    """Like ``aligned_groups``, but of each group only its link: the last id of a times 2^32, plus the last of b."""
    return _aligned(docs, byte_ranks, piece_model, "links", "ARRAY<BIGINT>")


def linked_pairs(links: DataFrame) -> DataFrame:
    """How often each link occurs: link, n, and whether no other id of a is linked with its id of b more often (best)."""
    pairs = written(links.groupBy("link").agg(F.count(F.lit(1)).alias("n")), "token-pairs")
    pairs = pairs.withColumn("b", F.col("link").bitwiseAND(F.lit((1 << 32) - 1)))
    return pairs.join(pairs.groupBy("b").agg(F.max("n").alias("most")), "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def with_counts(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """``links`` with the columns of ``pairs``.

    Pairs that hold more than a millionth of all links are a million at most and
    are broadcast. The links of the others have no frequent key and are shuffled.
    """
    known = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("links")).first()
    if known.pairs <= _COMMON_PAIRS:
        return links.join(F.broadcast(pairs), "link")
    common = F.col("n") * _COMMON_PAIRS > known.links
    tried = links.join(F.broadcast(pairs.where(common)), "link", "left")
    rare = tried.where("n IS NULL").drop("n", "best").join(pairs.where(~common), "link")
    return tried.where("n IS NOT NULL").unionByName(rare)


def alignment_report(aligned: DataFrame) -> DataFrame:
    """One row per row of ``aligned`` (from ``aligned_links``) with its numbers of tokens, groups and links, and its digest.

    n_best counts links whose pair is the most frequent of its b in all of
    ``aligned``, ties included; count_sum adds up the frequencies of its links.
    """
    stored = written(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")
    links = stored.select("row", F.explode("links").alias("link"))
    counted = with_counts(links, written(linked_pairs(links), "link-counts"))
    of_row = counted.groupBy("row").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")
    )
    rows = stored.select("row", "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), "groups_sha256")
    zero = F.lit(0).cast("long")
    return rows.join(of_row, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, zero).alias(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256"
    )


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align over every document."""
    docs = read_table(spark, tables_dir, "documents")
    return alignment_report(aligned_links(docs, tokenizer_file(BYTE_RANKS_FILE), tokenizer_file(PIECE_FILE)))
