"""Token-id files: documents as fixed-width, bit-packed token ids.

A file holds blocks of whole documents in doc_id order. Each block is one row:
the packed ids, and for every document its id and where its tokens end. An id
takes the fewest bits that the vocabulary needs, so the place of any token
follows from its number and a block unpacks in one numpy step. The blocks are
stored as Parquet rows: Spark commits the files as a whole, lost tasks are
repeated, and Spark skips blocks by the document range in their columns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.session import run_dir
from heatwatch.sources import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Tokens after which a block is closed; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 18

# Bytes of text encoded at once, and words whose ids a worker remembers (about 100 MB).
_BATCH_CHARS = 1 << 23
_KNOWN_WORDS = 500_000

BLOCK_SCHEMA = (
    "part INT, block INT, first_doc BIGINT, last_doc BIGINT, bits INT, n_tokens BIGINT, "
    "doc_ids ARRAY<BIGINT>, doc_ends ARRAY<BIGINT>, packed BINARY"
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Token ids as ``bits`` bits each, most significant first; 8, 16 and 32 bits are big-endian integers."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Token ids ``start`` to ``end`` (exclusive) of a packed block, reading only their bytes."""
    if bits in (8, 16, 32):
        size = bits // 8
        return np.frombuffer(packed, f">u{size}", end - start, start * size).astype(np.uint32)
    first = start * bits // 8
    part = np.frombuffer(packed, np.uint8, -(-end * bits // 8) - first, first)
    narrow = np.unpackbits(part)[start * bits - first * 8 :][: (end - start) * bits].reshape(-1, bits)
    wide = np.zeros((end - start, 32), np.uint8)
    wide[:, 32 - bits :] = narrow
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    For tokenizers that drop white space and never join letters with the
    punctuation after them: there the ids of a text are those of its pieces.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        # ASCII letters only: normalizing can end others in a mark, which joins the punctuation.
        apart = pc.replace_substring_regex(texts, r"([A-Za-z])([.,*$%&#!]+)", r"\1 \2")
        pieces = pc.ascii_split_whitespace(apart)
        words = pieces.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            for word, got in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[word] = np.array(got.ids, np.uint32).tobytes()
        each = [self.known[w] for w in distinct]
        flat = np.frombuffer(b"".join(each), np.uint32)
        length = np.fromiter(map(len, each), np.int64, len(each)) // 4
        place = words.indices.to_numpy()
        n = length[place] if len(place) else np.zeros(0, np.int64)
        ends = np.cumsum(n)
        first = (np.cumsum(length) - length)[place] if len(place) else n
        ids = flat[np.repeat(first - (ends - n), n) + np.arange(n.sum())]
        offsets = pieces.offsets.to_numpy()
        upto = np.concatenate(([0], ends))[offsets - offsets[0]]
        return ids, np.diff(upto)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def in_slices(batch: pa.RecordBatch, most: int = _BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have ``most`` bytes together at most, or a single text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
    start = 0
    while start < len(size):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` and write the ids below ``path`` in ascending doc_id order.

    A NULL text is encoded as the empty one. Rows with a NULL doc_id come
    first; rows that share a doc_id are ordered by their text.
    """
    from tokenizers import Tokenizer

    bits = max(1, max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id).bit_length())
    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("bits", pa.int32())]
        + [("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("packed", pa.binary())]
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        block, held, doc_ids, doc_ends, total = 0, [], [], [], 0

        def close() -> pa.RecordBatch:
            known = [d for d in doc_ids if d is not None] or [None]
            row = [part, block, known[0], known[-1], bits, total, doc_ids, doc_ends, pack(np.concatenate(held), bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            for piece in in_slices(batch):
                ids, counts = encoder.encode(pc.fill_null(piece["text"], ""))
                ends = np.cumsum(counts)
                for doc, start, end in zip(piece["doc_id"].to_pylist(), ends - counts, ends, strict=True):
                    held += [ids[start:end], np.array([end_id], np.uint32)]
                    total += int(end - start) + 1
                    doc_ids.append(doc)
                    doc_ends.append(total)
                    if total >= BLOCK_TOKENS:
                        yield close()
                        block, held, doc_ids, doc_ends, total = block + 1, [], [], [], 0
        if doc_ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is that of the document's ids, end id included, as
    little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One narrow row for each block; running totals are taken in each part, then over the parts.
    in_part = Window.partitionBy("part").orderBy("block")
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    starts = (
        stored.select("part", "block", (F.sum("n_tokens").over(in_part) - F.col("n_tokens")).alias("in_part"))
        .join(parts, "part")
        .select("part", "block", (F.col("in_part") + F.col("part_start")).alias("block_start"))
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = row["doc_ends"]
                begins = [0, *ends[:-1]]
                sums = [
                    zlib.crc32(unpack(row["packed"], row["bits"], a, b).astype("<u4").tobytes())
                    for a, b in zip(begins, ends, strict=True)
                ]
                n = len(ends)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([row["part"]] * n, pa.int32()),
                        "block": pa.array([row["block"]] * n, pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "begin": pa.array(begins, pa.int64()),
                        "n_tokens": pa.array(np.subtract(ends, begins), pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    found = stored.select("part", "block", "bits", "doc_ids", "doc_ends", "packed").mapInArrow(
        documents, "part INT, block INT, doc_id BIGINT, begin BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    )
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_and_read(docs: DataFrame) -> DataFrame:
    """Write token files of ``docs`` below the shared folder and read their documents back."""
    path = run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_json())
    return read_token_files(docs.sparkSession, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of every document, read back."""
    return encode_and_read(read_table(spark, tables_dir, "documents"))
