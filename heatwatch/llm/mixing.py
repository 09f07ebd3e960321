"""Mixing sources to target weights.

The texts of each source, in doc_id order, form one stream of words that is cut
into blocks of fixed length. A mix is a row of output shards, whose slots are
dealt out to the sources at random: the counts in a shard are a multinomial
draw, given that all shards together use every source as planned. The slots of a
source then walk through pseudorandom permutations of its blocks, a new one for
each pass, and are joined with the blocks by index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.llm.common import text_or_empty, written
from heatwatch.llm.shingles import mix
from heatwatch.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"

# Words of a block.
BLOCK_WORDS = 256

# Slots of an output shard.
SHARD_SLOTS = 4096

# Times that a text is used at most.
MAX_REPEATS = 3

# Weights of the stored sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)


def lay_out(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, row_key, source, size and start (its first word in the source's stream).

    A NULL source is a source of its own; a NULL text has no words. Documents
    are dealt out by source and doc_id, so a large source spreads over many
    parts: starts are summed inside each part, then over the parts.
    """
    order = ["source", "doc_id", "row_key"]
    sized = written(
        docs.select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("row_key"),
            "source",
            F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long").alias("size"),
        )
        .repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id()),
        "mix-sizes",
    )
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part")
    parts = parts.select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), (F.sum("words").over(before) - F.col("words")).alias("offset")
    )
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sized.withColumn("start", F.sum("size").over(inside) - F.col("size"))
        .join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .select("doc_id", "row_key", "source", "size", (F.col("start") + F.col("offset")).alias("start"))
    )


def source_targets(laid: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: number, source, source_size and target, in words.

    Sources in code-point order, NULL last, take the weights in turn and share
    as many words as there are. A target stops at ``max_repeats`` times its
    source's size, and the others share the excess by weight. In order of that
    limit per weight, a source is stopped when its share of what the ones
    before leave is above its limit. These windows hold one row per source.
    """
    sizes = laid.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights))
    limits = (
        sizes.withColumn("number", number)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_repeats))
    )
    every = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    free = limits.withColumn("level", level).withColumn("stopped", F.col("limit") <= F.col("level") * F.col("weight"))
    shared = F.coalesce(F.max(F.when(~F.col("stopped"), F.col("level"))).over(every), F.lit(0.0))
    return free.withColumn("target", F.when(F.col("stopped"), F.col("limit")).otherwise(shared * F.col("weight"))).select(
        "number", "source", "source_size", "target"
    )


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Images of ``index`` under the pseudorandom permutation of 0 to ``size`` - 1 that ``key`` names.

    A Feistel network permutes the next power of four; images beyond ``size``
    are sent through it again until they fall inside.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) % (1 << 62))) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def mixed_blocks(
    laid: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0
) -> DataFrame:
    """The mix, one row for each piece of a document in a slot: shard, slot, doc_id, row_key, start, first_word, n_words.

    Reruns give the same mix, and each source gives as many words as its target
    says. In the last of its slots it gives the first part of a block. A block is
    used as often as any other of its source, or once more. The plan of the
    mix, one row per source, is the only thing the driver reads.
    """
    plan = targets.where("source_size > 0").orderBy("number").collect()
    numbers = np.array([r.number for r in plan], np.int64)
    sizes = np.array([r.source_size for r in plan], np.int64)
    words = np.array([round(r.target) for r in plan], np.int64)
    whole, passes, rest = sizes // block_words, words // np.maximum(sizes, 1), words % np.maximum(sizes, 1)
    n_blocks = -(-sizes // block_words)
    upto = np.cumsum(passes * n_blocks - (-rest // block_words))
    total = int(upto[-1]) if len(plan) else 0

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                slot = np.arange(min(shard_slots, total - shard * shard_slots))
                dealt = permuted(slot + shard * shard_slots, total, seed * 1_000_003 - 1)
                source = np.searchsorted(upto, dealt, "right")
                for i in np.unique(source):
                    mine = source == i
                    turn, at = np.divmod(dealt[mine] - (upto[i - 1] if i else 0), n_blocks[i])
                    # A shorter last block ends every pass.
                    block = at.copy()
                    for t in np.unique(turn):
                        here = (turn == t) & (at < whole[i])
                        block[here] = permuted(at[here], int(whole[i]), (seed * 1_000_003 + int(numbers[i])) * 1_000_003 + int(t))
                    most = np.where(turn == passes[i], np.minimum(rest[i] - at * block_words, block_words), block_words)
                    yield pd.DataFrame({"shard": shard, "slot": slot[mine], "number": numbers[i], "block": block, "most": most})

    shards = laid.sparkSession.range(-(-total // shard_slots))
    drawn = shards.mapInPandas(draw, "shard BIGINT, slot BIGINT, number INT, block BIGINT, most INT")
    named = targets.select("number", F.col("source").alias("_source"))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = (
        laid.where("size > 0")
        .join(F.broadcast(named), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
                )
            ),
        )
        .select(
            "number",
            "block",
            "doc_id",
            "row_key",
            "start",
            (first - F.col("start")).alias("first_word"),
            (last - first).alias("n_words"),
            (first - F.col("block") * block_words).alias("place"),
        )
    )
    used = drawn.join(pieces, ["number", "block"]).withColumn("n_words", F.least("n_words", F.col("most") - F.col("place")))
    return used.where("n_words > 0").select("shard", "slot", "doc_id", "row_key", "start", "first_word", "n_words")


def mixed_texts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix as texts, with the columns of ``docs``: one row for each use of a piece of a document.

    ``text`` is cut from the original, white space between its words included,
    and ``n_chars``, where there is such a column, is its length. Rows equal in
    doc_id and text count once. Documents without words are in no mix.
    """
    key = F.xxhash64("doc_id", "text")
    once = docs.select(F.struct("*").alias("row"), key.alias("row_key")).dropDuplicates(["row_key"])
    laid = written(lay_out(once.select("row.*")), "mix-layout")
    uses = (
        mixed_blocks(laid, source_targets(laid, weights, max_repeats))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words", "shard", "slot"))).alias("uses"))
    )
    word = re.compile(WORD)

    @F.pandas_udf("array<string>")
    def pieces(texts: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.Series:
        def cut(text: str, first: np.ndarray, n: np.ndarray) -> list[str]:
            spans = [m.span() for m in word.finditer(text)]
            return [text[spans[a][0] : spans[a + k - 1][1]] for a, k in zip(first, n, strict=True)]

        return pd.Series([cut(*row) for row in zip(texts, firsts, counts, strict=True)], dtype=object)

    cut = once.join(uses, "row_key").select("row", F.explode(pieces("row.text", "uses.first_word", "uses.n_words")).alias("piece"))
    new = {"text": F.col("piece"), "n_chars": F.char_length("piece").cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    laid = written(lay_out(read_table(spark, tables_dir, "documents")), "mix-layout")
    targets = source_targets(laid)
    taken = mixed_blocks(laid, targets).groupBy("row_key", "start").agg(F.sum("n_words").alias("taken"))
    named = targets.withColumnRenamed("source", "_source")
    return (
        laid.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, ["row_key", "start"], "left")
        .select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"), "source")
    )
