"""Reproducible shuffles of whole tables into output shards.

Rows are numbered in a stated order. A pseudorandom permutation of these
numbers then gives every row its place, and the place gives shard and slot. No
row needs another row's place, so nothing is sorted by random keys, and reruns
agree. Shards differ by one row at most.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.llm.common import text_or_empty, written
from heatwatch.sources import read_table

SHARDS = 8

# Steps of the Feistel network; each changes both halves of a number.
_STEPS = 2

# Widths of the left half that are tried for the closest fit, from the square root down to half of it.
_WIDTHS = 1000

# Bits of monotonically_increasing_id() that count the rows of a task.
_ROW_BITS = 33


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows``, written once, with a column ``row_number`` that counts from 0 in the given order.

    NULLs come first. Rows that tie are numbered as they come; they are spread
    over tasks, so a value that many rows share fills none. A column
    ``row_number`` of the input is replaced.
    """
    keys = {f"key{i}": F.col(c) for i, c in enumerate(order)} | {"tie": F.xxhash64(F.monotonically_increasing_id())}
    keyed = rows.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in keys.items()])
    placed = written(
        keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).select("row", F.monotonically_increasing_id().alias("id")), "numbered"
    )
    sized = placed.groupBy(F.shiftright("id", _ROW_BITS).alias("task")).agg(F.count(F.lit(1)).alias("n"))
    # One row for each task that wrote rows.
    before = sized.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    number = F.col("before") + F.col("id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c != "row_number"]
    return placed.join(F.broadcast(before), F.shiftright("id", _ROW_BITS) == F.col("task")).select(*kept, number.alias("row_number"))


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of ``number`` in the permutation of 0 to ``n`` - 1 that ``seed`` names.

    A Feistel network permutes the numbers below ``left`` * ``right``, a product
    just above ``n``. A number that lands on ``n`` or above goes through the
    network again until it falls below. The walk meets no place twice, so it
    ends after as many steps as the product has places too many.
    """
    root = max(1, isqrt(n))
    left = min(range(root - min(_WIDTHS, root // 2), root + 1), key=lambda width: -n % width)
    right = -(-n // left)
    spare = left * right - n

    def network(x: Column) -> Column:
        a, b = F.call_function("div", x, F.lit(right)), F.pmod(x, F.lit(right))
        for step in range(_STEPS):
            a = F.pmod(a + F.pmod(F.xxhash64(F.lit(seed), F.lit(step), b), F.lit(left)), F.lit(left))
            b = F.pmod(b + F.pmod(F.xxhash64(F.lit(seed), F.lit(step), a), F.lit(right)), F.lit(right))
        return a * right + b

    place = network(number)
    if not spare:
        return place
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(spare)), place, lambda at, _: F.when(at < n, at).otherwise(network(at)))
    return F.when(place < n, place).otherwise(walked)


def shuffle_into_shards(rows: DataFrame, order: tuple[str, ...], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with their shard (0 to ``shards`` - 1) and slot (from 0 without gaps), shuffled.

    ``order`` names columns that tell rows apart; the same rows, order, shards
    and seed always give the same result. Rows equal in them are
    interchangeable. NULLs are values like others, and an empty table stays
    empty. Columns ``shard``, ``slot`` and ``row_number`` of the input are
    replaced.
    """
    counted = numbered(rows.drop("shard", "slot"), *order)
    place = permuted(F.col("row_number"), counted.count(), seed)
    return (
        counted.withColumn("row_number", place)
        .withColumns({"shard": F.pmod("row_number", F.lit(shards)).cast("int"), "slot": F.call_function("div", F.col("row_number"), F.lit(shards))})
        .drop("row_number")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size in bytes that it takes in its shard's file."""
    text = text_or_empty("text")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shuffle_into_shards(docs, ("doc_id", "text_crc32", "size"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
