"""Benchmark decontamination by winnowing.

Texts are hashed as overlapping five-word grams. Of every six neighbouring
grams the smallest hash is kept, so two texts that share ten consecutive words
share a kept hash. Documents whose kept hashes meet those of the benchmark are
then compared window by window, which extends each hit to its exact words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.common import broadcast_if_small, lower_ascii, split_words, text_or_empty, written
from heatwatch.sources import read_table

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A word of the text as it stands, before lower-casing.
_CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Words of a shared span that is always found, and words of a hashed gram.
WINDOW = 10
GRAM = 5


def benchmark_words(text: Column) -> Column:
    """Words of a text for comparison with a benchmark: A-Z lower-cased, without punctuation."""
    return split_words(lower_ascii(text_or_empty(text)), SEPARATORS)


def grams(words: Column, n: Column | int) -> Column:
    """Hashes of all runs of ``n`` words, in order; empty for fewer words."""
    n = F.lit(n) if isinstance(n, int) else n
    count = F.size(words) - n + 1
    each = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, n)))
    return F.when((count > 0) & (n > 0), each).otherwise(F.expr("CAST(array() AS ARRAY<BIGINT>)"))


def winnowed(hashes: Column) -> Column:
    """The distinct minima of every window of neighbouring gram hashes."""
    width = WINDOW - GRAM + 1
    windows = F.size(hashes) - width + 1
    minima = F.transform(
        F.sequence(F.lit(1), F.greatest(windows, F.lit(1))), lambda i: F.array_min(F.slice(hashes, i, width))
    )
    return F.when(windows > 0, F.array_distinct(minima)).otherwise(F.expr("CAST(array() AS ARRAY<BIGINT>)"))


def _longest_word(words: Column) -> Column:
    """Hash of the longest word, which stands for an item too short for winnowing."""
    return F.xxhash64(F.array_max(F.transform(words, lambda w: F.struct(F.length(w), w.alias("word"))))["word"])


def _prints(docs: DataFrame, short_items: bool) -> DataFrame:
    """Kept hashes of each document: row_key, print. With ``short_items``, its single words too."""
    kept = docs.withColumn("hashes", grams(F.col("words"), GRAM)).select(
        "row_key", "words", winnowed(F.col("hashes")).alias("prints")
    )
    if short_items:
        single = F.transform(F.array_distinct("words"), lambda w: F.xxhash64(w))
        kept = kept.withColumn("prints", F.concat("prints", single))
    # The outer form gives no filter on the array: the planner would compute the hashes a second time for it.
    return kept.select("row_key", F.explode_outer("prints").alias("print"))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, row_key, n_words, n_hit, item_ids.

    A benchmark item's windows are its runs of ten words; an item of fewer
    words is one window, and one without words has none. ``n_hit`` counts the
    document's words inside any occurrence of a window, ``item_ids`` lists the
    items (as sorted text, each once) whose windows occur. Rows of the
    benchmark that share an item_id are one item; windows of items with a NULL
    id hit words but are not listed. Repeated documents are judged alike, and
    a NULL text has no words.
    """
    items = benchmark.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    windows = written(
        items.select("item_id", "length", F.explode_outer(grams(F.col("words"), F.col("length"))).alias("hash")).distinct(),
        "benchmark-windows",
    )
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # ten at most
    prints = written(
        items.withColumn("hashes", grams(F.col("words"), GRAM))
        .select(
            F.explode_outer(
                F.when(F.col("length") == WINDOW, winnowed(F.col("hashes"))).otherwise(
                    F.array(_longest_word(F.col("words")))
                )
            ).alias("print")
        )
        .distinct(),
        "benchmark-prints",
    )
    short_items = any(n < WINDOW for n in lengths)

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    in_words = keyed.select("row_key", benchmark_words(F.col("text")).alias("words"))
    suspects = written(
        _prints(in_words, short_items).join(broadcast_if_small(prints), "print", "left_semi").select("row_key").distinct(),
        "contamination-suspects",
    )
    spans = [
        F.transform(grams(F.col("words"), n), lambda h, i: F.struct(i.alias("at"), F.lit(n).alias("length"), h.alias("hash")))
        for n in lengths
    ]
    hits = (
        in_words.join(broadcast_if_small(suspects), "row_key", "left_semi")
        .select("row_key", F.explode_outer(F.concat(*spans)).alias("span"))
        .select("row_key", "span.*")
        .join(broadcast_if_small(windows), ["length", "hash"])
        if spans
        else in_words.select("row_key", F.lit(0).alias("at"), F.lit(0).alias("length"), F.lit(0).alias("item_id")).limit(0)
    )
    # Spans in text order; each adds the words beyond the end reached so far.
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("at", "length"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(s["end"], x["at"]))).alias("n"),
            F.greatest(s["end"], x["at"] + x["length"]).alias("end"),
        ),
    )["n"]
    found = hits.groupBy("row_key").agg(
        covered.alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    n_words = F.regexp_count(text_or_empty("text"), F.lit(_CASED_WORD))
    return (
        keyed.select("doc_id", "row_key", n_words.alias("n_words"))
        .join(broadcast_if_small(written(found, "contamination")), "row_key", "left")
        .select(
            "doc_id",
            "row_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.expr("CAST(array() AS ARRAY<STRING>)")).alias("item_ids"),
        )
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in the stored benchmark, and the items they come from."""
    found = find_benchmark_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
