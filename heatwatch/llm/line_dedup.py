"""Line dedup: remove lines that stand on many sites.

The spread of a line is its number of distinct sites. A HyperLogLog sketch per
line, merged by aggregation, estimates it; only lines near the threshold get
an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.common import broadcast_if_small, text_or_empty, written
from heatwatch.sources import read_table

# Distinct sites from which a line counts as boilerplate.
MIN_SITES = 8

# Sketches of 2^12 registers have a standard error of 1.6%; estimates within five of them are counted exactly.
SKETCH_BITS = 12
NEAR = 0.08


def _trimmed(line: Column) -> Column:
    """A line without white space around it."""
    return F.btrim(line, F.lit(" \t\n\v\f\r"))


def _hashed(line: Column) -> Column:
    """Hash of a trimmed line; NULL for a blank line."""
    return F.when(_trimmed(line) != "", F.xxhash64(_trimmed(line)))


def text_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: row_key, site, at (its place from 0), line (its hash)."""
    lines = F.transform(F.split(text_or_empty("text"), "\n", -1), _hashed)
    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "site", F.posexplode_outer(lines).alias("at", "line")).where(
        "line IS NOT NULL"
    )


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` distinct sites. A NULL site counts for nothing."""
    spread = written(
        lines.where("site IS NOT NULL")
        .groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - NEAR) - 1),
        "line-spread",
    )
    clear = F.col("sites") > min_sites * (1 + NEAR) + 1
    near = broadcast_if_small(spread.where(~clear).select("line"))
    counted = (
        lines.join(near, "line", "left_semi")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(clear).select("line").union(counted.select("line"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """One row per document: doc_id, n_lines (with a word), n_removed and the text without widespread lines.

    ``docs`` has doc_id, text and site. Lines are compared without white space
    around them; blank lines stay. A NULL text is returned as the empty one.
    A document may lose all its lines. Repeated rows are treated alike.
    """
    lines = text_lines(docs)
    boilerplate = written(widespread_lines(lines, min_sites), "widespread-lines")
    removed = written(
        lines.join(broadcast_if_small(boilerplate), "line", "left_semi").groupBy("row_key").agg(F.collect_set("at").alias("removed")),
        "removed-lines",
    )
    parts = F.split(text_or_empty("text"), "\n", -1)
    kept = F.filter(parts, lambda line, i: ~F.array_contains("removed", i))
    return (
        docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
        .join(broadcast_if_small(removed), "row_key", "left")
        .select(
            "doc_id",
            F.size(F.filter(parts, lambda line: _trimmed(line) != "")).cast("long").alias("n_lines"),
            F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
            F.when(F.col("removed").isNull(), text_or_empty("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        )
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand in many sources."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_widespread_lines(docs.select("doc_id", "text", F.col("source").alias("site")))
