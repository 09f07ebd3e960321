"""Quality rules whose cutoffs keep good documents with a stated certainty.

Every document gets scores between 0 and 1 that are high in junk, and the one
that is furthest beyond its usual limit is its junk score. For each stratum
(language) a labelled holdout of good documents sets one cutoff: the lowest junk
score at which an exact binomial bound still limits the share of good documents
rejected. The error probability is divided by the number of strata, so all
limits hold together. One cutoff per stratum lets small holdouts set one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.llm.common import split_words, text_or_empty, written
from heatwatch.sources import read_table

# Scores are compared in steps of one thousandth, so a stratum has few distinct cutoffs however large it is.
STEPS = 1000

# Each score and the steps beyond which web texts are usually junk: one symbol in ten words of five letters, and
# 30% of capitals, repeated words or repeated lines. They only weigh the scores against each other.
USUAL_LIMITS = {"symbol_share": 20, "capital_share": 300, "repeat_share": 300, "dup_line_share": 300}
SCORES = tuple(USUAL_LIMITS)

# Words in a window whose repetition counts, and the bounds of the base rules.
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _repeat_words(ordered: Column) -> Column:
    """Words covered by windows that occur twice or more.

    ``ordered`` holds (hash, position) of each window, sorted, or NULL when all
    differ: equal windows are neighbours. Their positions, in text order, add the words that the
    window before does not cover yet.
    """
    n = F.size(ordered)

    def twin(x: Column, i: Column) -> Column:
        before = (i > 0) & (F.get(ordered, i - 1)["hash"] == x["hash"])
        return before | ((i < n - 1) & (F.get(ordered, i + 1)["hash"] == x["hash"]))

    places = F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WORDS).alias("last"))
    covered = F.aggregate(
        places,
        start,
        lambda s, at: F.struct(
            (s["words"] + F.least(F.lit(REPEAT_WORDS), at - s["last"])).alias("words"), at.alias("last")
        ),
    )["words"]
    return F.when(ordered.isNotNull(), covered).otherwise(0)


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, row_key (of id and text), lang and counts over the whole text of every row.

    n_words, word_chars (code points in words), n_symbols, n_capitals, n_lines
    (lines with a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words (words in windows of eight that occur twice or more). A
    NULL or empty text has no words and no lines.
    """
    text = F.col("text")
    words = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "lang", text_or_empty("text").alias("text")).select(
        "doc_id",
        "row_key",
        "lang",
        split_words(text).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    n_windows = F.size("words") - (REPEAT_WORDS - 1)
    hashed = words.select(
        "doc_id",
        "row_key",
        "lang",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        "n_capitals",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(
            n_windows > 0,
            F.transform(
                F.sequence(F.lit(1), F.greatest(n_windows, F.lit(1))),
                lambda i: F.xxhash64(F.slice("words", i, REPEAT_WORDS)),
            ),
        )
        .otherwise(F.expr("CAST(array() AS ARRAY<BIGINT>)"))
        .alias("windows"),
    )
    ordered = hashed.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    return ordered.withColumn("n_repeat_words", _repeat_words(F.col("ordered"))).drop(
        "windows", "ordered"
    )


def with_scores(measures: DataFrame) -> DataFrame:
    """Add the scores and junk_score, the greatest of them over its usual limit, in whole steps.

    Documents without words score 0.
    """

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.floor(F.try_divide(F.col(part) * STEPS, F.col(whole))), F.lit(0))

    return measures.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("n_capitals", "word_chars"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
        }
    ).withColumn("junk_score", F.greatest(*[F.floor(F.col(s) * STEPS / limit) for s, limit in USUAL_LIMITS.items()]))


def allowed_rejections(n: Column, share: Column, error: Column) -> Column:
    """The most rejections k among ``n`` good documents with P(Binomial(n, share) <= k) <= error; -1 when none.

    Seeing k or fewer then rules out, at that error, a true share above
    ``share``. Terms are summed as logarithms, which large n do not underflow.
    """
    odds = F.log(share / (1 - share))
    start = F.struct(
        (n * F.log(1 - share)).alias("term"), (n * F.log(1 - share)).alias("total"), F.lit(-1).cast("long").alias("most")
    )

    def step(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((n - k) / (k + 1)) + odds
        return F.struct(
            term.alias("term"),
            (state["total"] + F.log1p(F.exp(term - state["total"]))).alias("total"),
            F.when(state["total"] <= F.log(error), k).otherwise(state["most"]).alias("most"),
        )

    # Beyond the expected number the probability exceeds one half, so no later k can qualify.
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * share)), start, step)["most"]


def rejection_cutoffs(scored: DataFrame, labels: DataFrame, max_share: float, error: float) -> DataFrame:
    """Cutoffs per stratum: lang, cutoff; documents with a junk_score above the cutoff may be rejected.

    ``labels`` gives doc_id and quality; rows with quality 1 form the holdout.
    Labels without a document, and NULL labels, count for nothing. A stratum
    whose holdout is too small for the bound gets no cutoff: at a share of 2%
    and an error of 5% over four strata, one of under 217 documents. Cutoffs are
    tried from the highest down and each is bounded on the same counts, so the
    lowest one that passes needs no further correction.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    holdout = scored.join(good, "doc_id", "left_semi")
    bins = holdout.groupBy("lang", F.col("junk_score").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("lang")
    above = group.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    # Every bin value is a cutoff that rejects the bins above it.
    counted = bins.select("lang", "value", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("rejected"), F.sum("n").over(group).alias("n"))
    strata = counted.select("lang", "n").distinct()
    tests = strata.agg(F.count(F.lit(1)).alias("tests"))
    limits = strata.join(F.broadcast(tests)).select(
        F.col("lang").alias("_lang"), allowed_rejections(F.col("n"), F.lit(max_share), error / F.col("tests")).alias("allowed")
    )
    return (
        counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang")))
        .where(F.col("rejected") <= F.col("allowed"))
        .groupBy("lang")
        .agg(F.min("value").alias("cutoff"))
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, max_share: float = 0.02, error: float = 0.05
) -> DataFrame:
    """One row per document: doc_id, row_key, lang, its counts and scores, base_failed and kept.

    At most ``max_share`` of a stratum's good documents are rejected by the
    cutoff, with probability 1 - ``error`` for all strata together. The base
    rules reject texts of under twenty words and texts of which over 30% of
    the words stand in repeated windows. A NULL lang is a stratum of its own;
    repeated rows are judged alike.
    """
    scored = written(with_scores(text_measures(docs)), "quality-scores")
    cutoffs = rejection_cutoffs(scored, labels, max_share, error).withColumnRenamed("lang", "_lang")
    beyond = F.coalesce(F.col("junk_score") > F.col("cutoff"), F.lit(False))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    # One row per stratum: small, written, and checked before it is broadcast.
    return (
        scored.join(F.broadcast(cutoffs), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~beyond)
        .drop("_lang")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs from the stored labels."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col(c).cast("long") for c in counts], "base_failed", "kept", *SCORES)
