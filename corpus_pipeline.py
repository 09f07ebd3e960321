"""From raw documents to token files of a training mix.

``STAGES`` lists the steps. Each takes a session, the documents that the step
before kept and the folder of the stored tables. ``run`` writes the result of
every step below the shared folder, so a lost executor repeats one step.

All steps keep the columns of their input, whatever their names. NULL and empty
texts fail the quality rules. Repeated rows are judged alike, and an empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.common import broadcast_if_small, written
from heatwatch.llm.decontamination import find_benchmark_words
from heatwatch.llm.mixing import mixed_texts
from heatwatch.llm.ngram_join import join_documents
from heatwatch.llm.quality_rules import judge_quality
from heatwatch.llm.token_files import encode_and_read
from heatwatch.sources import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose key, made of doc_id and text, is in ``rejected`` (row_key)."""
    keys = broadcast_if_small(written(rejected.distinct(), name))
    return docs.join(keys, F.xxhash64(docs["doc_id"], docs["text"]) == keys["row_key"], "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs from the stored labels."""
    judged = judge_quality(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, judged.where("NOT kept").select("row_key"), "low-quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Texts that share a doc_id are told apart. Rows equal in doc_id and text are
    one document and share its fate.
    """
    keys = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    groups = written(join_documents(keys.select(F.col("row_key").alias("doc_id"), "text")), "groups")
    # Only groups of several texts go on; most have one.
    linked = groups.where("doc_id != component_id")
    members = linked.select("component_id", F.col("doc_id").alias("row_key")).union(linked.select("component_id", "component_id")).distinct()
    members = written(members.join(keys.drop("text").distinct(), "row_key"), "group-members")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    return _without(docs, members.select("row_key").subtract(kept.select("first.row_key")), "copies")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the stored benchmark."""
    found = find_benchmark_words(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0").select("row_key"), "contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, as often as the mix of their sources uses them."""
    return mixed_texts(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, read back: one row per piece."""
    return encode_and_read(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
