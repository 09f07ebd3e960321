"""N-gram Jaccard join: documents whose sets of word shingles overlap enough.

Two sets link when ``100 * intersection >= percent * union``. The join has
three steps. Sets are cut into parts by hash range; linked sets differ in few
shingles and so agree on many whole parts, which brings them into a common
group. Each group is searched for pairs that reach the required overlap: short
inverted lists are merged, and candidates are looked up by binary search in
the long ones (DivideSkip). Links are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.common import broadcast_if_small, written
from heatwatch.llm.components import components
from heatwatch.llm.shingles import mix, shingles, word_hashes
from heatwatch.sources import read_table

# Parts of a set that are compared. Linked sets agree on at least half of all parts, so these many
# miss a link with a probability below one in a hundred million; smaller sets compare all their parts.
PARTS = 40

# Shingles of the sets that one task searches together; larger groups are searched in pairs of blocks.
BLOCK_SHINGLES = 1_500_000

# Weight of a binary search against a step of merging, in the choice of how many lists are long.
_SEARCH_WEIGHT = 0.01


@cache
def size_classes(percent: int) -> tuple[int, ...]:
    """Least set size of each class; linked sets are in the same class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return tuple(bounds)


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of whole parts of a sorted set, one of which (at least) it shares with every set it links to.

    A set takes part in comparisons with its own class and the next, and with
    the class before. In each, linked sets differ in at most ``most`` shingles
    and are cut into more than twice as many parts. Empty parts count only
    for a set so thin that it may agree on nothing else.
    """
    bounds = size_classes(percent)
    own = int(np.searchsorted(bounds, len(grams), "right")) - 1
    keys = []
    for level in (own - 1, own):
        if level < 0 or len(grams) == 0:
            continue
        most = (100 - percent) * 2 * (bounds[level + 2] - 1) // (100 + percent)
        if most == 0:
            continue  # only equal sets link
        n = 2 * (most + 1)
        edges = (np.arange(n + 1, dtype=np.float64) * (2.0**64 / n))[1:-1].astype(np.uint64)
        cuts = np.concatenate(([0], np.searchsorted(grams, edges), [len(grams)]))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams))))
        filled = cuts[1:] > cuts[:-1]
        thin = np.count_nonzero(~filled) >= n - most
        salt = np.arange(n, dtype=np.uint64) + np.uint64(level << 32)
        parts = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix(salt))[:PARTS]
        keys.append(parts if thin else parts[filled[:PARTS]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def overlap_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of a group which reach the overlap, as a forest of index pairs.

    Each set is a query against those before it. Of its inverted lists the
    longest are set aside; the others are merged, and sets found often enough
    there are looked up in the long lists. Sets already joined to the query
    need no search.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(m), sizes)
    postings = np.sort(place * m + owner)  # by shingle, then by set
    starts = np.searchsorted(postings, np.arange(len(grams) + 1) * m)
    length = np.diff(starts)
    group, links = np.arange(m), []
    ends = np.cumsum(sizes)
    for q in range(1, m):
        mine = place[ends[q] - sizes[q] : ends[q]]
        mine = mine[np.argsort(length[mine], kind="stable")]
        n = int(sizes[q])
        least = -(-percent * (n + -(-percent * n // 100)) // (100 + percent))  # overlap with the smallest partner
        if n == 0:
            continue
        n_long = min(least - 1, int(least / (_SEARCH_WEIGHT * math.log2(length[mine[-1]] + 1) + 1)))
        short, long = mine[: n - n_long], mine[n - n_long :]
        short = short[length[short] > 1]
        if len(short) == 0:
            continue
        found = np.concatenate([postings[starts[g] : starts[g + 1]] for g in short]) % m
        count = np.bincount(found[found < q], minlength=q)
        near = np.flatnonzero((count >= least - n_long) & (100 * np.minimum(sizes[:q], n) >= percent * np.maximum(sizes[:q], n)))
        near = near[np.argsort(-count[near], kind="stable")]
        tried = 16
        while len(near := near[group[near] != group[q]]):
            some, near = near[:tried], near[tried:]
            wanted = long[:, None] * m + some
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            both = count[some] + (postings[at] == wanted).sum(axis=0)
            for other in some[(100 + percent) * both >= percent * (sizes[some] + n)]:
                if group[other] != group[q]:
                    links.append((int(other), q))
                    group[group == group[q]] = group[other]
            tried *= 2
    return links


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: doc_id, row_key, n_shingles, set_id (equal for equal sets) and its part keys."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids, keys = [], [], []
            for words in word_hashes(batch["text"]):
                grams = np.unique(shingles(words, size))
                n.append(len(grams))
                ids.append(mix(mix(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams)))[0])
                keys.append(part_keys(grams, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)])
            parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys) if keys else [], pa.int64()))
            columns = [batch["doc_id"], batch["row_key"], pa.array(n, pa.int64()), pa.array(np.array(ids, np.uint64).view(np.int64)), parts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "set_id", "keys"])

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.mapInArrow(sets, "doc_id BIGINT, row_key BIGINT, n_shingles BIGINT, set_id BIGINT, keys ARRAY<BIGINT>")


def set_links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different sets: a, b (set ids). They join every component of the link graph."""
    parts = sets.where("n_shingles > 0").select("set_id", F.explode_outer("keys").alias("key")).where("key IS NOT NULL")
    shared = parts.groupBy("key").agg(F.min("set_id").alias("lead"), F.max("set_id").alias("last")).where("lead < last")
    groups = written(parts.join(shared, "key").select("lead", "set_id").distinct(), "set-groups")
    # One document stands for all that have its set.
    one = written(
        sets.join(groups.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n")),
        "set-texts",
    )
    members = groups.join(one, "set_id")
    blocks = members.groupBy("lead").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = (
        members.join(blocks, "lead")
        .withColumn("mine", mine)
        .select("row_key", "set_id", "lead", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("row_key", "set_id", "lead", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"))
    )
    texts = (
        docs.select("text", F.xxhash64("doc_id", "text").alias("row_key"))
        .join(broadcast_if_small(written(placed, "set-blocks")), "row_key")
        .select("lead", "x", "y", "set_id", "text")
        .repartition("lead", "x", "y")
        .sortWithinPartitions("lead", "x", "y", "set_id")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, held = None, [], []

        def found() -> pa.RecordBatch:
            links = overlap_links(held, percent) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[pair[i]] for pair in links], pa.int64()) for i in (0, 1)], ["a", "b"]
            )

        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("lead", "x", "y", "set_id")), strict=True)
            for (*group, set_id), words in zip(keys, word_hashes(batch["text"]), strict=True):
                if group != key:
                    yield found()
                    key, ids, held = group, [], []
                if not ids or ids[-1] != set_id:  # a repeated row
                    ids.append(set_id)
                    held.append(np.unique(shingles(words, size)))
        yield found()

    return texts.mapInArrow(search, "a BIGINT, b BIGINT")


def join_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A document's set holds its distinct shingles of ``size`` words; a text of
    fewer words is one shingle. ``component_id`` is the smallest doc_id
    reachable over links, itself included. Documents without words link with
    nothing, nor do they with each other. Rows with a NULL doc_id are linked
    like others; a component of only such rows has a NULL component_id.
    """
    sets = written(shingle_sets(docs, size, percent), "shingle-sets")
    roots = components(set_links(docs, sets, size, percent))
    least = (
        sets.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("least"))
        .join(roots, F.col("set_id") == F.col("node"), "left")
        .select("set_id", "least", F.coalesce("root", "set_id").alias("root"))
    )
    named = least.join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_id", "component_id")
    has_words = F.when(F.col("n_shingles") > 0, F.col("set_id"))
    return (
        sets.select("doc_id", "n_shingles", has_words.alias("set_id"))
        .join(written(named, "set-components"), "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents linked by at least 90% of their three-word shingles."""
    return join_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)
