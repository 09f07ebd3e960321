"""Substring dedup: passages that repeat, exactly or nearly, in other documents.

A text is a sequence of hashed five-word shingles. For one hash function, all
long subsequences whose smallest hash is at the same place form a compact
window; a Cartesian tree over the hashes gives every window of a text at once.
Equal minima bring the windows of different texts together, and the stretches
where they meet are compared shingle by shingle with the first document that has
the minimum. That document may hold just a part of the passage. So all runs of
fifty words are matched by their own hashes where three documents or more share a
minimum, which finds equal passages in any two of them. Windows that are still
unexplained are compared once more, with the first later document where the
minima of two hash functions meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.llm.common import broadcast_if_small, filtered_joins, written
from heatwatch.llm.shingles import mix, shingles, word_slices
from heatwatch.sources import read_table

SHINGLE = 5

# Words of the shortest passage that is always found.
MIN_WORDS = 50
WIDTH = MIN_WORDS - SHINGLE + 1

# Hash functions. Two passages are compared with the first document where one function meets, and with later ones
# where two functions meet.
HASHES = 3

# Places on one side of a least value; a passage holds at least as many on one of its sides.
SIDE = WIDTH // 2

# Share of a passage's shingles that stand in the other text too.
SIMILAR = 0.8


def _sliding(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest value (``np.minimum``, ``np.maximum``) of every run of ``width``."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _nearest(heads: np.ndarray, owner: np.ndarray, step: int) -> np.ndarray:
    """For each head, the next one in direction ``step`` (-1, 1) that ends its window: a smaller one, or another text's.

    Of equal heads the first one's window reaches over the others. Heads that
    are known to be greater are jumped over together with all that they passed.
    """
    n = len(heads)
    # One more place, of no text, stands for both ends.
    heads, owner = np.append(heads, np.uint64(0)), np.append(owner, -1)
    found = np.append((np.arange(n) + step) % (n + 1), n)
    todo = np.arange(n)
    while len(todo):
        at = found[todo]
        passed = heads[at] > heads[todo] if step < 0 else heads[at] >= heads[todo]
        todo = todo[passed & (owner[at] == owner[todo])]
        found[todo] = found[found[todo]]
    return found[:n]


def compact_windows(values: np.ndarray, width: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Rows (left, place, right): every run of at least ``width`` between left and right over place has its least value there.

    ``starts`` says where each text begins in ``values``, and the end; runs
    stay in one text. Only least values of some run of ``width`` can head such a
    window, and neither bound of their windows depends on other places, so the
    Cartesian tree is built over them alone: a window ends beside the nearest
    smaller heads, the tree's ancestors on both sides.
    """
    starts = np.array([0, len(values)]) if starts is None else starts
    if len(values) < width:
        return np.zeros((0, 3), np.int64)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    least = np.where(owner[: len(owner) - width + 1] == owner[width - 1 :], _sliding(np.minimum, values, width), np.uint64(0))
    places = np.flatnonzero(_sliding(np.maximum, np.pad(least, width - 1), width) == values)
    heads, owner = values[places], owner[places]
    before, after = _nearest(heads, owner, -1), _nearest(heads, owner, 1)
    ends, owners = np.append(places, 0), np.append(owner, -1)
    left = np.where(owners[before] == owner, ends[before] + 1, starts[owner])
    right = np.where(owners[after] == owner, ends[after], starts[owner + 1]) - 1
    found = np.column_stack((left, places, right))
    return found[right - left + 1 >= width]


def slice_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of the texts, all its shingles and where each text's begin, then the end; shorter texts have none."""
    for words, starts in word_slices(texts):
        sizes = np.maximum(np.diff(starts) - SHINGLE + 1, 0)
        grams = shingles(words, SHINGLE)
        # Shingles over two texts go.
        inside = np.arange(len(words)) < np.repeat(starts[:-1] + sizes, np.diff(starts))
        yield grams[inside[: len(grams)]], np.concatenate(([0], np.cumsum(sizes)))


def text_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingles of each text, in order."""
    for grams, starts in slice_shingles(texts):
        yield from np.split(grams, starts[1:-1])


def text_windows(docs: DataFrame) -> DataFrame:
    """Compact windows of every document: key (of hash function and least value), doc_id, hash_no, low, place, high.

    ``before`` and ``after`` are least values of a second hash function, over the
    ``SIDE`` places up to ``place`` and from it on; NULL where the text is too short.
    Of every passage around ``place``, one of them lies inside.
    """
    names = ["key", "doc_id", "hash_no", "low", "place", "high", "before", "after"]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch["doc_id"].to_numpy(), 0
            for grams, starts in slice_shingles(batch["text"]):
                doc_ids, done = ids[done : done + len(starts) - 1], done + len(starts) - 1
                if len(grams) < WIDTH:
                    continue
                values = [mix(grams + np.uint64(i + 1)) for i in range(HASHES)]
                for i in range(HASHES):
                    found = compact_windows(values[i], WIDTH, starts)
                    place = found[:, 1]
                    text = np.searchsorted(starts, place, "right") - 1
                    side = _sliding(np.minimum, values[i - 1], SIDE).astype(np.int32)
                    begin = place - SIDE + 1
                    columns = [
                        pa.array(mix(values[i][place] + np.uint64(i)).view(np.int64)),
                        pa.array(doc_ids[text]),
                        pa.array(np.full(len(place), i, np.int32)),
                        *[pa.array((found[:, c] - starts[text]).astype(np.int32)) for c in range(3)],
                        pa.array(side[np.maximum(begin, 0)], mask=begin < starts[text]),
                        pa.array(side[np.minimum(place, len(side) - 1)], mask=place + SIDE > starts[text + 1]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(
        windows, "key BIGINT, doc_id BIGINT, hash_no INT, low INT, place INT, high INT, before INT, after INT"
    )


def _densest(same: np.ndarray) -> tuple[int, int]:
    """The part with the most equal places, where an unequal one takes back one and a half."""
    total = np.concatenate(([0.0], np.cumsum(np.where(same, 1.0, -1.5))))
    end = int(np.argmax(total - np.minimum.accumulate(total)))
    return int(np.argmin(total[: end + 1])), end


def _longest(same: np.ndarray) -> tuple[int, int]:
    """The longest part with a share of at least ``SIMILAR`` equal places, from its first equal place to its last."""
    # Equal and unequal places balance at the share, so such a part ends no lower than it begins.
    total = np.concatenate(([0], np.cumsum(np.where(same, round(100 * (1 - SIMILAR)), -round(100 * SIMILAR)))))
    highest = np.maximum.accumulate(total[::-1])
    ends = len(same) - np.searchsorted(highest, total)
    start = int(np.argmax(ends - np.arange(len(total))))
    equal = start + np.flatnonzero(same[start : ends[start]])
    return (int(equal[0]), int(equal[-1]) + 1) if len(equal) else (start, start)


def alike(mine: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Parts of ``mine`` (shingles, end exclusive) that stand in ``other`` and are long and similar enough."""
    if not len(other):
        return []
    # Faster than isin for so few shingles.
    other = np.sort(other)
    same = other.take(np.searchsorted(other, mine), mode="clip") == mine
    parts, todo = [], [(0, len(mine))]
    while todo:
        low, high = todo.pop()
        # A part of this length and share has so many equal places.
        if np.count_nonzero(same[low:high]) < SIMILAR * WIDTH:
            continue
        for search in (_densest, _longest):
            start, end = (low + x for x in search(same[low:high]))
            if end - start >= WIDTH and same[start:end].mean() >= SIMILAR:
                parts.append((start, end))
                todo += [(low, start), (end, high)]
                break
    return parts


def meeting_stretches(met: DataFrame) -> DataFrame:
    """Where windows of a document meet those of the first document with the same key (lead).

    One row per stretch: doc_id, lead (the first document), shift (places that
    the stretch is further on than in the lead), low and high. Two windows meet
    where both hold the same places, at least a passage long. Meetings with one
    shift that overlap are one stretch.
    """
    # Written, so that the join below reads two plain tables and a very common passage is split over tasks.
    first = written(
        met.where("doc_id = lead").groupBy("key").agg(F.min(F.struct("place", "low", "high")).alias("first")), "first-windows"
    )
    shift = F.col("place") - F.col("first.place")
    low = F.greatest("low", F.col("first.low") + shift, F.col("place") - WIDTH + 1)
    high = F.least("high", F.col("first.high") + shift, F.col("place") + WIDTH - 1)
    meetings = (
        met.where("doc_id != lead")
        .join(first, "key")
        .select("doc_id", "lead", "hash_no", shift.alias("shift"), low.alias("low"), high.alias("high"))
        .where(F.col("high") - F.col("low") + 1 >= WIDTH)
    )
    order = Window.partitionBy("doc_id", "lead", "shift").orderBy("low", "high", "hash_no")
    ended = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        meetings.withColumn("begins", F.coalesce((F.col("low") > ended).cast("int"), F.lit(1)))
        .withColumn("stretch", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "lead", "shift", "stretch")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .select("doc_id", "lead", "shift", "low", "high")
    )


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Only the texts whose doc_id is in ``ids``, so that a later join moves no others."""
    return texts.join(broadcast_if_small(ids), "doc_id", "left_semi")


def _row_shingles(batch: pa.RecordBatch, name: str) -> Iterator[np.ndarray]:
    """Shingles of each row's text; neighbouring rows of one document are hashed once."""
    ids = batch[name].to_numpy()
    new = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else ids
    times = np.diff(np.append(new, len(ids)))
    for grams, n in zip(text_shingles(batch["text"].take(pa.array(new))), times, strict=True):
        for _ in range(n):
            yield grams


def _merged(spans: DataFrame) -> DataFrame:
    """Overlapping spans of a document as one passage: doc_id, first_word, end, first_doc_id."""
    # A new passage begins beyond all ends before.
    order = Window.partitionBy("doc_id").orderBy("low", "high")
    ended = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("low") > F.col("ended")).cast("int"), F.lit(1))
    return (
        spans.distinct()
        .withColumn("ended", ended)
        .withColumn("passage", F.sum(begins).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("low").alias("first_word"), F.max("high").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .drop("passage")
    )


def run_hashes(grams: np.ndarray) -> np.ndarray:
    """A hash of every run of ``WIDTH`` shingles, in order; equal runs have equal hashes."""

    def both(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(mix(a) + b)

    return _sliding(both, grams, WIDTH) if len(grams) >= WIDTH else grams[:0]


def equal_runs(texts: DataFrame, met: DataFrame, found: DataFrame) -> DataFrame:
    """Runs of fifty words that equal one of an earlier document: doc_id, first_doc_id, low, high.

    ``found`` holds the passages known by now. A minimum counts if three
    windows or more have it and one of them is not inside a known passage. Two
    equal runs have the same minimum, so one hash function brings all of them
    here, and each run belongs to one window.
    """
    near = met.where("hash_no = 0 AND n_windows > 2").select(
        "key",
        "doc_id",
        "lead",
        F.greatest("low", F.col("place") - WIDTH + 1).alias("low"),
        F.least("high", F.col("place") + WIDTH - 1).alias("high"),
    )
    known = found.select(F.col("doc_id").alias("_doc_id"), "first_word", "end")
    inside = (F.col("doc_id") == F.col("_doc_id")) & (F.col("first_word") <= F.col("low")) & (F.col("end") >= F.col("high") + SHINGLE)
    open_keys = written(near.where("doc_id != lead").join(known, inside, "left_anti").select("key").distinct(), "open-minima")
    places = written(
        near.join(broadcast_if_small(open_keys), "key", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs")),
        "open-windows",
    )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("doc_id", "lows", "highs")]
            for doc_id, lows, highs, grams in zip(*columns, text_shingles(batch["text"]), strict=True):
                hashes = run_hashes(grams)
                wanted = np.zeros(len(hashes), bool)
                for low, high in zip(lows, highs, strict=True):
                    wanted[low : high - WIDTH + 2] = True
                at = np.flatnonzero(wanted)
                yield pa.RecordBatch.from_pydict(
                    {"run": pa.array(hashes[at].view(np.int64)), "doc_id": pa.array(np.full(len(at), doc_id, np.int64)), "low": pa.array(at)}
                )

    each = written(
        _texts_of(texts, places.select("doc_id")).join(places, "doc_id").mapInArrow(runs, "run BIGINT, doc_id BIGINT, low BIGINT"), "runs"
    )
    firsts = written(
        each.groupBy("run").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last").drop("last"),
        "first-runs",
    )
    repeats = each.join(broadcast_if_small(firsts), "run").where("doc_id != first_doc_id")
    return repeats.select("doc_id", "first_doc_id", "low", (F.col("low") + MIN_WORDS).alias("high"))


def _spans(passages: DataFrame) -> DataFrame:
    """Merged passages as spans again."""
    return passages.select("doc_id", "first_doc_id", F.col("first_word").alias("low"), F.col("end").alias("high"))


def similar_spans(texts: DataFrame, met: DataFrame) -> DataFrame:
    """Spans of documents that stand, nearly equal, in the lead of one of their windows: doc_id, first_doc_id, low, high."""
    # A document's stretches go together, so its text is joined once.
    stretches = written(
        meeting_stretches(met)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("lead", "shift", "low", "high")).alias("stretches")),
        "meeting-stretches",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each lead, all stretches with their shingles and ``SIDE`` more on both sides; half of a hash is enough to compare."""
        for batch in batches:
            for doc_id, found, grams in zip(batch["doc_id"].to_pylist(), batch["stretches"], text_shingles(batch["text"]), strict=True):
                grams = grams.astype(np.int32)
                by_lead: dict[int, list[dict]] = {}
                for stretch in found.as_py():
                    by_lead.setdefault(stretch["lead"], []).append(stretch)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([doc_id] * len(by_lead), pa.int64()),
                        "lead": pa.array(by_lead, pa.int64()),
                        "shift": pa.array([[x["shift"] for x in each] for each in by_lead.values()], pa.list_(pa.int32())),
                        "low": pa.array([[x["low"] for x in each] for each in by_lead.values()], pa.list_(pa.int32())),
                        "high": pa.array([[x["high"] for x in each] for each in by_lead.values()], pa.list_(pa.int32())),
                        "grams": pa.array(
                            [[grams[max(0, x["low"] - SIDE) : x["high"] + SIDE + 1] for x in each] for each in by_lead.values()],
                            pa.list_(pa.list_(pa.int32())),
                        ),
                    }
                )

    mine = written(
        _texts_of(texts, stretches.select("doc_id")).join(stretches, "doc_id").mapInArrow(
            cut, "doc_id BIGINT, lead BIGINT, shift ARRAY<INT>, low ARRAY<INT>, high ARRAY<INT>, grams ARRAY<ARRAY<INT>>"
        ),
        "stretch-shingles",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch[c].to_pylist() for c in ("doc_id", "lead", "shift", "low", "high")]
            for doc_id, lead, *places, grams, other in zip(*columns, batch["grams"], _row_shingles(batch, "lead"), strict=True):
                other = other.astype(np.int32)
                for shift, low, high, around in zip(*places, grams.values, strict=True):
                    around, begin = around.values.to_numpy(), max(0, low - SIDE)
                    # Equal stretches need no search; words put in or left out move the other by a few places.
                    # Another text with the same doc_id may end before.
                    here = around[low - begin : high + 1 - begin]
                    if len(here) == high + 1 - low and np.array_equal(here, other[low - shift : high + 1 - shift]):
                        parts = [(low - begin, high + 1 - begin)]
                    else:
                        parts = alike(around, other[max(0, begin - shift - SHINGLE) : begin - shift + len(around) + SHINGLE])
                    for start, end in parts:
                        rows.append((doc_id, lead, begin + start, begin + end + SHINGLE - 1))
            names = ["doc_id", "first_doc_id", "low", "high"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names)

    leads = written(mine.select(F.col("lead").alias("doc_id")).distinct(), "passage-leads")
    return (
        mine.join(_texts_of(texts, leads).withColumnRenamed("doc_id", "lead"), "lead")
        .select("doc_id", "lead", "shift", "low", "high", "grams", "text")
        .mapInArrow(compare, "doc_id BIGINT, first_doc_id BIGINT, low BIGINT, high BIGINT")
    )


def later_meetings(met: DataFrame, found: DataFrame) -> DataFrame:
    """Windows that no passage in ``found`` explains, with those of the first later document where a second function meets too.

    The first document with a minimum may hold just a part of a passage, or
    only its commonest words. Two least values beside each other seldom meet by
    chance, so this document is not one of many that share a phrase.
    """
    rest = met.where("doc_id != lead AND n_windows > 2").select("key", "doc_id", "hash_no", "low", "place", "high", "before", "after")
    known = found.select(F.col("doc_id").alias("_doc_id"), "first_word", "end")
    inside = (F.col("doc_id") == F.col("_doc_id")) & (F.col("first_word") <= F.col("place")) & (F.col("end") >= F.col("place") + SHINGLE)
    # The key that both functions make, for either side.
    sides = F.explode(F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64("key", F.lit(c), c)) for c in ("before", "after")]))
    pairs = written(
        rest.withColumn("key", sides).where("key IS NOT NULL").drop("before", "after"),
        "window-pairs",
    )
    unknown = written(pairs.join(known, inside, "left_anti"), "unexplained-windows")
    leads = pairs.groupBy("key").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last").drop("last")
    leads = written(leads.join(unknown.select("key").distinct(), "key", "left_semi"), "later-leads")
    leads = broadcast_if_small(leads)
    first = pairs.join(leads, "key").where("doc_id = lead")
    return written(first.unionByName(unknown.join(leads, "key").where("doc_id != lead")), "later-windows")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per repeated passage: doc_id, first_word, n_words, first_doc_id.

    ``first_doc_id`` is the smallest doc_id found with the passage; its own
    copy is the one to keep and has no row. Equal passages of fifty words or
    more are always found. Nearly equal ones are found with a high probability,
    also where earlier documents quote parts of them. Words are counted from 0.
    Texts that are NULL or shorter have no passages. Rows with a NULL doc_id are
    left out, and rows that share a doc_id are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    windows = written(text_windows(texts), "compact-windows")
    shared = written(
        windows.groupBy("key")
        .agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n_windows"))
        .where("lead < last")
        .drop("last"),
        "shared-minima",
    )
    # Most windows have a minimum of their own; they are dropped before the join moves them.
    with filtered_joins(docs.sparkSession, shared.count()):
        met = written(windows.join(broadcast_if_small(shared).where("n_windows > 1"), "key"), "shared-windows")
    found = written(_merged(similar_spans(texts, met)), "similar-passages")
    found = written(_merged(_spans(found).unionByName(equal_runs(texts, met, found))), "early-passages")
    later = similar_spans(texts, later_meetings(met, found))
    return _merged(_spans(found).unionByName(later)).select(
        "doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "first_doc_id"
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of every document that repeat an earlier document."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
