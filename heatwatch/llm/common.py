"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.session import run_dir, write_and_read

# One or more ASCII white-space characters: what separates words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Rows up to which a written table is broadcast; beyond it joins shuffle.
BROADCAST_ROWS = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(text: Column | str) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Non-empty pieces of ``text`` between runs of separators."""
    return F.array_remove(F.split(text, separators, -1), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; texts of ASCII only take the faster way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read back, so later steps restart from files."""
    return write_and_read(df, run_dir(df.sparkSession, name))


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast when its counted size allows it.

    A larger table is returned as it is and joins by a shuffle.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


_FILTER = "spark.sql.optimizer.runtime.bloomFilter"


@contextmanager
def filtered_joins(spark: SparkSession, n_keys: int) -> Iterator[None]:
    """While it lasts, joins by a shuffle first drop most rows whose key is not among the other side's ``n_keys``.

    Spark makes a Bloom filter of the keys where their table has a condition.
    A key takes eight bits, and about two in a hundred other rows still pass.
    The session's own settings return afterwards.
    """
    items = max(n_keys, 1)
    settings = {f"{_FILTER}.{name}": str(8 * items) for name in ("numBits", "maxNumBits")}
    settings |= {f"{_FILTER}.{name}": str(items) for name in ("expectedNumItems", "maxNumItems")}
    settings |= {f"{_FILTER}.enabled": "true", f"{_FILTER}.applicationSideScanSizeThreshold": "0", f"{_FILTER}.creationSideThreshold": f"{64 * items + 2**20}b"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def constant_rows(df: DataFrame, names: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    """A small table of literal rows, whose size the planner knows."""
    one = df.sparkSession.range(1)
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row, strict=True)]) for row in rows]
    return one.select(F.inline(F.array(*structs)))
