"""Small made-up corpora for the operator tests, and plain Python readings of their words."""

from __future__ import annotations

import random
import re

# The columns of stored documents and some that clash with names the operators use.
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, row_key STRING, key INT, size INT, words STRING"


def documents(spark, texts, ids=None):
    """Documents with the given texts; ids count from 0 unless given."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [
        (i, t, ("en", "fr", None)[n % 3], ("a", "b", None)[n % 3], None, "x", 1, 2, "y") for n, (i, t) in enumerate(zip(ids, texts, strict=True))
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Random words, now and then with capitals, commas and line ends."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]
    return "".join(w.capitalize() + rng.choice([" ", " ", " ", ", ", ".\n"]) for w in words)


# NULL, empty, blank, one word, non-ASCII, one very long word and a long text of one repeated word.
ODD = [None, "", " \t\n ", "word", "Élan ÉLAN é  naïve", "x" * 50_000, "again " * 5000, "\n\n"]


def lower(text: str | None) -> str:
    """A-Z lower-cased."""
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
