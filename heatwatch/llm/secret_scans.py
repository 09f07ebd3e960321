"""Secret scans: find credentials in texts by a set of regular expressions.

Each rule's expression is turned into a Boolean query over trigrams. Postings
of those trigrams are intersected to find the documents that can match, and
only these are searched with the expression. A rule without a mandatory
trigram is searched for in every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants, _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.common import broadcast_if_small, constant_rows, text_or_empty, written
from heatwatch.sources import read_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches count when their ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    # Maximal runs, so asking for 16 characters in the expression is the same as dropping shorter runs.
    SecretRule("hex", r"[0-9a-f]{16,}", min_length=16),
)

# Formats that issuers of keys publish for their own secrets.
ISSUER_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

# Alternatives beyond which a pattern's literals are no longer combined.
_MOST_ALTERNATIVES = 64


def _literals(parsed) -> tuple[list[set[str]], set[str] | None]:
    """Sets of lower-case strings of which every match holds one each, and all possible matches if they are few."""
    held: list[set[str]] = []
    run, exact = {""}, True
    for op, arg in parsed:
        inner, whole = [], None
        if op is _constants.LITERAL:
            whole = {chr(arg).lower()}
        elif op is _constants.SUBPATTERN:
            inner, whole = _literals(arg[-1])
        elif op is _constants.BRANCH:
            parts = [_literals(part)[1] for part in arg[1]]
            whole = None if None in parts else set().union(*parts)
        elif op is _constants.MAX_REPEAT:
            least, most, repeated = arg
            inner, once = _literals(repeated)
            inner = inner if least else []
            whole = {"", *once} if (least, most) == (0, 1) and once is not None else None
        if whole is not None and len(run) * len(whole) <= _MOST_ALTERNATIVES:
            run = {a + b for a in run for b in whole}
        else:
            held += [run, *inner]
            run, exact = {""}, False
    return [*held, run], run if exact else None


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams; a match's text holds all trigrams of at least one. Empty: no condition."""
    best: list[set[str]] = []
    for strings in _literals(_parser.parse(pattern))[0]:
        if min(map(len, strings)) >= 3:
            query = [{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(strings)]
            if not best or min(map(len, query)) > min(map(len, best)):
                best = query
    return best


def candidate_rules(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame | None:
    """Kinds that each document may hold, by its trigrams: row_key, kinds. None when no rule has a query.

    Postings keep the trigrams that some rule asks for. A document is a
    candidate of a rule when its postings cover one of the rule's alternatives.
    """
    asked = [
        (rule.kind, n, gram, len(grams))
        for rule in rules
        for n, grams in enumerate(trigram_query(rule.pattern))
        for gram in sorted(grams)
    ]
    if not asked:
        return None
    any_gram = "|".join(re.escape(g) for g in sorted({a[2] for a in asked}))
    postings = docs.select(
        "row_key",
        F.explode_outer(
            F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(f"(?=({any_gram}))"), F.lit(1)))
        ).alias("gram"),
    ).distinct()
    query = constant_rows(docs, ("kind", "alternative", "gram", "n_grams"), asked)
    return (
        postings.join(F.broadcast(query), "gram")
        .groupBy("row_key", "kind", "alternative", "n_grams")
        .count()
        .where(F.col("count") == F.col("n_grams"))
        .groupBy("row_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _no_spans() -> Column:
    return F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>)")


def spans(text: Column, rule: SecretRule) -> Column:
    """Leftmost matches of a rule that do not overlap: array of (start, end), in code points, end exclusive.

    Matches and the pieces between them alternate, so their lengths add up to
    the positions.
    """
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit")
    )

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["hit"]), F.lit(0))
        value = pair["hit"] if rule.group == 0 else F.regexp_extract(pair["hit"], rule.pattern, rule.group)
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        keep = F.coalesce(F.char_length(value) >= rule.min_length, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(pairs, start, step)["found"]).otherwise(_no_spans())


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """One row per document: doc_id and ``found``, an array of (start, rank, kind, end) in text order.

    ``rank`` is the rule's place in ``rules``. Texts are searched whole; a NULL
    text counts as empty. Repeated rows and rows with a NULL doc_id are
    searched like any other. Other columns of ``docs`` are not looked at.
    """
    keyed = docs.select(
        "doc_id", text_or_empty("text").alias("text"), F.xxhash64("doc_id", "text").alias("row_key")
    )
    candidates = candidate_rules(keyed, rules)
    if candidates is None:
        keyed = keyed.withColumn("kinds", F.expr("CAST(NULL AS ARRAY<STRING>)"))
    else:
        keyed = keyed.join(broadcast_if_small(written(candidates, "secret-candidates")), "row_key", "left")

    def searched(rule: SecretRule) -> Column:
        found = spans(F.col("text"), rule)
        return F.when(F.array_contains("kinds", rule.kind), found).otherwise(_no_spans()) if trigram_query(rule.pattern) else found

    def tagged(rank: int, rule: SecretRule) -> Column:
        fields = F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind")
        return F.transform(f"in_{rule.kind}", lambda s: F.struct(s["start"].alias("start"), *fields, s["end"].alias("end")))

    return keyed.select("doc_id", *[searched(rule).alias(f"in_{rule.kind}") for rule in rules]).select(
        "doc_id", F.sort_array(F.concat(*[tagged(rank, rule) for rank, rule in enumerate(rules)])).alias("found")
    )


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans and the list of all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans")
    )
