"""Licence scans: find licence notices by their word bigrams.

Each sentence, line and paragraph of a text is normalised and compared with
licence templates by the Dice coefficient of their sets of word bigrams. A
coefficient of at least ``s`` needs set sizes within a factor of ``(2 - s) / s``;
templates are joined by exact size over that range, so all others are never
compared. It also needs a share ``s / (2 - s)`` of the passage's own bigrams to
stand in some template, which leaves out nearly all other text before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.common import broadcast_if_small, constant_rows, split_words, text_or_empty, written
from heatwatch.sources import read_table
from heatwatch.sources.export import evaluate_once

# What licences are called: licence id, names.
LICENSE_NAMES = [
    ("MIT", ["MIT License"]),
    ("ISC", ["ISC License"]),
    ("Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "Simplified BSD License"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "New BSD License"]),
    ("MPL-2.0", ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"]),
    ("EPL-2.0", ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"]),
    ("Unlicense", ["Unlicense"]),
    ("CC0-1.0", ["CC0 1.0", "CC0 1.0 Universal"]),
]

# GNU licences: id and name; version and date of each text.
GNU_LICENSES = [
    ("GPL", "GNU General Public License", [("2.0", "June 1991"), ("3.0", "29 June 2007")]),
    ("LGPL", "GNU Lesser General Public License", [("2.1", "February 1999"), ("3.0", "29 June 2007")]),
    ("AGPL", "GNU Affero General Public License", [("3.0", "19 November 2007")]),
]

# Creative Commons licences: short and long name; their versions, and what follows the number in the long name.
CC_LICENSES = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
CC_VERSIONS = [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]

# How texts say that a licence applies; the name takes the place of the braces.
STATEMENTS = [
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This work is licensed under a {}",
    "This project is licensed under the {}",
]

# Notices and opening paragraphs with a wording of their own: licence id, text.
LICENSE_NOTICES = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

# What the GNU licences ask authors to write: kind of work, name, version.
GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software "
    "Foundation, either version {} of the License, or (at your option) any later version."
)


def license_templates() -> list[tuple[str, str]]:
    """All templates, each once: licence id and text.

    A bare name counts only where it has three words or more, since shorter
    names also stand in other senses.
    """
    names = [(i, n) for i, all_names in LICENSE_NAMES for n in all_names]
    notices = list(LICENSE_NOTICES)
    for short, name, versions in GNU_LICENSES:
        notices.append((short, name))
        for version, date in versions:
            number = version.removesuffix(".0")
            names += [(f"{short}-{version}", f"{name}{form}{number}") for form in (", version ", " v")] + [(f"{short}-{version}", f"{short}v{number}")]
            notices.append((f"{short}-{version}", f"{name} Version {number}, {date}"))
            notices += [(f"{short}-{version}", GNU_NOTICE.format(work, name, number)) for work in ("program", "library")]
    for short, name in CC_LICENSES:
        for version, scope in CC_VERSIONS:
            license_id = f"CC-{short}-{version}"
            names += [(license_id, f"CC {short} {version}"), (license_id, f"Creative Commons {name} {version} {scope} License")]
    stated = [(i, s.format(n)) for i, n in names for s in STATEMENTS if s != "{}" or len(n.split()) > 2]
    return list(dict.fromkeys(notices + stated))


# Least Dice coefficient of a notice.
MIN_DICE = 0.8


def bigrams(text: Column) -> Column:
    """Distinct hashed pairs of neighbouring words, lower-cased and without punctuation; empty below two words."""
    words = split_words(F.lower(text), r"[^\p{L}\p{N}]+")

    def pairs(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(2), F.greatest(F.size(w), F.lit(2))), lambda i: F.xxhash64(F.slice(w, i - 1, 2)))
        return F.when(F.size(w) > 1, F.array_distinct(each)).otherwise(F.expr("CAST(array() AS ARRAY<BIGINT>)"))

    # A one-element array binds the words, which are then split once.
    return F.transform(F.array(words), pairs)[0]


def find_licenses(docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per notice found: doc_id, unit (sentence, line or paragraph), number (from 1), license_id, dice.

    ``templates`` has license_id and text; the driver reads a number for each of
    their bigrams. Each line is a unit, and so are the sentences of a line with
    several, and each paragraph (text between blank lines) of several lines. A unit gets the
    template with the highest coefficient; ties go to the first id. Texts that
    are NULL, empty or of one word hold no notice. Repeated rows give one set
    of notices for each doc_id and text.
    """
    forms = written(
        templates.select("license_id", bigrams(text_or_empty("text")).alias("template"))
        .withColumn("t", F.size("template"))
        .where(F.col("t") > 0)
        .withColumn("low", F.ceil(F.col("t") * (min_dice / (2 - min_dice)) - 1e-9).cast("int"))
        .withColumn("high", F.floor(F.col("t") * ((2 - min_dice) / min_dice) + 1e-9).cast("int"))
        .select("license_id", "template", "t", F.explode(F.sequence("low", "high")).alias("size")),
        "license-templates",
    )
    known = [r[0] for r in forms.select(F.explode("template")).distinct().collect()]
    text = text_or_empty("text")
    parts = F.transform(F.split(text, "\n", -1), lambda x: F.split(x, r"(?<=[.!?;:])[\x20\t]+", -1))
    sentences = F.transform(
        F.flatten(F.filter(parts, lambda x: F.size(x) > 1)),
        lambda x, i: F.struct(F.lit("sentence").alias("unit"), (i + 1).alias("number"), x.alias("passage")),
    )
    lines = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(F.lit("line").alias("unit"), (i + 1).alias("number"), x.alias("passage")))
    blocks = F.filter(
        F.transform(
            F.split(text, r"\n[\x20\x09-\x0D]*\n", -1),
            lambda x, i: F.struct(F.lit("paragraph").alias("unit"), (i + 1).alias("number"), x.alias("passage")),
        ),
        lambda x: F.contains(F.trim(x["passage"]), F.lit("\n")),
    )
    passages = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.explode_outer(F.concat(lines, blocks, sentences)).alias("u")
    )
    units = evaluate_once(
        passages.select("doc_id", "row_key", "u.unit", "u.number", bigrams(F.col("u.passage")).alias("pairs"))
    ).withColumn("size", F.size("pairs"))
    in_templates = F.size(F.filter("pairs", lambda x: x.isin(known)))
    units = units.where((F.col("size") > 0) & (in_templates >= F.col("size") * (min_dice / (2 - min_dice)) - 1e-9))
    shared = F.size(F.array_intersect("pairs", "template"))
    scored = units.join(broadcast_if_small(forms), "size").withColumn("dice", 2.0 * shared / (F.col("size") + F.col("t")))
    best = F.min_by(F.struct("license_id", "dice"), F.struct(-F.col("dice"), "license_id")).alias("best")
    return (
        scored.where(F.col("dice") >= min_dice)
        .groupBy("row_key", "doc_id", "unit", "number")
        .agg(best)
        .select("doc_id", "unit", "number", "best.license_id", "best.dice")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return find_licenses(docs, constant_rows(docs, ("license_id", "text"), license_templates()))
