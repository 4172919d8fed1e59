"""Detect licences by the digest of their canonical text.

Copies of a licence differ only in case, layout, punctuation, copyright lines and spelling. After
normalizing these, as the SPDX matching guidelines suggest, a copy has the same digest as the
original and can be matched with a hash join. Matching is exact, so changing a single word prevents
a match. All processing runs in the JVM.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode_outer,
    flatten,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from trayline.llm.frames import stage, sanitize_text
from trayline.operators.skew import SMALL_DIMENSION_ROWS
from trayline.sources.scratch import create_local_dataframe

# Maps substrings that are equivalent in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
    "ß": "ss",
    "ς": "σ",
}

# Licence aliases used in one-line notices, keyed by SPDX identifier.
LICENCE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD"],
    "BSD-3-Clause": ["3-Clause BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "ISC": [],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
}
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
]
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_PADDING_PATTERN = r"[^\p{L}\p{N}\n]{0,40}"
_COPYRIGHT_LINE = (
    rf"(?:copyright{_PADDING_PATTERN}(?:©|\(c\)|\d{{4}}|[\[<{{]y)|©|\(c\) *\d{{4}})[^\n]*"
    rf"(?:\n{_PADDING_PATTERN}all rights reserved{_PADDING_PATTERN}$)?"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)] (?!\d)"


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in (``licence``, ``text``) catalogue of short licences, headers and notices.

    To detect other licences, union it with more rows, for example from ``read_licences``.
    """
    rows = [(RIGHTS_RESERVED, "All rights reserved.")]
    for file in files(__package__).joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        titles = ["", f"{licence} License", f"The {licence} License ({licence})"]
        rows += [(licence, f"{title}\n\n{text}") for title in titles]
    for licence, aliases in LICENCE_NAMES.items():
        rows.append((licence, f"SPDX-License-Identifier: {licence}"))
        rows += [
            (licence, f"{prefix} {template.format(name)}.")
            for prefix in NOTICE_PREFIXES
            for name in [licence, *aliases]
            for template in ("{}", "the {}", "the {} License", "a {} License")
        ]
    return create_local_dataframe(spark, rows, "licence string, text string")


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of ``<licence>.txt`` files, as in the SPDX licence list."""
    texts = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    # File names are percent-encoded. Escape "+" so that it is not decoded as a space.
    filename = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    licence = regexp_replace(filename, r"\.txt$", "")
    return texts.select(licence.alias("licence"), col("value").alias("text"))


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each document's ``digest``, full-text match (``licence``) and all its ``licences``.

    ``licences`` is sorted and also includes matches on a whole line or whole paragraphs. If several
    licences have the same text, ``licence`` is the first by name. Null or empty text matches
    nothing. Rows are deduplicated by id and digest, including rows with null ids.
    """
    paragraphs = col("paragraphs")
    digest = col("digest")
    reference_df = _canonicalize(catalogue, "licence").filter(
        "licence IS NOT NULL AND size(paragraphs) > 0"
    )
    shape = struct(
        length(paragraphs[0]).alias("opening"), F.size(paragraphs).alias("count")
    )
    reference_df = stage(
        reference_df.select(
            "licence", digest.alias("part"), shape.alias("shape")
        ).distinct()
    )
    lookup_df = reference_df.select("part", "licence")
    if reference_df.count() <= SMALL_DIMENSION_ROWS:
        lookup_df = broadcast(lookup_df)

    shapes = (
        reference_df.filter("shape.count > 1").select("shape.*").distinct().collect()
    )
    segments = concat(
        split("lines", "\n"), paragraphs, _paragraph_runs(paragraphs, shapes)
    )
    digests = array_append(transform(segments, _digest), digest)
    segment_digest = explode_outer(digests).alias("part")
    segments_df = _canonicalize(docs, "doc_id").select("doc_id", digest, segment_digest)
    is_full_text = col("part") == digest
    matches_df = segments_df.join(lookup_df, "part", "left").filter(
        is_full_text | col("licence").isNotNull()
    )
    return matches_df.groupBy("doc_id", "digest").agg(
        F.min(when(is_full_text, col("licence"))).alias("licence"),
        array_sort(collect_set("licence")).alias("licences"),
    )


def _canonicalize(df: DataFrame, id_col: str) -> DataFrame:
    """Normalize each text to alphanumeric ``lines``, and add its ``paragraphs`` and ``digest``."""
    text = replace(lower(sanitize_text()), lit("&"), lit("and"))
    text = regexp_replace(
        text, rf"(?md)^{_PADDING_PATTERN}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    text = regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    paragraphs = transform(split("lines", "\n\n"), lambda x: replace(x, lit("\n")))
    df = df.select(id_col, text.alias("lines"))
    df = df.withColumn("paragraphs", array_remove(paragraphs, ""))
    return df.withColumn("digest", _digest(array_join("paragraphs", "")))


def _paragraph_runs(paragraphs: Column, shapes: Sequence[tuple[int, int]]) -> Column:
    """Return paragraph runs with a known licence's first-paragraph length and paragraph count."""
    counts = defaultdict(list, {0: [1]})
    for first_length, count in shapes:
        counts[first_length].append(count)
    counts_by_length = create_map(
        *(lit(item) for entry in counts.items() for item in entry)
    )

    def build_runs(first_paragraph: Column, index: Column) -> Column:
        sizes = coalesce(counts_by_length[length(first_paragraph)], array())
        return transform(
            sizes, lambda size: array_join(F.slice(paragraphs, index + 1, size), "")
        )

    return flatten(transform(paragraphs, build_runs))


def _digest(text: Column) -> Column:
    return sha2(text, 256)
