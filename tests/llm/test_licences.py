"""Tests that licence matching tolerates cosmetic differences but rejects substantive changes.

All copyright holders are fictional.
"""

import textwrap
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from trayline.llm import queries
from trayline.llm.licences import (
    RIGHTS_RESERVED,
    known_licences,
    read_licences,
    scan_licences,
)


@pytest.fixture(scope="module")
def catalogue(spark):
    return known_licences(spark)


@pytest.fixture(scope="module")
def bodies(catalogue):
    return {
        row.licence: row.text.strip()
        for row in catalogue.collect()
        if row.text.startswith("\n")
    }


def scan(spark, catalogue, texts):
    matches_df = scan_licences(
        create_documents_df(spark, list(enumerate(texts))), catalogue
    ).orderBy("doc_id")
    return [(row.licence, row.licences) for row in matches_df.collect()]


def test_full_text_match_ignores_cosmetic_differences(spark, catalogue, bodies):
    mit, bsd = bodies["MIT"], bodies["BSD-3-Clause"]
    texts = [
        f"MIT Licence\r\n\r\nCopyright (c) 2021 Example Author\r\n\r\n{mit.upper()}",
        textwrap.indent(textwrap.fill(mit.replace('"', "”"), 30), " * "),
        "© 1999 Example Ltd\n"
        + mit.replace("sublicense", "sub-licence").replace(" and ", " & "),
        mit.replace("above copyright", "above\ncopyright"),
        "Copyright 2020 Example Org\nAll rights reserved.\n\n"
        + bsd.replace("HOLDER OR", "OWNER OR").replace("1.", "*").replace("2.", "(b)"),
    ]
    expected = [(name, [name]) for name in ["MIT"] * 4 + ["BSD-3-Clause"]]
    assert scan(spark, catalogue, texts) == expected


def test_changed_wording_and_mentions_do_not_match(spark, catalogue, bodies):
    texts = [
        bodies["MIT"].replace("free of charge", "for a fee"),
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert scan(spark, catalogue, texts) == [(None, [])] * 3


def test_detects_licences_embedded_in_longer_text(spark, catalogue, bodies):
    header = textwrap.indent(
        bodies["Apache-2.0"].replace("http", "https"), "# ", lambda _: True
    )
    texts = [
        f"# Copyright 2019 Example Org\n#\n{header}\n\n{generate_text(50, 1)}",
        f"{generate_text(20_000, 2)}\nLicensed under CC BY-NC 4.0.\nAll rights reserved.\n\n"
        + bodies["ISC"],
    ]
    expected = [
        (None, ["Apache-2.0"]),
        (None, ["CC-BY-NC-4.0", "ISC", RIGHTS_RESERVED]),
    ]
    assert scan(spark, catalogue, texts) == expected


def test_custom_catalogue_with_duplicates_and_missing_values(spark):
    rows = [
        ("B", "Do what you like."),
        ("A", "do what you LIKE"),
        ("C", None),
        ("D", ""),
        (None, "x"),
    ]
    catalogue = spark.createDataFrame(rows * 2, "licence string, text string")
    actual = scan(spark, catalogue, ["Do, what\nyou like!", "", "x"])
    assert actual == [("A", ["A", "B"]), (None, []), (None, [])]


def test_matches_long_licences_read_from_directory(spark, tmp_path):
    terms = "\n\n".join(
        f"{clause}. {generate_text(80, clause)}." for clause in range(1, 60)
    )
    files = {
        "Long-2.0+.txt": terms,
        "In house.txt": "Ask first.",
        "Empty.txt": "",
        "a.md": "Hi.",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    texts = [terms.upper(), f"Preface\n\n{terms}\n\nAsk first!", terms[:-20], "Hi.", ""]
    assert scan(spark, read_licences(spark, str(tmp_path)), texts) == [
        ("Long-2.0+", ["Long-2.0+"]),
        (None, ["In house", "Long-2.0+"]),
        *[(None, [])] * 3,
    ]


def test_handles_edge_case_rows(odd_docs, no_docs, catalogue):
    rows = scan_licences(odd_docs, catalogue).collect()
    assert len(rows) == len(set(edge_case_rows())) and not any(
        row.licences for row in rows
    )
    digests = {row.doc_id: row.digest for row in rows}
    assert digests[2] == digests[3] == digests[-(2**62)] == sha256(b"").hexdigest()
    assert digests[5] == sha256(b"twowords").hexdigest()
    assert scan_licences(no_docs, catalogue).collect() == []


def test_detects_notices_in_sample_documents(spark, medium_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }

    def normalize(line):
        return "".join(filter(str.isalnum, line.lower()))

    actual = {
        row.doc_id: row.licences
        for row in queries.licence_matches(spark, medium_dir).collect()
    }
    for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        lines = set(map(normalize, row["text"].split("\n")))
        assert actual[row["doc_id"]] == sorted(
            v for k, v in notices.items() if normalize(k) in lines
        )
    assert any(actual.values())
