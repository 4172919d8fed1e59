"""Synthetic test documents and pure-Python helpers for verifying results."""

import random

import pyarrow as pa

DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "score",
        "n_tokens",
        "marks",
        "removed",
        "ids",
        "start",
        "doc",
        "variant",
        "row",
        "node",
    ),
    *(
        "copies",
        "size",
        "lines",
        "digest",
        "training",
        "document",
        "spans",
        "_salt",
        "a.b",
    ),
]
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "te", "vo", "di", "pu", "é", "ß"]


def generate_text(num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return (doc_id, text, source) rows covering the edge cases the operators must handle."""
    typical_text = generate_text(60, 1)
    return [
        (7, typical_text, "web"),
        (7, typical_text, "web"),
        (7, generate_text(40, 2), "web"),
        (None, f"{generate_text(30, 3)} {typical_text}", "books"),
        (None, None, None),
        (-(2**62), None, "web"),
        (2, "", "books"),
        (3, " \t\n\r\x0b\x0c", None),
        (4, "One", "web"),
        (5, "two  WORDS", "web"),
        (
            6,
            "\0 \N{GRINNING FACE} 漢字かな ▁x İ\N{NO-BREAK SPACE} y <|endoftext|> it's\n\n z ",
            "web",
        ),
        (8, "a" * 3000, "books"),
        (9, generate_text(30_000, 4), "books"),
        (2**62, typical_text, "news"),
    ]


def create_documents_df(spark, rows, clashing=False):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": [*rest, "web"][0],
            "n_chars": text and len(text),
        }
        for doc_id, text, *rest in rows
    ]
    records = [record | {"n_chars": record["n_chars"] or None} for record in records]
    table = pa.Table.from_pylist(records, pa.schema(DOCUMENT_COLUMNS))
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array(["other"] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def connected_components(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components
