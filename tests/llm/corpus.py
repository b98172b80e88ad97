"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb

from firmatlas.llm.queries import statement

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Extra columns a caller might pass in whose names collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "count",
    "start",
    "score",
    "spans",
    "n_tokens",
    "component_id",
    "words",
    "kept",
    "quality",
)

SYLLABLES = {
    "aa": ["th", "ing", "er", "wh", "ou", "sh", "ed", "ly", "st"],
    "bb": ["ción", "que", "ña", "do", "mi", "ll", "ez", "os", "ja"],
    "cc": ["ко", "ст", "ов", "ни", "ра", "ть", "щи", "ль", "же"],
}


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(3)}"
        ] * rng.randint(len(words) < 2, 1)
    return " ".join(words)


def make_documents_df(spark, rows, partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows and add ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (doc_id, text, *(lang or [None]), None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    df = spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).repartition(partitions)
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, very long and special-character text, plus null and duplicate IDs."""
    return [
        (-(2**63), None),
        (-5, ""),
        (1001, " \t\r\n\v\f"),
        (1002, "?! 12 ..."),
        (
            1003,
            "ÉCOLE İstanbul ΟΔΟΣ é ́a no break 漢字かな 😀 \x00 \x1f <|endoftext|> it's",
        ),
        (1004, prose(1004, 30_000)),
        (1005, "z" * 3000),
        (1006, "twice the same row"),
        (1006, "twice the same row"),
        (1007, "a first version"),
        (1007, "the greater version"),
        (1007, None),
        (None, "a row without an id"),
        (2**63 - 1, "the last id"),
    ]


def deduplicate_by_id(rows) -> dict[int, str]:
    """Return the lexicographically greatest text per non-null ID, matching the cross-document operators."""
    texts: dict[int, str] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def run_reference_sql(query_name: str, folder: str) -> list[tuple]:
    """Run one of the package's reference queries in DuckDB and return the sorted rows."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return sorted(connection.sql(statement(query_name)).fetchall())
