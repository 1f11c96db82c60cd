"""Test documents and helpers. All text is synthetic."""

import hashlib
import random

import duckdb
from pyspark.sql.functions import lit

from raincheck.operators.frames import create_local_dataframe
from tests.support import assert_same_rows, collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """node row place lines kept keep text_hash spans tags block key position piece range document seed item
    item_id quality toxic content metadata fingerprint component_id ids _row _piece _sketches a.b""".split()


def generate_text(seed, num_words):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


_SHARED_TEXT = generate_text("shared", 60)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (
        5,
        "ÉCOLE İstanbul ΣΊΣΥΦΟΣ 東京 🙂 nul\x00byte no\u00a0break \u2003 \x1c <|endoftext|> it's 2024",
    ),
    (6, f"{generate_text(6, 30)}\n{_SHARED_TEXT}\n"),
    (6, f"{generate_text(6, 30)}\n{_SHARED_TEXT}\n"),
    (7, f"{_SHARED_TEXT}\r\n\n{generate_text(7, 20)}"),
    (7, f"{generate_text(77, 20)}\n  {_SHARED_TEXT.upper()}"),
    (None, _SHARED_TEXT),
    (-(2**63), f"{generate_text(8, 10)}\n{_SHARED_TEXT}"),
    (2**63 - 1, f"{_SHARED_TEXT}\n{_SHARED_TEXT}"),
    (9, "\n".join(generate_text(line_no, 12) for line_no in range(100, 4100))),
    (10, "a" * 70_000),
    (11, "ab " * 5_000 + "a" * 300),
]


def documents(spark, rows, partitions=3):
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(spark, rows):
    return documents(spark, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_matches_corpus_sql(df, data_dir, query, tolerance=1e-9):
    """Assert that ``df`` matches a DuckDB query over the corpus tables, comparing only the query's columns."""
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    expected = connection.sql(query)
    assert_same_rows(
        collect_rows(df, *expected.columns), expected.fetchall(), tolerance
    )
