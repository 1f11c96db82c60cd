"""Fixtures for the test corpus and a small edge-case corpus."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus_rows(medium_data):
    table = pq.read_table(f"{medium_data}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(spark, EDGE_CASE_ROWS)
