import string

import pytest
import xxhash
from pyspark.sql.functions import col

from raincheck.llm.fingerprints import compare_versions, subtract_fingerprints
from raincheck.operators.frames import create_local_dataframe
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents
from tests.support import get_physical_plan


def reference_paragraph_hashes(text):
    paragraphs = {
        line.strip(string.whitespace) for line in (text or "").split("\n")
    } - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), "big", signed=True)
        for line in paragraphs
    }


def numbered(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


PAIRS = [
    (None, ""),
    (None, "one"),
    ("one\n\n  two\r\none", "two\none"),
    (numbered(range(9)), numbered(range(3, 12))),
    (numbered(range(9)), numbered(range(3, 12))),
    (numbered(range(5000)), numbered([*range(2, 5000), -1])),
    (numbered(range(700)), numbered(range(600, 1500))),
    *(
        (numbered(range(size)), numbered(range(size // 2, 2 * size)))
        for size in range(1, 40)
    ),
]


@pytest.fixture(scope="module")
def compared(spark):
    result_df = compare_versions(
        create_local_dataframe(spark, PAIRS, "text string, new string"), ["new"]
    )
    return result_df.withColumn(
        "stored", subtract_fingerprints(col("fingerprint"), col("new_fingerprint"))
    ).collect()


def test_peeling_recovers_exactly_the_differing_paragraphs(compared):
    assert len(compared) == len(PAIRS)
    for row in compared:
        old = reference_paragraph_hashes(row.text)
        new = reference_paragraph_hashes(row.new)
        assert (row.new_difference.removed, row.new_difference.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.new_difference.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == row.new_fingerprint) == (old == new)


def test_sketch_size_scales_with_difference_not_text_length(compared):
    assert compared[5].new_difference.cells == 48
    assert compared[6].new_difference.cells == 3072


def test_stored_fingerprints_recover_difference_unless_retry_is_needed(compared):
    for row in compared:
        expected = row.new_difference[:2] if row.new_difference.cells == 48 else None
        assert row.stored == expected


def test_fingerprints_edge_case_rows_and_preserves_columns(odd_docs):
    result_df = compare_versions(odd_docs)
    assert sorted(result_df.columns) == sorted(["doc_id", "text", *CONFLICTING_COLUMNS])
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in rows if row.fingerprint == "16/"} == {1, 2, 3}


def test_handles_empty_input_and_avoids_shuffles_and_python_udfs(spark):
    assert compare_versions(documents(spark, [])).collect() == []
    plan = get_physical_plan(
        compare_versions(spark.range(3).select(col("id").cast("string").alias("text")))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
