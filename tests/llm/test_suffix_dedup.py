import random
import re

import pytest

from raincheck.llm import queries, suffix_dedup
from raincheck.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sha256
from tests.support import sort_rows, collect_rows


def reference_suffix_dedup(rows, length=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], deduplicated


def run_suffix_dedup(docs_df, **options):
    rows = remove_repeated_substrings(docs_df, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def test_query_matches_brute_force_reference(spark, medium_data, corpus_rows):
    expected = [
        (d, n, n - len(deduplicated), len(spans), sha256(deduplicated))
        for d, n, spans, deduplicated in reference_suffix_dedup(corpus_rows)
    ]
    assert collect_rows(queries.substring_removals(spark, medium_data)) == sort_rows(
        expected
    )


def test_removes_50_byte_matches_but_not_shorter_or_boundary_spanning_matches(spark):
    text = generate_text(1, 60).replace("é", "e")
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, f"<{text[:50]}>"),
        (4, f"<{text[:49]}!"),
        (5, text[70:130]),
    ]
    spans = [row[2] for row in run_suffix_dedup(documents(spark, rows, partitions=1))]
    # Document 4 shares only 49 bytes with document 1, but 50 with the original text of document 3.
    assert spans == [[], [], [(1, 51)], [(0, 50)], []]


def test_edge_case_rows_match_reference(odd_docs):
    assert run_suffix_dedup(odd_docs) == sort_rows(
        reference_suffix_dedup(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize(
    "length, range_size, splitters", [(50, 64, 1000), (17, 300, 3), (255, 40, 10)]
)
def test_deduplicates_skewed_and_periodic_text_across_many_ranges(
    spark, as_if_large, monkeypatch, length, range_size, splitters
):
    monkeypatch.setattr(suffix_dedup, "_MAX_SPLITTERS", splitters)
    rng = random.Random(length)
    frequent_passage = generate_text("hot", length // 3)
    periodic_texts = ["ab" * length, "\0" * (length + 9), "é" * length]
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        random_bits = "".join(rng.choices("01", k=60))
        periodic_suffix = rng.choice(periodic_texts)[rng.randrange(20) :]
        parts = [
            generate_text(doc_id, 3),
            frequent_passage[rng.randrange(9) :],
            random_bits,
            periodic_suffix,
        ]
        rows.append((doc_id, "".join(rng.sample(parts, 3))))
    result = run_suffix_dedup(
        documents(spark, rows, partitions=5), length=length, range_size=range_size
    )
    assert result == sort_rows(reference_suffix_dedup(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, generate_text(2, 50))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert run_suffix_dedup(documents(spark, rows)) == sort_rows(
        reference_suffix_dedup(rows)
    )
