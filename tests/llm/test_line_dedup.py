import string
from collections import defaultdict

from raincheck.llm import queries, sql
from raincheck.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    documents,
    generate_text,
)
from tests.support import sort_rows, collect_rows


def reference_line_dedup(rows):
    def normalize(line):
        return line.strip(string.whitespace).encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(ids := doc_ids_by_line[normalize(line)]) < 3
            or doc_id in (None, max(ids))
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def run_line_dedup(docs_df):
    return collect_rows(drop_repeated_lines(docs_df).drop("document"))


def test_query_matches_sql(spark, medium_data):
    assert_matches_corpus_sql(
        queries.line_removals(spark, medium_data), medium_data, sql.LINE_REMOVALS
    )


def test_applies_thresholds_ignores_ascii_case_and_keeps_lines_in_max_doc_id(spark):
    min_length_line = "é" + "x" * 19
    short_line = "é" * 19
    two_doc_line = "in two documents only, though often"
    rows = [
        (1, f" é{'X' * 19}\r\n{short_line}\n{two_doc_line}\n{two_doc_line}"),
        (
            2,
            f"{min_length_line}\n{short_line}\n{two_doc_line}\n{min_length_line.upper()}",
        ),
        (3, min_length_line),
        (4, f"{min_length_line}\n{short_line}\n{min_length_line}"),
    ]
    assert run_line_dedup(documents(spark, rows)) == [
        (1, 4, 1, f"{short_line}\n{two_doc_line}\n{two_doc_line}"),
        (2, 4, 1, f"{short_line}\n{two_doc_line}\n{min_length_line.upper()}"),
        (3, 1, 1, ""),
        (4, 3, 0, rows[3][1]),
    ]


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    line = "a line that every document repeats"
    rows = [
        (
            1,
            "\n".join(line if position in (63, 192) else "" for position in range(300)),
        ),
        (2, line),
        (3, line),
    ]
    bitmaps = {
        row.doc_id: row.keep
        for row in build_keep_bitmaps(documents(spark, rows)).collect()
    }
    assert bitmaps == {1: {0: 2**63 - 1, 3: -2}, 2: {0: -2}}


def test_splitting_skewed_lines_preserves_document_frequency(spark, as_if_large):
    common_line = generate_text("everywhere", 8)
    two_doc_line = generate_text("in two", 8)
    rows = [
        (
            n,
            f"{generate_text(n, 8)}\n{common_line}"
            + f"\n{two_doc_line}" * 400 * (n < 2),
        )
        for n in range(600)
    ]
    assert run_line_dedup(documents(spark, rows)) == sort_rows(
        reference_line_dedup(rows)
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs):
    assert run_line_dedup(odd_docs) == sort_rows(reference_line_dedup(EDGE_CASE_ROWS))
    assert run_line_dedup(documents(spark, [])) == []
