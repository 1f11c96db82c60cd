import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from raincheck.llm import queries
from raincheck.llm.runtime import stored
from tests.llm import test_line_dedup, test_simhash
from tests.llm.corpora import EDGE_CASE_ROWS, sha256
from tests.support import sort_rows, collect_rows


def run_stages_individually(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    return results


@pytest.fixture(scope="module")
def results(spark, medium_data):
    return run_stages_individually(
        spark, queries.read_table(spark, medium_data, "documents"), medium_data
    )


def test_each_stage_processes_full_output_of_previous_stage(results):
    raw, filtered, line_deduped, doc_deduped, decontaminated = (
        collect_rows(docs_df, "doc_id", "text") for docs_df in results[:-1]
    )
    assert 0.6 * len(raw) < len(filtered) and set(filtered) < set(raw)
    assert (
        line_deduped
        == [
            (doc_id, text)
            for doc_id, _, _, text in test_line_dedup.reference_line_dedup(filtered)
        ]
        != filtered
    )
    cluster_ids = {
        cluster_id for _, _, cluster_id in test_simhash.reference_clusters(line_deduped)
    }
    assert (
        doc_deduped
        == [row for row in line_deduped if row[0] in cluster_ids]
        != line_deduped
    )
    assert 0.9 * len(doc_deduped) < len(decontaminated) and set(decontaminated) < set(
        doc_deduped
    )
    assert collect_rows(results[-1], "doc_id", "decoded_sha256") == [
        (doc_id, sha256(text)) for doc_id, text in decontaminated
    ]


def test_filters_preserve_schema_and_keep_n_chars_consistent(results):
    for docs_df in results[1:-1]:
        assert docs_df.dtypes == results[0].dtypes
        assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_full_run_matches_individual_stages(spark, medium_data, results):
    assert collect_rows(corpus_pipeline.run(spark, medium_data)) == collect_rows(
        results[-1]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_each_filter_preserves_conflicting_columns(
    spark, odd_docs, small_data, name, stage
):
    filtered_df = stored(stage(spark, odd_docs, small_data))
    assert filtered_df.columns == odd_docs.columns
    assert {
        value
        for row in collect_rows(filtered_df.drop("doc_id", "text"))
        for value in row
    } == {"extra"}


def test_final_stage_encodes_all_edge_case_rows(spark, odd_docs, small_data):
    encoded_df = corpus_pipeline.encode_tokens(spark, odd_docs, small_data)
    assert collect_rows(encoded_df, "doc_id", "decoded_sha256") == sort_rows(
        (doc_id, sha256(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )


def test_handles_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
