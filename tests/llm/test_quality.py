import os
import random

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from raincheck.llm import queries
from raincheck.llm.quality import CoTrainingConfig, filter_by_quality, score_quality
from raincheck.llm.quality_views import Lexicon
from raincheck.operators.frames import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_rows


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int, toxic int")


def test_rejects_low_quality_and_toxic_but_keeps_clean_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    keep_by_doc_id = dict(
        collect_rows(
            score_quality(docs_df, labels_df.filter(col("doc_id") % 3 > 0)),
            "doc_id",
            "keep",
        )
    )
    held_out = [
        row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if row["doc_id"] % 3 == 0
    ]

    def get_retention_rate(predicate):
        keep_flags = [
            keep_by_doc_id[row["doc_id"]] for row in held_out if predicate(row)
        ]
        return sum(keep_flags) / len(keep_flags)

    assert get_retention_rate(lambda row: row["quality"] and not row["toxic"]) >= 0.97
    assert get_retention_rate(lambda row: not row["quality"]) <= 0.1
    assert get_retention_rate(lambda row: row["toxic"]) <= 0.2


def test_metadata_view_learns_unlabeled_source_from_content_view(spark):
    # The low-quality documents and their two sources are synthetic.
    clean_rows = [(n, generate_text(n, 60), "library") for n in range(600)]
    uppercase_rows = [
        (n, generate_text(n, 60).upper(), "old farm" if n < 700 else "new farm")
        for n in range(600, 900)
    ]
    docs_df = create_local_dataframe(
        spark, clean_rows + uppercase_rows, "doc_id long, text string, source string"
    )
    labels_df = make_labels_df(spark, [(n, int(n < 600), 0) for n in range(300, 700)])

    def get_metadata_scores(rounds):
        scores_df = score_quality(docs_df, labels_df, CoTrainingConfig(rounds=rounds))
        return [
            score for _, score in collect_rows(scores_df, "doc_id", "metadata_score")
        ]

    baseline_scores = get_metadata_scores(0)
    cotrained_scores = get_metadata_scores(1)
    assert all(0.3 < score < 0.7 for score in baseline_scores[700:])
    assert max(cotrained_scores[700:]) < 0.1
    assert min(cotrained_scores[:300]) > 0.9


def test_detects_unseen_toxic_term_variants_by_stem(spark):
    # The toxic term is synthetic. No two documents share the same variant.
    toxic_terms = {n: f" Grümpf{generate_text(-n, 1)}{n}!" for n in range(0, 600, 5)}
    docs_df = documents(
        spark,
        [
            (
                n,
                f"{generate_text(n, 60)}{toxic_terms.get(n, f' Ü{generate_text(-n, 1)}{n}!')}",
            )
            for n in range(600)
        ],
    )
    labels_df = make_labels_df(
        spark, [(n, 1, int(n in toxic_terms)) for n in range(400)]
    )
    rejected_df = score_quality(docs_df, labels_df, CoTrainingConfig(rounds=1)).filter(
        "NOT keep"
    )
    assert collect_rows(rejected_df, "doc_id") == list(zip(toxic_terms))


def test_learns_toxic_term_despite_hundreds_of_stronger_terms(spark):
    # The toxic terms are synthetic.
    common_terms = [f"x{number}" for number in range(400)]
    strong_terms = {
        n: " ".join(random.Random(n).sample(common_terms, len(common_terms)))
        for n in range(0, 600, 5)
    }
    weak_terms = dict.fromkeys(range(1, 600, 10), "grumpf")
    toxic_terms = strong_terms | weak_terms
    docs_df = documents(
        spark,
        [
            (
                n,
                f"{generate_text(n, 60)} {toxic_terms.get(n, generate_text(f'kind {n}', 1))}",
            )
            for n in range(600)
        ],
    )
    labels_df = make_labels_df(
        spark, [(n, 1, int(n in toxic_terms)) for n in range(400)]
    )
    rejected_df = score_quality(docs_df, labels_df, CoTrainingConfig(rounds=0)).filter(
        "NOT keep"
    )
    assert collect_rows(rejected_df, "doc_id") == sorted(zip(toxic_terms))


def test_lexicon_maps_all_terms_to_bounded_feature_space():
    pools = [[f"{letter}{number}" for number in range(5000)] for letter in "ab"]
    lexicon = Lexicon(["own"], pools)
    assert all(lexicon.places_in(term.encode()) for pool in pools for term in pool)
    feature_indices = [
        set(lexicon.places_in(" ".join(terms).encode())) for terms in (["own"], *pools)
    ]
    assert (feature_indices, len(lexicon)) == (
        [{0}, set(range(1, 65)), set(range(65, 129))],
        129,
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    rows = [
        (1, None, None),
        (4, 1, 0),
        (4, 0, 0),
        (6, 1, None),
        (7, 1, 7),
        (None, 0, 1),
        (99, 0, 1),
    ]
    labels_df = make_labels_df(spark, rows)
    filtered_df = filter_by_quality(odd_docs, labels_df, CoTrainingConfig(rounds=1))
    assert (filtered_df.columns, filtered_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS),
    )


def test_keeps_all_documents_without_labels_and_handles_empty_input(spark):
    config = CoTrainingConfig(rounds=1)
    empty_labels_df = make_labels_df(spark, [])
    neutral_row = (1, 0.5, 0.5, 0.5, 0.5, True)
    assert collect_rows(
        score_quality(documents(spark, [(1, "text")]), empty_labels_df, config)
    ) == [neutral_row]
    assert (
        collect_rows(score_quality(documents(spark, []), empty_labels_df, config)) == []
    )
