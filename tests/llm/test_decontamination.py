import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from raincheck.llm import queries
from raincheck.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from raincheck.llm.structures.alignment import align, align_all
from raincheck.operators.frames import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_rows


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def test_query_flags_exactly_the_contaminated_documents(
    spark, medium_data, corpus_rows
):
    def extract_13grams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *map(
            extract_13grams,
            pq.read_table(f"{medium_data}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_13grams(text)))
        for doc_id, text in corpus_rows
    ]
    assert any(flag for _, flag in expected)
    assert (
        collect_rows(
            queries.benchmark_leaks(spark, medium_data), "doc_id", "contaminated"
        )
        == expected
    )


def test_detects_and_scores_edited_copies(spark):
    item = generate_text("item", 40).split()
    # The edits are synthetic.
    copies = {
        1: item,
        2: [f"“{word.upper()}”," for word in item],
        3: [
            word if position % 4 else "changed" for position, word in enumerate(item, 2)
        ],
        4: item[:10] + ["two", "more"] + item[10:25] + item[28:],
        5: item[5:18],
        6: item[5:17],
        7: item[::-1],
    }
    rows = [
        (
            doc_id,
            " ".join([generate_text(doc_id, 500), *words, generate_text(-doc_id, 9)]),
        )
        for doc_id, words in copies.items()
    ]
    leaks_df = find_leaks(
        documents(spark, rows), make_benchmark_df(spark, [(9, " ".join(item))])
    )
    assert collect_rows(leaks_df, "doc_id", "item_id", "score", "start", "stop") == [
        (1, 9, 80, 500, 540),
        (2, 9, 80, 500, 540),
        (3, 9, 50, 500, 540),
        (4, 9, 69, 500, 539),
        (5, 9, 26, 500, 513),
    ]


def test_intact_trigrams_seed_a_match_regardless_of_word_frequency(spark):
    item = generate_text("item", 24).split()
    # Synthetic edits, plus synthetic documents that make every word frequent.
    edited = " ".join(
        word if position % 4 else "changed" for position, word in enumerate(item, 1)
    )
    rows = [(0, edited), *((n, f"{word} " * 1000) for n, word in enumerate(item, 1))]
    leaks_df = find_leaks(
        documents(spark, rows), make_benchmark_df(spark, [(9, " ".join(item))])
    )
    assert collect_rows(leaks_df, "doc_id", "item_id", "score", "start", "stop") == [
        (0, 9, 31, 0, 23)
    ]


def test_batch_alignment_matches_pairwise_alignment_for_mixed_lengths():
    rng = np.random.default_rng(0)
    items, passages = (
        [rng.integers(4, size=n) for n in rng.integers(max_len, size=600)]
        for max_len in (40, 300)
    )
    assert list(map(tuple, align_all(items, passages))) == list(
        map(align, items, passages)
    )


def test_detects_copies_in_cjk_text_and_across_unicode_punctuation(spark):
    def generate_cjk_text(seed, length):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5A00), k=length))
        )

    # All of these texts are synthetic.
    cjk_item = generate_cjk_text("item", 40)
    spaced_item = generate_text("item", 20)
    copies = {
        1: cjk_item,
        2: f"{cjk_item[:9]}，{cjk_item[9:20]}鼎{cjk_item[21:]}。",
        3: cjk_item[::-1],
        4: " " + spaced_item.replace(" ", "🙂", 10).replace(" ", "、"),
    }
    rows = [
        (
            doc_id,
            generate_cjk_text(doc_id, 300) + text + generate_cjk_text(doc_id + 9, 30),
        )
        for doc_id, text in copies.items()
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        make_benchmark_df(spark, [(8, cjk_item), (9, spaced_item)]),
    )
    assert collect_rows(leaks_df, "doc_id", "item_id", "score", "start") == [
        (1, 8, 80, 300),
        (2, 8, 77, 300),
        (4, 9, 40, 300),
    ]


def make_templated_contamination(spark, num_template_words):
    """Find leaks of 30 items sharing a prefix. A third of the documents contain item 7, the rest only the prefix."""
    template = generate_text("template", num_template_words)
    items = [
        (item_id, f"{template} {generate_text(f'item {item_id}', 20)}")
        for item_id in range(30)
    ]
    rows = [
        (n, f"{generate_text(n, 9)} {items[7][1] if n % 3 == 0 else template}")
        for n in range(600)
    ]
    return find_leaks(documents(spark, rows), make_benchmark_df(spark, items))


def test_detects_frequent_item_but_ignores_short_template(spark, as_if_large):
    assert collect_rows(
        make_templated_contamination(spark, 12), "doc_id", "item_id"
    ) == [(n, 7) for n in range(0, 600, 3)]


def test_long_template_matches_every_item_containing_it(spark, as_if_large):
    expected = [
        (n, item_id, 68 if (n % 3, item_id) == (0, 7) else 28)
        for n in range(600)
        for item_id in range(30)
    ]
    assert (
        collect_rows(
            make_templated_contamination(spark, 14), "doc_id", "item_id", "score"
        )
        == expected
    )


@pytest.mark.parametrize("questions", [17, 100])
def test_detects_shared_passage_regardless_of_item_count(spark, questions):
    passage = generate_text("reading", 200)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (n, f"{passage} {generate_text(f'question {n}', 15)}")
            for n in range(questions)
        ],
    )
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(1, 50)} {passage} {generate_text(-1, 50)}"),
            (2, generate_text(2, 300)),
        ],
    )
    assert collect_rows(flag_contaminated(docs_df, benchmark_df)) == [
        (1, True, questions, 0, 200 / 215),
        (2, False, 0, None, 0.0),
    ]
    assert collect_rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [(2,)]


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs):
    last_line = generate_text(4099, 12)
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (5, last_line),
        (4, last_line),
        (None, generate_text(6, 30)),
    ]
    flagged_df = flag_contaminated(odd_docs, make_benchmark_df(spark, items))
    assert flagged_df.count() == len(EDGE_CASE_ROWS)
    assert collect_rows(flagged_df.filter("contaminated"), "doc_id", "item_id") == [
        (6, None),
        (6, None),
        (9, 4),
    ]
    clean_df = drop_contaminated(odd_docs, make_benchmark_df(spark, items))
    assert (clean_df.columns, clean_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS) - 3,
    )


def test_handles_empty_tables(spark):
    assert (
        collect_rows(
            find_leaks(
                documents(spark, []),
                make_benchmark_df(spark, [(1, generate_text(1, 20))]),
            )
        )
        == []
    )
    flagged_df = flag_contaminated(
        documents(spark, [(1, generate_text(1, 20))]), make_benchmark_df(spark, [])
    )
    assert collect_rows(flagged_df) == [(1, False, 0, None, 0.0)]
