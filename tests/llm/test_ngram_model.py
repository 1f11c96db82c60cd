import math
import random
from collections import Counter

import pytest

from raincheck.llm import queries, sql
from raincheck.llm.ngram_model import NgramModel, score_documents, train_ngram_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def reference_scores(training_rows, rows, order=3, discount=0.75):
    """Score rows in pure Python using interpolated absolute discounting, with weights quantized to 1/8 bit."""

    def tokenize(text):
        return (b"", *(text or "").encode().lower().split(), b"")

    def quantize(weight):
        return 2 ** (round(math.log2(weight) * 8) / 8) if weight > 0 else 0

    def get_ngrams_ending_at(tokens, position):
        return [
            tokens[position - size : position + 1]
            for size in range(min(order, position + 1))
        ]

    sequences = [tokenize(text) for _, text in training_rows]
    counts = Counter(
        ngram
        for tokens in sequences
        for position in range(1, len(tokens))
        for ngram in get_ngrams_ending_at(tokens, position)
    )
    context_counts = Counter()
    successor_counts = Counter()
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
        successor_counts[ngram[:-1]] += 1
    for doc_id, text in rows:
        tokens, num_in_vocab, base_score, score = tokenize(text), 0, 0.0, 0.0
        for position in range(1, len(tokens)):
            unigram, *higher_order_ngrams = get_ngrams_ending_at(tokens, position)
            probability = (counts[unigram] + 1) / (
                context_counts[()] + successor_counts[()] + 1
            )
            num_in_vocab = num_in_vocab + (unigram in counts)
            base_score = base_score + math.log10(probability)
            for ngram in higher_order_ngrams:
                if context_count := context_counts[ngram[:-1]]:
                    backoff = quantize(
                        discount * successor_counts[ngram[:-1]] / context_count
                    )
                    probability = (
                        quantize((counts[ngram] - discount) / context_count)
                        + backoff * probability
                    )
            score += math.log10(probability)
        yield doc_id, len(tokens) - 1, num_in_vocab, base_score, score


def generate_markov_text(seed, num_steps=40):
    """Generate Markov-chain text with skewed unigram and bigram frequencies and a likely successor for each word."""
    rng, state, result = random.Random(seed), 0, []
    for _ in range(num_steps):
        state = (
            (state * 7 + 1) % 50 if rng.random() < 0.7 else int(rng.paretovariate(0.5))
        )
        result.append("of the same" if state % 3 == 1 else f"w{state}")
    return " ".join(result)


def test_query_matches_sql(spark, medium_data):
    assert_matches_corpus_sql(
        queries.language_model_scores(spark, medium_data),
        medium_data,
        sql.UNIGRAM_SCORES,
    )


@pytest.mark.parametrize(
    "order, shard_tokens", [(3, 800_000), (3, 600), (2, 600), (4, 400)]
)
def test_scores_match_reference_regardless_of_trie_sharding(
    spark, tmp_path, as_if_large, order, shard_tokens
):
    rows = [(n, generate_markov_text(n)) for n in range(150)]
    train_ngram_model(
        documents(spark, rows[:120]),
        str(tmp_path / "a model"),
        order,
        shard_tokens=shard_tokens,
    )
    scores_df = score_documents(
        documents(spark, rows), NgramModel.open(spark, str(tmp_path / "a model"))
    )
    assert_same_rows(collect_rows(scores_df), reference_scores(rows[:120], rows, order))


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, tmp_path):
    model = train_ngram_model(
        documents(spark, [(n, generate_markov_text(n)) for n in range(200)]),
        str(tmp_path),
    )
    words = generate_markov_text("held out", 300).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scores_df = score_documents(documents(spark, rows), model)
    (_, base_score, original_score), (_, _, shuffled_score) = collect_rows(
        scores_df, "doc_id", "base_score", "score"
    )
    assert original_score > base_score > shuffled_score


def test_edge_case_rows_match_reference(odd_docs, tmp_path):
    model = train_ngram_model(odd_docs.filter("doc_id > 6"), str(tmp_path))
    training_rows = [row for row in EDGE_CASE_ROWS if (row[0] or 0) > 6]
    assert_same_rows(
        collect_rows(score_documents(odd_docs, model)),
        reference_scores(training_rows, EDGE_CASE_ROWS),
    )


def test_handles_empty_training_and_scoring_input(spark, tmp_path):
    model = train_ngram_model(documents(spark, []), str(tmp_path))
    assert collect_rows(score_documents(documents(spark, []), model)) == []
    assert collect_rows(
        score_documents(documents(spark, [(1, generate_text(1, 4))]), model)
    ) == [(1, 5, 0, 0.0, 0.0)]
