import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from raincheck.llm import byte_bpe, queries
from raincheck.operators.frames import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sha256
from tests.support import sort_rows, collect_rows

EDGE_CASE_FRAGMENTS = ["the", "re", "ing", "'", "s", "ll", *" \n\t\x1c\x85\xa0　.,7éÀ"]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "東京", "🙂"])
    | st.characters(max_codepoint=0x58F)
).map("".join)


@pytest.fixture(scope="module")
def ranks_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def ranks(ranks_file):
    return byte_bpe.parse_ranks(Path(ranks_file).read_bytes())


@pytest.fixture(scope="module")
def by_merging(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.PrefixCodec(ranks)


@settings(deadline=None, database=None, max_examples=500)
@given(texts=st.lists(TEXTS, max_size=4))
def test_prefix_codec_matches_tiktoken(codec, by_merging, texts):
    ids, offsets = codec.texts.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(by_merging, texts))


@settings(deadline=None, database=None, max_examples=500)
@given(before=TEXTS, old=TEXTS, new=TEXTS, after=TEXTS)
def test_splice_matches_reencoding_edited_text(
    codec, by_merging, before, old, new, after
):
    edited_ids = codec.splice(
        by_merging(before + old + after), len(before), len(before + old), new.encode()
    )
    assert edited_ids == by_merging(before + new + after)


def test_append_preserves_existing_prefix_table(codec):
    prefix_table = codec.last_tokens("internatio")
    full_table = codec.last_tokens("internationalisation")
    assert full_table[: len(prefix_table)] == prefix_table
    assert codec.last_tokens("internationalisation", prefix_table) == full_table


def test_query_matches_tiktoken(spark, medium_data, corpus_rows, by_merging):
    encoded = ((doc_id, text, by_merging(text)) for doc_id, text in corpus_rows)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert collect_rows(queries.byte_bpe_round_trip(spark, medium_data)) == expected


def test_edge_case_rows_round_trip(odd_docs, ranks_file, by_merging):
    encoded_df = byte_bpe.encode_documents(odd_docs, ranks_file)
    assert collect_rows(encoded_df) == sort_rows(
        (doc_id, by_merging(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    decoded_df = byte_bpe.decode_documents(encoded_df, ranks_file)
    assert collect_rows(decoded_df) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_apply_edits_handles_replacements_appends_and_nulls(
    spark, ranks_file, by_merging
):
    ids = by_merging("déjà vu all over")
    edits = [
        (1, ids, 5, 7, "lu"),
        (2, ids, None, None, "flow"),
        (3, ids, 0, 5, None),
        (4, None, None, None, "new"),
    ]
    edits = create_local_dataframe(
        spark,
        edits,
        "doc_id long, ids array<int>, start int, stop int, replacement string",
    )
    expected_texts = ["déjà lu all over", "déjà vu all overflow", "vu all over", "new"]
    assert collect_rows(byte_bpe.apply_edits(edits, ranks_file)) == list(
        enumerate(map(by_merging, expected_texts), 1)
    )


def test_handles_empty_input_and_rejects_unknown_token_ids(spark, ranks_file, codec):
    assert (
        collect_rows(byte_bpe.encode_documents(documents(spark, []), ranks_file)) == []
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[10**6]], pa.list_(pa.int32())))
