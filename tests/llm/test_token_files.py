import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from raincheck.errors import MissingInput, RaincheckError
from raincheck.llm import queries
from raincheck.llm.token_files import read_token_files, write_token_files
from raincheck.llm.tokenizing import text_encoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, collect_rows

EDGE_CASE_FRAGMENTS = ["The", "'s", "<|endoftext|>", *"' \n\x0b\x1c\xa0\xad.,7́Σİ"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.characters(min_codepoint=0xBF, max_codepoint=0x100)
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.WORD_BPE_TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@pytest.fixture(
    scope="module", params=[queries.WORD_BPE_TOKENIZER, "byte_bpe_50k.json"]
)
def encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_bytes()
    return text_encoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(deadline=None, database=None, max_examples=500)
@given(texts=st.lists(TEXTS, max_size=4))
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    encode, tokenizer = encoders
    ids, offsets = encode(pa.array([text.encode() for text in texts], pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected


def test_query_matches_reference_tokenizer(spark, medium_data, corpus_rows, plain_ids):
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in sorted(corpus_rows)]
    starts = accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert collect_rows(queries.token_file_round_trip(spark, medium_data)) == expected


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_docs, tmp_path, tokenizer_file, plain_ids, as_if_large
):
    output_dir = str(tmp_path / "token files")
    write_token_files(odd_docs, output_dir, tokenizer_file, 2, block_bytes=500)
    rows = collect_rows(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    expected = sort_rows((doc_id, plain_ids(text)) for doc_id, text in EDGE_CASE_ROWS)
    assert sort_rows(row[2:] for row in rows) == expected
    assert [row[2] for row in rows] == [doc_id for doc_id, _ in expected]
    assert [row[0] for row in rows] == list(
        accumulate((row[1] for row in rows[:-1]), initial=0)
    )


def test_range_read_skips_other_blocks_and_corruption_is_reported(
    spark, tmp_path, tokenizer_file
):
    docs_df = documents(spark, [(n, generate_text(n, 200)) for n in range(60)])
    write_token_files(docs_df, str(tmp_path), tokenizer_file, 2, block_bytes=20_000)
    all_rows = collect_rows(read_token_files(spark, str(tmp_path)))
    assert (
        collect_rows(
            read_token_files(spark, str(tmp_path), all_rows[25][1], all_rows[40][1])
        )
        == all_rows[25:40]
    )

    # Flip one bit to simulate corruption.
    token_file = min(tmp_path.glob("*.rans"))
    content = bytearray(token_file.read_bytes())
    content[2000] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(Exception, match=f"{token_file.name} has a damaged block"):
        collect_rows(read_token_files(spark, str(tmp_path)))
    assert (
        collect_rows(read_token_files(spark, str(tmp_path), all_rows[50][1]))
        == all_rows[50:]
    )


def test_accepts_empty_input_and_rejects_incomplete_or_existing_output(
    spark, tmp_path, tokenizer_file
):
    with pytest.raises(MissingInput):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, 2)
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(RaincheckError, match="not empty"):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, 2)
