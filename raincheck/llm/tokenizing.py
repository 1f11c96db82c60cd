"""Batch text tokenization with the ``tokenizers`` library."""

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from raincheck.llm.arrays import flatten
from raincheck.llm.words import CachedEncoder

# Configuration of lowercasing BPE tokenizers with an end-of-word suffix, which encode each word independently.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>")
_PLAIN_WORD_PATTERN = re.compile(r"[ \n]*([A-Za-zÀ-ÖØ-öø-ÿ]+)")
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


@lru_cache(maxsize=1)
def text_encoder(
    definition: bytes,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return an encoder from UTF-8 texts to token ids and offsets, without special tokens, padding or truncation.

    If the tokenizer is known to encode words independently, each distinct word is tokenized once and cached
    per worker process. Other tokenizers encode whole texts.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(word: str) -> list[int]:
        """Encode a word. Plain words only need lowercasing, so they skip costly normalization and pre-tokenization."""
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return encode(word)
        return [
            token.id
            for token in tokenize(
                match[1]
                .lower()
                .encode()
                .decode("latin-1")
                .translate(_BYTE_TO_CODEPOINT)
            )
        ]

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [encode(text.decode(errors="replace")) for text in texts.to_pylist()]
        return flatten(pa.array(ids, pa.list_(pa.int32())))

    return (
        CachedEncoder(encode_word).encode
        if _supports_wordwise_encoding(json.loads(definition))
        else encode_texts
    )


def _supports_wordwise_encoding(definition: dict) -> bool:
    added_tokens = definition.get("added_tokens", [])
    only_special_tokens = all(
        _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"]) and not token["single_word"]
        for token in added_tokens
    )
    return only_special_tokens and all(
        definition.get(key) == expected
        for key, expected in _WORDWISE_TOKENIZER_CONFIG.items()
    )
