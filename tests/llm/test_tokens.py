import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pledgelens.llm import tokens
from pledgelens.llm.queries import tokenizer_path
from tests.llm.corpora import prose

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\xa0 ᠎    　́'sΣİé1.!日😀a",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, end_id: int
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def encode_texts(encoder: tokens.Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request) -> tuple[Tokenizer, tokens.Encoder]:
    tokenizer = load_reference_tokenizer(request.param)
    return tokenizer, tokens.Encoder(tokenizer.to_str(), 7, np.dtype("<u2"))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both, texts):
    tokenizer, encoder = both
    assert encoder.by_word
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text, 7) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 3000)
    tokenizer, encoder = both
    rng = random.Random(1)
    for text in [prose(rng, 60) for _ in range(5)]:
        assert encode_texts(encoder, [text]) == [
            reference_token_ids(tokenizer, text, 7)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(load_reference_tokenizer("byte_bpe_50k.json").to_str())
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    encoder = tokens.Encoder(json.dumps(config), 0, np.dtype("<u4"))
    text = "one two\nthree"
    assert encode_texts(encoder, [text, None]) == [
        reference_token_ids(Tokenizer.from_str(json.dumps(config)), text, 0),
        [0],
    ]
