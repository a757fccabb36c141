"""Fragment caching must give the same token ids as encoding the full text with `tokenizers`."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import tokens
from tallyworks.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from tallyworks.llm.tokens import TextEncoder, get_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS, prose

TOKENIZER_NAMES = [PACKING_TOKENIZER, STORAGE_TOKENIZER]
WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" " * 20,
    *"aZé.,.,'s1İΣ́漢😀\x00-",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def encoder_and_library(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json, 2), Tokenizer.from_str(tokenizer_json)


def compute_reference_token_ids(name, text):
    return [
        *encoder_and_library(name)[1].encode(text or "", add_special_tokens=False).ids,
        2,
    ]


def encode_texts(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(bounds)]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text()
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert encode_texts(encoder_and_library(name)[0], texts) == [
        compute_reference_token_ids(name, t) for t in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_full_fragment_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_FRAGMENTS", 0)
    texts = [prose(1, 2_000), *filter(None, EDGE_CASE_TEXTS[:-1])]
    assert encode_texts(encoder_and_library(name)[0], texts) == [
        compute_reference_token_ids(name, t) for t in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(get_tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("One, two.").ids
    assert encode_texts(TextEncoder(json.dumps(config), 9), ["One, two."]) == [
        [*expected, 9]
    ]
