"""Chunked encoding produces the same token ids as the underlying tokenizer."""

from itertools import chain
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.errors import SettingError
from starloom.llm import tokenizing
from starloom.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *" \n\t\r'.<!1aZéí×à😀\0\x1c\x85\xa0\u1680\u2003\u3000",
    "'s",
    "ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def encoder(bpe_path) -> Encoder:
    return Encoder(Path(bpe_path).read_text(encoding="utf-8"))


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    utf8_texts = [text.encode() for text in texts]
    ids, counts = encoder.encode(utf8_texts, separator=0)
    assert ids.tolist() == list(chain(*map(ids_of, texts)))
    assert counts.tolist() == [len(ids_of(text)) for text in texts]
    assert encoder.count(utf8_texts) == len(ids)


def test_encoder_handles_cache_collisions(bpe_path, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 1)
    encoder = Encoder(Path(bpe_path).read_text(encoding="utf-8"))
    for text in (
        "one two",
        " two",
        "é",
        "é\0",
        "é",
        "a" * 22,
        "a" * 23,
        "a" * 22 + "b",
        "",
    ):
        assert encoder.encode([text.encode()], 0)[0].tolist() == ids_of(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Mixed CASE,  and don't split."
    ids, _ = Encoder(Path(path).read_text(encoding="utf-8")).encode([text.encode()], 7)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert ids.tolist() == [*expected, 7]


def test_invalid_utf8_is_decoded_as_replacement_character(encoder, ids_of):
    assert encoder.encode([b"a \xff b\xc3"], 0)[0].tolist() == ids_of(
        "a \ufffd b\ufffd"
    )


def test_unset_tokenizer_dir_raises_setting_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SettingError):
        resolve_tokenizer_path("any.json")
