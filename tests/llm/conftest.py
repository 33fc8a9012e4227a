"""Fixtures for the reference tokenizer."""

import pytest
from tokenizers import Tokenizer

from starloom.llm.queries import BYTE_BPE_FILE
from starloom.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return resolve_tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def ids_of(bpe_path):
    """Return a function that encodes text to reference token ids and appends the separator."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
