"""Shared fixtures for the public vocabulary used in the tokenizer tests."""

import pytest
from tokenizers import Tokenizer

from joulecast.llm.tables import get_tokenizer_path
from joulecast.llm.word_encoding import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary(get_tokenizer_path())


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="session")
def library_ids(library):
    """Return a function that encodes a full text to token IDs with the ``tokenizers`` library."""
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
