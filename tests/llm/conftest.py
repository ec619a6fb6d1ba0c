"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest
import tokenizers

from macadam.llm.jobs import TOKENIZER_FILE, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def labelled_dir() -> str:
    """Return the path to a sample dataset with enough labels to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
