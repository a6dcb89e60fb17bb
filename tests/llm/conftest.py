from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tillwatch.llm.queries import END_ID, WORD_VOCABULARY
from tillwatch.llm.tokens import TextEncoder, get_vocabulary_path


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def encoder(spark):
    return TextEncoder(spark, get_vocabulary_path(WORD_VOCABULARY), END_ID)


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that runs ``tokenizers`` directly on the full text and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path(WORD_VOCABULARY))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
