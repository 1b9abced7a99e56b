import os

import pytest
from tokenizers import Tokenizer

from earshot.llm.tokenizing import DEFAULT_VOCABULARY, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls ``tokenizers`` directly and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
