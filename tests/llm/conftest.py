import os

import pytest
from tokenizers import Tokenizer

from reelstat.llm.vocabulary import DEFAULT_TOKENIZER_FILE, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
