import os

import pytest
from tokenizers import Tokenizer

from reelwright.llm.vocabulary import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def library():
    """Reference tokenizer from the ``tokenizers`` library, loaded with the default vocabulary."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return os.path.join(data_root, "sf0.01")
