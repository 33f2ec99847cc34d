import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    vocab_dir = os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        pytest.fail("set TOKENIZER_DIR to the folder of the public vocabularies", False)
    return Path(vocab_dir)
