import os

import pytest


@pytest.fixture
def tokenizer_folder():
    """For tests that encode texts."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
