import os

import pytest
import tokenizers

from relist.llm.queries import TOKENIZER_FILE, load_default_tokenizer
from relist.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="session")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="session", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def family(request):
    """Return our tokenizer and the `tokenizers` reference for each tokenizer family."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)
