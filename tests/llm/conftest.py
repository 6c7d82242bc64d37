import pytest
from tokenizers import Tokenizer

from feirascope.llm import jobs


@pytest.fixture(scope="session")
def word_tokenizer_file():
    return jobs.resolve_tokenizer_path(jobs.TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_tokenizer_file):
    """Return a function that encodes text to reference token IDs using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(word_tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
