import pytest

from rollbook.llm.vocabulary import PIECE_MODEL, Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(resolve_tokenizer_path(PIECE_MODEL))
