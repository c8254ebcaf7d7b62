import pytest

from starcart.llm.queries import default_piece_model


@pytest.fixture(scope="session")
def corpus_dir(shop_dir):
    return shop_dir


@pytest.fixture(scope="session")
def piece_model():
    return default_piece_model()
