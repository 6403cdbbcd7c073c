import os

import pytest

from wattloom.llm.tokenization import Encoder


@pytest.fixture(scope="session")
def larger_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def encoder():
    return Encoder()
