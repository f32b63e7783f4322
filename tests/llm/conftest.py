import os

import pytest


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Path to a dataset of 10,000 documents, with enough labels to evaluate a classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
