"""Model fixtures shared across test modules."""

import pytest

from returnrisk.llm import lstm
from returnrisk.llm.extraction import train_labeller


@pytest.fixture(scope="session")
def labeller() -> lstm.Weights:
    """Return a block labeller trained without any crawled pages."""
    return train_labeller([])
