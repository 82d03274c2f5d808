"""Fixtures for a corpus with edge-case rows and an empty corpus."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    edge_cases = [
        (10**6 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    items = [(900, "Two, WORDS!"), (1000, "two words"), (901, None), (902, "?!")]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        data_dir, "sf0.01", documents=edge_cases, benchmark=items, pages=[(10**6,)]
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
