"""Shared data directory fixtures for the corpus tests."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [
        (0, 0, 0),
        (3, None, 1),
        (5, 1, 0),
        (5, 0, None),
        (8, 1, 0),
        (None, 1, 1),
        (99, 0, 1),
    ]
    rows = [dict(zip(corpora.LABELS_SCHEMA.names, label)) for label in labels]
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), corpora.make_edge_case_rows(), rows
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
