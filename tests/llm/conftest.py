"""Shared fixtures for the corpus directories."""

import pytest

from tests.llm.corpus import awkward_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("awkward-corpus"), **awkward_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def corpus_dir(request, sample_dir, awkward_corpus_dir) -> str:
    """Parametrize over the 1,000-document sample corpus and the edge-case corpus."""
    return sample_dir("sf0.01") if request.param == "sample" else awkward_corpus_dir
