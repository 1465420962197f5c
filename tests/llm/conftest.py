"""Corpus fixtures shared by the operator tests."""

import os

import pytest

from tests.llm import corpora


@pytest.fixture(params=["sample", "odd", "empty"])
def rows(request):
    """Return each corpus as (doc_id, text, lang, source) rows. The "odd" corpus forces the large-input code paths."""
    if request.param == "sample":
        return corpora.read_documents(request.getfixturevalue("sample").folder)
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return corpora.EDGE_CASE_DOCUMENTS if request.param == "odd" else []


@pytest.fixture
def docs(spark, rows):
    """Return the corpus as a DataFrame with extra columns whose names collide with the operators' own columns."""
    return corpora.with_conflicting_columns(corpora.documents(spark, rows))


@pytest.fixture
def data_dir(tmp_path, rows):
    """Write the corpus to a temporary data directory and return its path."""
    return corpora.write_documents(tmp_path, rows)


@pytest.fixture(scope="session")
def larger_sample(sample):
    """Return the directory of the 1,000-document sample, which is large enough to measure accuracy."""
    return os.path.join(os.path.dirname(sample.folder), "sf0.01")
