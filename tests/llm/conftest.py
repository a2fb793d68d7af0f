import pytest

from tests.llm.corpus import make_edge_case_documents, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus(sample, tmp_path_factory) -> str:
    """Write a corpus of the 1,000 sample documents plus the edge-case documents and return its path."""
    tables = {
        name: read_rows(sample, name) for name in ("documents", "benchmark", "pages")
    }
    tables["documents"] += make_edge_case_documents()
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
