import pytest

from tests.llm.corpora import make_edge_case_documents, generate_prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    benchmark = [
        (1, generate_prose("one", 30, "de")),
        (1, generate_prose("one", 30, "de")),
        (2, None),
        (3, ""),
        (None, "again " * 9),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_documents(), benchmark
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Return a data directory, parametrized over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
