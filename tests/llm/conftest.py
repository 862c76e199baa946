import pytest
import tiktoken

from carefold.llm.queries import read_table
from carefold.llm.vocabulary import Vocabulary
from tests.llm.corpora import write_documents


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes rows to a `documents` table in a new temporary directory."""
    return lambda rows, parts=3: write_documents(
        tmp_path_factory.mktemp("corpus"), rows, parts
    )


@pytest.fixture
def docs_of(spark, folder_of):
    """Return a factory for document DataFrames with extra columns to test name collisions."""
    return lambda rows, parts=3: read_table(spark, folder_of(rows, parts))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library_encode(vocabulary):
    """Return the reference `tiktoken` function for encoding a single text."""
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary
