import os

import pytest
from tokenizers import Tokenizer

from muster.llm.merges import DEFAULT_TOKENIZER_FILE, MergeList
from tests.llm.corpus import EDGE_CASE_TEXTS, write_documents
from tests.support import read_input


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return read_input(sample_dir, "documents").to_pylist()


@pytest.fixture(scope="session")
def corpus(sample_documents, tmp_path_factory):
    """A data directory with the sample and edge-case documents, paired with their texts in ``doc_id`` order."""
    texts = [row["text"] for row in sample_documents] + EDGE_CASE_TEXTS
    languages = [row["lang"] for row in sample_documents] + [None] * len(
        EDGE_CASE_TEXTS
    )
    return write_documents(tmp_path_factory.mktemp("corpus"), texts, languages), texts


@pytest.fixture(scope="session")
def merges():
    return MergeList.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
