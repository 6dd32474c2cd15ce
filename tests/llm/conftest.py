import os

import pytest
from tokenizers import Tokenizer

from staycast.llm import queries
from staycast.llm.vocabulary import load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(queries.VOCABULARY)


@pytest.fixture(scope="session")
def plain_encoding():
    """Reference encoder that passes the full text directly to the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)
