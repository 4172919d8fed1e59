import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows
from trayline.llm.frames import resolve_tokenizer_path
from trayline.llm.pieces import load_piece_model
from trayline.llm.queries import PIECE_MODEL_FILE


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, edge_case_rows(), clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def piece_model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
