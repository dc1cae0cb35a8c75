import pytest
from pyspark.sql import DataFrame

from loadcast.llm.jobs import BYTE_RANKS, PIECE_MODEL, get_tokenizer_path
from loadcast.llm.sentence_pieces import PieceModel
from loadcast.llm.token_counts import ByteVocabulary
from tests.llm.texts import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def vocabulary() -> ByteVocabulary:
    return ByteVocabulary.load(get_tokenizer_path(BYTE_RANKS))
