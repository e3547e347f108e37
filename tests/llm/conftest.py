import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillscope.llm.queries import BYTE_MODEL, PIECE_MODEL
from tillscope.llm.tokenizer_file import TokenizerFile
from tillscope.operators import joins


@pytest.fixture(scope="session")
def piece_file():
    return TokenizerFile.read(PIECE_MODEL)


@pytest.fixture(scope="session")
def piece_library(piece_file):
    return SentencePieceProcessor(model_proto=piece_file.content)


@pytest.fixture(scope="session")
def byte_file():
    return TokenizerFile.read(BYTE_MODEL)


@pytest.fixture(scope="session")
def byte_library(byte_file):
    return Tokenizer.from_buffer(byte_file.content)


@pytest.fixture
def without_broadcasts(settings):
    """Disable broadcast joins and force the join strategy used for large, skewed tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.shuffle.partitions", 3)
    settings(joins.BROADCAST_BYTES_SETTING, 0)
    settings(joins.ROWS_PER_TASK_SETTING, 3)
