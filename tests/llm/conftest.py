import pytest
from tokenizers import Tokenizer

from cvelake.llm.encoding import get_tokenizer_path
from cvelake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="package")
def spark(spark):
    """Create a session with few partitions and small Arrow batches, so that small tables span multiple batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    return session


@pytest.fixture(scope="package")
def byte_ids():
    """Return a reference encoder that gets the token IDs of a whole text directly from the `tokenizers` library."""
    return _load_encoder(BYTE_TOKENIZER)


@pytest.fixture(scope="package")
def word_ids():
    return _load_encoder(WORD_TOKENIZER)


def _load_encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
