import os

import pytest
from tokenizers import Tokenizer

from ordermill.llm import jobs


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json",
            pytrace=False,
        )
    return jobs.get_tokenizer_path()


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    """Return a function that encodes a full text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def as_if_large(configure):
    """Force large-table query plans on small inputs: multiple partitions and shuffle joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
