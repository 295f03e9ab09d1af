import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    from fleetsync.llm.bpe import read_ranks
    from fleetsync.llm.queries import vocabulary_file

    return read_ranks(vocabulary_file(os.environ["TOKENIZER_DIR"]))
