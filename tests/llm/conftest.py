import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Documents from (id, text) pairs, with a column that clashes with names the operators use."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", -1) for i, t in rows], "doc_id long, text string, lang string, length int")
    return make
