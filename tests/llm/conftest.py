import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    """Paths of the vocabulary files by name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with columns that take no part."""
    def build(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, score double, tokens string, kept int"
        return spark.createDataFrame([(i, t, None, "s", None, 9.0, "x", 7) for i, t in rows], schema)
    return build
