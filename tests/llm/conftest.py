import os

import pytest

# Rows are made up for the tests. Odd texts: null, empty, blank, without spaces, repeated, other scripts.
ODD_TEXTS = [None, "", "  \n\t ", "x" * 5000, "same words here", "same words here", "ça và 日本語 \U0001f642", "a\x00b  c\n\nd "]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null id, repeated ids and columns whose names the operators use themselves."""
    rows = [(i if i != 7 else None, t, -1, "label") for i, t in enumerate(ODD_TEXTS)] + [(4, "same words here", -1, "label")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, quality string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
