import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, chunk int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and long texts, copies and clashing column names."""
    base = "the quick brown fox jumps over the lazy dog while nine wise men watch it run along the old river bank"
    texts = [base, base.replace(" ", "\n"), base.upper(), None, "", "   ", "!!! 123 ???", "word", "Word",
             " ".join(f"w{i}" for i in range(9000)), base + " again", "é à ü ß", base]
    rows = [(i, t, "en" if i % 3 else None, None if i == 4 else f"s{i % 3}", None, "k", "z", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
