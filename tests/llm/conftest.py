import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder of the vocabulary files")
    return folder


# Invented texts: null, empty, blank, repeated, very long, other scripts, marks and special strings.
ODD_TEXTS = [
    None, "", " \n ", "one", "one", "The cat sat on the mat, and the cat sat.\nThen it left.",
    "The cat sat on the mat, and the cat sat.\nThen it left.", "a  b \n\n c\t\td\x1ce  ", "日本語のテキスト é́",
    "<|endoftext|> hi <s>there</s>", "word " * 30_000, "x" * 5_000, "Σ ΑΣ İ it's, ok. 's ,.", "👩‍👩‍👧 ok\r\n",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with the odd texts, a null id, a repeated id and columns named like results."""
    rows = [(n, text, "a", n) for n, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None), (3, "one", "b", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, start int")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
