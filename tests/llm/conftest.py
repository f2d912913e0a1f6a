"""Shared tokenizer and sample corpus fixtures for the LLM tests."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tollbook.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizers library directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
