from collections.abc import Callable
from functools import cache

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linkwright.llm.pieces import tokenizer_file
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows


@pytest.fixture
def odd_docs(frame: Callable[..., DataFrame]) -> DataFrame:
    return frame(DOCS_SCHEMA, *make_edge_case_rows()).repartition(3)


@pytest.fixture(scope="session")
def library() -> Callable[[str], Tokenizer]:
    """Return a cached loader for reference tokenizers from the `tokenizers` library."""
    return cache(lambda name: Tokenizer.from_file(str(tokenizer_file(name))))
