"""Shared fixtures, including edge-case inputs that every corpus operator must handle."""

import pytest
import tiktoken
from pyspark.sql.functions import lit

from sluiceway.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_ROWS, SCHEMA
from tests.support.frames import create_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` plus columns whose names collide with output and helper columns."""
    extra_cols = (lit("extra").alias(name) for name in CLASHING_NAMES)
    return create_df(spark, EDGE_CASE_ROWS, SCHEMA).select("*", *extra_cols).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, [], SCHEMA)


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()


@pytest.fixture(scope="session")
def tiktoken_ids(ranks):
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
