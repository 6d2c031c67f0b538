"""Fixtures for the corpus operators."""

import pytest

from docketry.llm.tables import SCHEMAS
from docketry.session import create_small_dataframe
from tests.llm.odd_documents import CLASHING_NAMES, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def odd(spark):
    """Return the edge-case documents with extra columns that collide with operator output and intermediate columns."""
    docs_df = create_small_dataframe(spark, EDGE_CASE_DOCUMENTS, SCHEMAS["documents"])
    return docs_df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_small_dataframe(spark, [], SCHEMAS["documents"])
