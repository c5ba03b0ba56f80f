import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
)


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that creates a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table(
        [make_document(*item) for item in enumerate(texts)], DOCUMENTS_SCHEMA
    )


@pytest.fixture(scope="session")
def odd_docs(table):
    """Return edge-case documents with extra columns that collide with internal operator columns."""
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return table(make_edge_case_documents(), DOCUMENTS_SCHEMA).withColumns(
        extra_columns
    )


@pytest.fixture(scope="session")
def no_docs(table):
    return table([], DOCUMENTS_SCHEMA)
