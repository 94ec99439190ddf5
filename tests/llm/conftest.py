"""Shared fixtures for the corpus operator tests."""

import pytest

from tabclass.operators import joins
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_documents
from tests.support import session_settings


@pytest.fixture(scope="session")
def odd_docs(table):
    return table(DOCS_SCHEMA, make_edge_case_documents())


@pytest.fixture(scope="session")
def no_docs(table):
    return table(DOCS_SCHEMA, [])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with the shuffle joins used for large tables."""
    spark_conf = {}
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "size_in_bytes", lambda df: 2**60)
        spark_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, spark_conf):
        yield
