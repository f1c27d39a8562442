"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if any query plan uses a Python UDF, including the plans of materialised intermediate results."""
    monkeypatch.setattr(
        UserDefinedFunction,
        "__call__",
        lambda udf, *_: pytest.fail(f"{udf.func} would run in Python"),
    )
