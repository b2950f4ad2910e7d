"""Fixtures for building small test corpora."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from flatsift.sources.inline import create_inline_table


@pytest.fixture(scope="session")
def documents_of(spark) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a function that builds a multi-partition DataFrame from texts, with `doc_id` starting at 0."""
    return lambda texts: create_inline_table(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)
