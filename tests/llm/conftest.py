import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(test_data):
    """Return the path to the sample dataset with 1,000 documents."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus):
    return pq.read_table(f"{corpus}/documents.parquet").to_pylist()
