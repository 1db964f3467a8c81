"""Sample table fixtures for the corpus job tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(tables) -> dict[int, str]:
    documents = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))
