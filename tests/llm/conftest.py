import pytest

from tests.support.builders import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> list[str]:
    """The sample document texts, sorted by `doc_id`."""
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    return [row["text"] for row in rows]
