import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a small documents table from (doc_id, text) pairs and more columns."""
    def build(rows, **more):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        full = [(i, t, "en", more.get("source", "made"), len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, schema)
    return build
