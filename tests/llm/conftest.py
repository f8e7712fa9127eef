import pytest

from tests.conftest import data_root, mid_dir, small_dir, spark  # noqa


@pytest.fixture
def table(spark):
    """A table documents of (doc_id, text), with a further column whose name operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    return make
