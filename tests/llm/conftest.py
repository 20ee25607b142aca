import os

import pytest


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids from 0 and a column whose name could clash."""
    def make(texts, first=0):
        rows = [(first + k, t, "x") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, id string")
    return make
