import os

import pytest

from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import settings


@pytest.fixture(scope="module")
def spark(spark):
    """Use fewer shuffle partitions, since most tasks in these tests start a Python worker."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark


@pytest.fixture(scope="session")
def corpus_dir():
    """Directory of realistic tables with 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def odd_docs(spark):
    return documents(spark, make_edge_case_rows())


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
