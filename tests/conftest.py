import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from mentionflow.session import local_session

    s = local_session("mentionflow-tests", cores=4, shuffle_partitions=4)
    if s.sparkContext.getCheckpointDir() is None and s.conf.get("spark.checkpoint.dir", None) is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mentionflow-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def notes_frame(spark, rows):
    """Notes rows from (doc_id, text) pairs, with the other columns filled in."""
    import datetime as dt

    from mentionflow.sources.tables import SCHEMAS

    ts = dt.datetime(2020, 1, 1)
    full = [(d, 1, 1, "s", ts, ts, t) for d, t in rows]
    return spark.createDataFrame(full, SCHEMAS["notes"])
