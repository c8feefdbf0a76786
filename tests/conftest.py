import os
import shutil
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from paysentry.session import build_session

    scratch = tempfile.mkdtemp(prefix="paysentry-tests-")
    session = build_session("local[4]", shuffle_partitions=8, app="paysentry-tests", checkpoint_dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch_dir():
    path = tempfile.mkdtemp(prefix="paysentry-case-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
