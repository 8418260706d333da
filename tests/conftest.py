from __future__ import annotations

import os
import tempfile

import pytest

from plantline.session import build_session, shared_folder, use_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="plantline-tests", master="local[4]", shuffle_partitions=8, driver_memory="4g"
    )
    session.sparkContext.setLogLevel("ERROR")
    if not shared_folder(session, required=False):
        use_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
