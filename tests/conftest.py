import tempfile

import pytest

from cartlens.session import build_session, ensure_checkpoint_dir
from row_checks import data_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="cartlens-tests", shuffle_partitions=8)
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="cartlens-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf_small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return data_dir("sf0.01")
