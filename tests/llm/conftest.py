import os

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.1")
