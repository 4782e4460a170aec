import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    """A scale folder under TEST_DATA_DIR; 'odd' is the small copy with nulls and repeats beside it."""
    p = os.path.join(data_root(), name)
    return p


@pytest.fixture(scope="session")
def spark():
    from emporia.session import build_session

    s = build_session("local[8]", 8, app_name="emporia-tests",
                      extra={"spark.driver.memory": "8g", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
