import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from aerosol_qc.models import classifiers, neighbours, points
from aerosol_qc.operators import groups
from aerosol_qc.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """Create a session in a daylight-saving time zone to expose unintended conversions of station timestamps."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.edge_case_tables()
    )


@pytest.fixture
def split_groups(monkeypatch):
    """Return a function that lowers the size thresholds so test stations take the large-group code path."""

    def lower_thresholds():
        monkeypatch.setattr(groups, "SMALL_GROUP_ROWS", 100)
        monkeypatch.setattr(points, "SHARD_ROWS", (60, 120))
        monkeypatch.setattr(neighbours, "TILE_ROWS", 50)
        monkeypatch.setattr(classifiers, "BROADCAST_POINTS", 100)

    return lower_thresholds


@pytest.fixture(params=["in one task", "split over tasks"])
def group_layout(request, split_groups):
    """Run a test once with the default thresholds and once with `split_groups`."""
    if request.param == "split over tasks":
        split_groups()


@pytest.fixture(scope="module")
def computations(request, compute):
    """Run the module's `compute` concurrently for all its selected tests, since small jobs leave most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {test: pool.submit(compute, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def computed(request, computations):
    """Return the result of the module's `compute` for this test's parameters."""
    return computations[request.node].result()
