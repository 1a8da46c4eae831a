import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_dataset, write_dataset
from tests.support import Dataset
from wattledger.session import build_session, get_shared_dir
from wattledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with a half-hour offset and DST, neither of which may affect results."""
    session = build_session(
        settings={
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    get_shared_dir(session)
    return session


@pytest.fixture(scope="session")
def sample() -> Dataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Dataset(f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Dataset:
    return Dataset(write_edge_case_dataset(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Dataset:
    return Dataset(write_dataset(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "awkward"])
def dataset(request) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stored_by_query(spark):
    """Return a function that looks up, by name, a scratch directory created by a query during the test."""
    root = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_dirs = set(root.glob("wattledger/*"))

    def find_scratch_dir(name: str) -> Path:
        (scratch_dir,) = set(root.glob(f"wattledger/{name}-*")) - existing_dirs
        return scratch_dir

    return find_scratch_dir
