import multiprocessing
import os
from collections.abc import Iterator
from multiprocessing.pool import AsyncResult
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcelstar.sources.warehouse import Warehouse
from tests.building import start_session
from tests.rough_tables import DirtyDataGenerator, write_tables


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run the SQL comparison tests last, since their results are computed in the background."""
    items.sort(key=lambda item: "comparisons" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def started_comparisons(request: pytest.FixtureRequest) -> Iterator[AsyncResult | None]:
    """Start the selected comparisons in a subprocess, since tiny jobs leave most cores idle."""
    comparison_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    if not comparison_tests:
        yield None
        return
    data_dirs = {
        name: request.getfixturevalue(f"{name}_dir") for name in ("sample", "rough")
    }
    cases = [item.callspec.params for item in comparison_tests]
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(
            comparison_tests[0].module.compare_all, (cases, data_dirs)
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    return str(write_tables(folder, DirtyDataGenerator(seed=1).all(), Path(sample_dir)))


@pytest.fixture(params=["sample_dir", "rough_dir"], ids=["sample", "rough"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
