import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from crosstally import Store, build_session
from tests.support import snapshots


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one with a UTC offset and DST gaps at midnight.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store [1] 100%"))


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot_folders(tmp_path_factory, data_dir):
    """Map snapshot names to folders: two generated snapshots, one with edge cases and one empty."""
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "awkward": snapshots.write(
            tmp_path_factory.mktemp("awkward"), snapshots.make_edge_case_tables()
        ),
        "empty": snapshots.write(
            tmp_path_factory.mktemp("empty"), {"feeds": snapshots.FEEDS}
        ),
    }


@pytest.fixture(scope="session")
def answers(request, spark, snapshot_folders):
    """Run the selected tests' queries concurrently, since each spends most of its time waiting on small data."""

    def run_query(query, snapshot):
        return query(spark.newSession(), snapshot_folders[snapshot]).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if "answer" in item.fixturenames
    )
    unique_cases = dict.fromkeys((case["query"], case["snapshot"]) for case in cases)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_query, *case) for case in unique_cases}


@pytest.fixture
def answer(answers, query, snapshot):
    """Return the result of the test's ``query`` on its ``snapshot`` as an Arrow table."""
    return answers[query, snapshot].result()


@pytest.fixture
def sql(snapshot_folders, snapshot):
    """Yield a function that runs DuckDB SQL against the tables in the test's ``snapshot``."""
    with snapshots.connect(snapshot_folders[snapshot]) as connection:
        yield connection.sql
