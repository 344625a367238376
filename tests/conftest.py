import pytest

from karatline.session import build_session
from tests import odd_rows
from tests.support import shared_dataset, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "karatline-tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # A half-hour offset with daylight saving, to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # Tuned for many query plans over small data.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """A small dataset covering every kind of bad data that the jobs must handle."""
    return write_dataset(tmp_path_factory.mktemp("odd"), odd_rows.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A dataset with only the static tables, such as the questions, populated."""
    return write_dataset(tmp_path_factory.mktemp("empty"), odd_rows.constant_tables())


@pytest.fixture(scope="session")
def sample() -> str:
    return shared_dataset("sf0.01")
