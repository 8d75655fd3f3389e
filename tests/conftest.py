import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from cepmill import Dimension, build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import TIGHT_LIMITS, session_settings

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional UTC offset with DST exposes dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def tight_limits(spark):
    with session_settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture
def dimension(spark, tmp_path) -> Dimension:
    return Dimension.in_folder(spark, str(tmp_path / "dimension"))
