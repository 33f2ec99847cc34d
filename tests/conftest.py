import os
from pathlib import Path

import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.session import configured, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(sample_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and auto-broadcast so small inputs get large-scale plans."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
