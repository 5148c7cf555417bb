import os
from uuid import uuid4

import pytest

from quotelake.session import build_session
from quotelake.sources.refined_table import RefinedTable
from tests.odd_lake import write_edge_case_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # The test suite runs thousands of small queries in a single JVM.
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def sample_lake():
    """Return the directory of realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory):
    """Return a directory of small input tables with many ties, duplicates and invalid values."""
    data_dir = tmp_path_factory.mktemp("odd_lake")
    write_edge_case_lake(data_dir)
    return str(data_dir)


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory that creates empty refined tables."""

    def create_table(keep=()):
        name = f"quotes_{uuid4().hex}"
        return RefinedTable.create(spark, "lake", name, str(tmp_path / name), keep)

    return create_table


@pytest.fixture
def table(new_table):
    return new_table()
