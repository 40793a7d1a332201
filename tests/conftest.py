import pytest

from aislewise.session import build_session
from aislewise.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task, since failed tasks are also retried on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark)
