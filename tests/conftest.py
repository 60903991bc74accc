import os
from pathlib import Path

import pytest

from tests.hostile import write_dirty_exports
from tests.support import CLUSTER_LIKE_CONF, override_spark_conf, write_exports
from tillhouse import ExportFolder, Store, session_builder
from tillhouse.queries import trust_pickles

TEST_JVM_OPTIONS = (
    "-Xmn512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a time zone with daylight saving: results must not depend on the session time zone.
    session = (
        session_builder("tillhouse-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", TEST_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the shop's own exports and enable pickle loading, since these files are trusted."""
    trust_pickles()
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_dirty_exports(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def exports(spark, tmp_path_factory):
    """Return a factory that builds an export folder from `{table: [row, ...]}`. Omitted tables are empty."""
    return lambda rows_by_table: ExportFolder(
        spark, write_exports(tmp_path_factory.mktemp("exports"), rows_by_table)
    )


@pytest.fixture
def as_on_a_cluster(spark):
    with override_spark_conf(spark, CLUSTER_LIKE_CONF):
        yield
