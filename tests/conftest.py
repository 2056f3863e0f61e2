import os
from pathlib import Path

import pytest

from tests.support import Verifier, copy_with_nulls_and_skew, settings
from veilframe import Site
from veilframe.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("veilframe-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-XX:+UseParallelGC -Dderby.stream.error.file={tmp_dir}/derby.log",
        )
        # The tests run thousands of tiny tasks, which need neither large pages nor checksum files.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def site(spark):
    return Site.fresh(spark)


@pytest.fixture
def nothing_is_small(spark):
    """Disable auto-broadcast so that every size check fails and jobs use their large-table plans."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return the retail database path: TEST_TABLES as is if set, otherwise a copy with extra nulls and skewed keys."""
    if "TEST_TABLES" in os.environ:
        return os.environ["TEST_TABLES"]
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_nulls_and_skew(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def verifier(spark, data_dir):
    return Verifier(spark, data_dir)


@pytest.fixture(params=os.environ.get("TEST_PLANS", "small").split(","))
def db(verifier, request):
    """Return the job verifier for small- or large-table plans. Set TEST_PLANS=small,large to test both."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
    return verifier
