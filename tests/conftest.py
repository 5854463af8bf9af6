import os
import tempfile

import pytest

from cohortforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", app_name="cohortforge-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": scratch,
                                        "spark.sql.warehouse.dir": os.path.join(scratch, "wh")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
