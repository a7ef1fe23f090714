import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from zonemart.session import local_session

    session = local_session(extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="zonemart-wh-")})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zonemart-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def ansi(spark, request):
    """Runs a test with ANSI mode on and off; operators must give the same answers."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", str(request.param).lower())
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="zonemart-test-")
