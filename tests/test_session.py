import os

from emberline.session import DEFAULT_CONF, fresh_path, shared_dir


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == DEFAULT_CONF["spark.sql.session.timeZone"]


def test_shared_dir_and_fresh_paths(spark):
    base = shared_dir(spark)
    a, b = fresh_path(spark, "out"), fresh_path(spark, "out")
    assert a != b and a.startswith(base) and not os.path.exists(a.removeprefix("file:"))
