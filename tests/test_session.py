"""Session settings and working folders."""

import os

from meterline.session import checkpoint_root, local_path, path_exists, prepare, work_dir


def test_prepare_pins_utc_and_adaptive_execution(spark):
    prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    assert not path_exists(spark, a)


def test_local_path_and_exists(spark, tmp_root):
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"
    os.makedirs(os.path.join(tmp_root, "d"))
    assert path_exists(spark, "file:" + os.path.join(tmp_root, "d"))
    assert not path_exists(spark, os.path.join(tmp_root, "missing"))
