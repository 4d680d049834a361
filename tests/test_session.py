"""Shared-folder resolution."""

from __future__ import annotations

from heatcast.session import STORE_CONF, ensure_checkpoint_dir, run_dir, shared_dir


def test_shared_dir_prefers_the_store_setting(spark, tmp_path):
    before = spark.conf.get(STORE_CONF, None)
    try:
        spark.conf.set(STORE_CONF, str(tmp_path))
        assert shared_dir(spark) == str(tmp_path)
        a, b = run_dir(spark, "job"), run_dir(spark, "job")
        assert a != b and a.startswith(str(tmp_path) + "/heatcast/job-")
    finally:
        if before is None:
            spark.conf.unset(STORE_CONF)
        else:
            spark.conf.set(STORE_CONF, before)


def test_existing_checkpoint_folder_is_kept(spark):
    before = spark.sparkContext.getCheckpointDir()
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() == before
    assert spark.range(10).checkpoint().count() == 10
